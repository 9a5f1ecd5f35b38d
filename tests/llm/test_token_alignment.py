"""Alignment of two tokenizers against a token-by-token version."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fulfilment.llm import token_alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY)]
# Made up for the test: signs that tokenizers treat in special ways.
ODD = [
    None, "", " ", "  a  b", "a\n\nb\tc", "é é ﬁ ½", "<s> </s> <|endoftext|> <0x41>", "▁x", "日本語テキスト 😀👩‍👩‍👧", "don't I'LL we've",
    "x" * 5000, "\x00\x01 q", " em space", "İstanbul ǅ", "aaa" + " " * 50 + "b", "b" + " " * 20_000 + "c", "﻿bom", "ａｂｃ",
]


def tokens(encoded, text):
    """``(id, start, end)`` of each token, or nothing when the bytes differ from the text's."""
    out, at = [], 0
    for i, piece in encoded:
        out.append((i, at, at + len(piece)))
        at += len(piece)
    return out if b"".join(p for _, p in encoded) == (" " + text).encode() else None


@pytest.fixture(scope="module")
def both():
    signs = token_alignment.byte_signs()
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True

    def piece(i):
        text = b.id_to_piece(i)
        return bytes.fromhex(text[3:5]) if b.is_byte(i) else text.replace("▁", " ").encode()

    def encode(text):
        if not text:
            return [], []
        left = tokens([(i, bytes(signs[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids], text)
        right = tokens([(i, piece(i)) for i in b.encode(text)], text)
        return ([], []) if left is None or right is None else (left, right)

    return encode


def test_alignment_equals_a_token_by_token_version(spark, both):
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choice(["river", "Straße", "2024", "unbelievably", "…", "l'été", "naïve"]) for _ in range(60)) for _ in range(30)]
    texts += texts[-2:]
    count, want = Counter(), {}
    for doc_id, text in enumerate(texts):
        a, b = both(text)
        ends = sorted({x[2] for x in a} & {x[2] for x in b})
        within = [[[x for x in side if start < x[2] <= end] for side in (a, b)] for start, end in zip([0, *ends], ends)]
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] if len(a) < 3000 else None
        if links is None:
            links = [(x[0], y[0]) for left, right in within for x in left for y in right if x[1] < y[2] and y[1] < x[2]]
        written = ";".join("|".join(",".join(str(x[0]) for x in side) for side in group) for group in within)
        count.update(links)
        want[doc_id] = (len(a), len(b), len(ends), links, hashlib.sha256(written.encode()).hexdigest() if written else "", within)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in token_alignment.align_documents(docs, *FILES, size=2000).collect()}
    assert got.keys() == want.keys()
    for doc_id, (n_a, n_b, n_groups, links, digest, _) in want.items():
        best, total = sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links)
        assert tuple(got[doc_id]) == (doc_id, n_a, n_b, n_groups, len(links), best, total, digest), texts[doc_id]

    table = {(r.a_id, r.b_id): (r.n, r.best) for r in token_alignment.token_links(docs, *FILES).collect()}
    assert table == {pair: (n, n == most[pair[1]]) for pair, n in count.items()}

    groups = defaultdict(list)
    for row in token_alignment.token_groups(docs, *FILES).collect():
        groups[row.doc_id].append([row.a, row.b])
    for doc_id, (*_, within) in want.items():
        assert groups[doc_id] == [[[x[0] for x in side] for side in group] for group in within]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(docs, *FILES).count() == 0


def test_the_query_reads_the_whole_table(spark, tmp_path):
    spark.createDataFrame([(4, "one two", "x"), (9, None, "y")], "doc_id long, text string, pair string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in token_alignment.aligned_documents(spark, str(tmp_path)).collect()}
    assert rows[4].n_a == 2 and rows[4].n_links == rows[4].count_sum >= 2
    assert rows[9].n_a == rows[9].n_groups == 0 and rows[9].groups_sha256 == ""
