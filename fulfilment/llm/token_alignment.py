"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so every token is an interval.  All tokens of
many texts lie on one axis: sorted by start, a group ends where the next start
reaches the running maximum of the ends, which is where tokens of both sides end
together.  Within a group, all pairs of overlapping tokens are links.

How often each pair of ids is linked is counted over the whole corpus.  Texts are
kept in blocks with a list of the block's different pairs; only those lists meet the
corpus-wide counts, not the links themselves.

Defined cases: texts that are NULL or empty have no tokens, nor have texts that one
of the tokenizers doesn't keep byte for byte (one that composes signs, for example).
Special tokens are ordinary text.  Repeated rows are separate texts and count twice.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfilment.llm.common import id_and_text, read_table, rows_of, stored

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the fast encoder's pattern can't take back; such texts are encoded by the vocabulary's own library.
LONG_SPACE = re.compile(r"\s{10000}")
#: Links after which a block of texts ends.
BLOCK = 2_000_000
#: Characters of text that are tokenised together.
TOGETHER = 1 << 20


def byte_signs() -> dict[str, int]:
    """The sign that byte-level vocabularies write for each byte.

    Visible Latin-1 signs stand for themselves, all other bytes for the signs from
    U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """A byte-level BPE vocabulary file; it sees each text after one space."""

    def __init__(self, path: str) -> None:
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["id"] for token in content["added_tokens"]}
        signs = byte_signs()
        ranks = {bytes(signs[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}
        self.encoder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return [self._spaced(" " + x) if LONG_SPACE.search(x) else self.encoder.encode_ordinary(" " + x) for x in texts]

    def _spaced(self, text: str) -> list[int]:
        from tokenizers import Tokenizer

        plain = Tokenizer.from_file(self.path)
        plain.encode_special_tokens = True
        return plain.encode(text, add_special_tokens=False).ids


class PieceTokens:
    """A sentence-piece model file; it puts a space before each text itself."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return self.model.encode(list(texts), num_threads=1)


@dataclass
class Alignment:
    """Tokens of some texts on one axis; ``text_*`` and ``group_*`` number from 0."""

    a: np.ndarray
    b: np.ndarray
    text_a: np.ndarray
    text_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    #: Places in ``a`` and ``b`` of the tokens of each link, by text.
    link_a: np.ndarray
    link_b: np.ndarray


def coalesce(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two ways to cut one axis into tokens of these lengths.

    Returns the group of each token of both sides and the places of linked tokens.
    """
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    starts_a, starts_b = ends_a - lengths_a, ends_b - lengths_b
    starts, ends = np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b])
    order = np.lexsort((starts,))
    reach = np.maximum.accumulate(ends[order])
    fresh = np.ones(len(order), bool)
    fresh[1:] = starts[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(fresh) - 1
    first = np.searchsorted(ends_b, starts_a, "right")
    count = np.searchsorted(starts_b, ends_a, "left") - first
    link_a = np.repeat(np.arange(len(starts_a)), count)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(count) - count - first, count)
    return group[: len(starts_a)], group[len(starts_a) :], link_a, link_b


class Aligner:
    """Two tokenizers, and the texts of their ids with what may follow them."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.a, self.b = ByteTokens(byte_path), PieceTokens(piece_path)
        self.lengths_a, self.lengths_b = (np.array([len(x) for x in side.bytes], np.int64) for side in (self.a, self.b))
        self.ids = max(len(self.a.bytes), len(self.b.bytes))
        self.written = [f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.ids)]

    def align(self, texts: Sequence[str | None]) -> Alignment:
        texts = [x or "" for x in texts]
        sides: tuple[list, list] = ([], [])
        for text, a, b in zip(texts, self.a.encode(texts), self.b.encode(texts), strict=True):
            whole = b" " + text.encode()
            kept = text and all(b"".join(map(t.bytes.__getitem__, ids)) == whole for t, ids in ((self.a, a), (self.b, b)))
            for side, ids in zip(sides, (a, b), strict=True):
                side.append(np.array(ids if kept else [], np.int64))
        (a, text_a), (b, text_b) = ((np.concatenate([*s, np.zeros(0, np.int64)]), np.repeat(np.arange(len(s)), [len(x) for x in s])) for s in sides)
        return Alignment(a, b, text_a, text_b, *coalesce(self.lengths_a[a], self.lengths_b[b]))

    def written_groups(self, found: Alignment, texts: int) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        ids, text = np.concatenate([found.a, found.b]), np.concatenate([found.text_a, found.text_b])
        side = np.repeat([0, 1], [len(found.a), len(found.b)])
        place = 2 * np.concatenate([found.group_a, found.group_b]) + side
        order = np.argsort(place, kind="stable")
        ids, text, place = ids[order], text[order], place[order]
        mark = np.full(len(ids), 3)
        mark[:-1] = np.where(place[1:] == place[:-1], 0, np.where(place[:-1] % 2 == 0, 1, 2))
        mark[np.flatnonzero(np.diff(text))] = 3
        words = (mark * self.ids + ids).tolist()
        ends = np.searchsorted(text, np.arange(texts), "right").tolist()
        return ["".join(map(self.written.__getitem__, words[i:j])) for i, j in zip([0, *ends], ends)]


@cache
def load(byte_path: str, piece_path: str) -> Aligner:
    """The aligner of two vocabulary files, read once per worker."""
    return Aligner(byte_path, piece_path)


def together(batches: Iterator[pa.RecordBatch], size: int = TOGETHER) -> Iterator[tuple[list, list]]:
    """Ids and texts, about ``size`` characters at a time."""
    ids, texts, length = [], [], 0
    for batch in batches:
        for doc_ids, values in rows_of(batch):
            for doc_id, text in zip(doc_ids, values, strict=True):
                ids.append(doc_id)
                texts.append(text)
                length += len(text or "")
                if length >= size:
                    yield ids, texts
                    ids, texts, length = [], [], 0
    if ids:
        yield ids, texts


def token_groups(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``doc_id, a, b``: the ids of both sides in each group of each text, in order."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load(byte_path, piece_path)
        for doc_ids, texts in together(batches):
            found = aligner.align(texts)
            starts, first = np.unique(found.group_a, return_index=True)
            sides = []
            for ids, group in ((found.a, found.group_a), (found.b, found.group_b)):
                ends = np.append(np.searchsorted(group, starts, "left"), len(ids))
                sides.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int64())))
            yield pa.record_batch([pa.array([doc_ids[i] for i in found.text_a[first]], pa.int64()), *sides], ["doc_id", "a", "b"])

    return id_and_text(docs).mapInArrow(groups, "doc_id long, a array<long>, b array<long>")


STATISTICS = ("n_a", "n_b", "n_groups", "n_links")


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed; small ones have high bytes of zero."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def aligned_blocks(docs: DataFrame, byte_path: str, piece_path: str, size: int = BLOCK) -> DataFrame:
    """Blocks of aligned texts: statistics and groups by text, the block's different
    pairs of ids with their counts, and every link as a place in that list."""
    names = ["doc_ids", *STATISTICS, "groups_sha256", "places", "pairs", "counts"]
    kinds = [pa.list_(pa.int64())] * 5 + [pa.list_(pa.string())] + [pa.binary()] * 3

    def block(rows: list[list], links: list[np.ndarray]) -> pa.RecordBatch:
        pairs, places, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
        often = np.argsort(-counts, kind="stable")
        rank = np.empty(len(pairs), np.uint32)
        rank[often] = np.arange(len(pairs), dtype=np.uint32)
        values = [*rows, packed(rank[places]), pairs[often].tobytes(), counts[often].astype(np.int64).tobytes()]
        return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load(byte_path, piece_path)
        rows, links, held = [[] for _ in names[:6]], [], 0
        for doc_ids, texts in together(batches):
            found = aligner.align(texts)
            numbers = np.arange(len(texts))
            new_group = np.diff(found.group_a, prepend=-1) > 0
            per_text = [
                np.bincount(text, minlength=len(texts)).tolist()
                for text in (found.text_a, found.text_b, found.text_a[new_group], found.text_a[found.link_a])
            ]
            written = aligner.written_groups(found, len(numbers))
            digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in written]
            for column, values in zip(rows, (doc_ids, *per_text, digests), strict=True):
                column.extend(values)
            links.append(found.a[found.link_a] << 32 | found.b[found.link_b])
            held += len(links[-1])
            if held >= size:
                yield block(rows, links)
                rows, links, held = [[] for _ in rows], [], 0
        if rows[0]:
            yield block(rows, links)

    lists = ", ".join(f"{c} array<long>" for c in names[:5])
    blocks = id_and_text(docs).mapInArrow(align, f"{lists}, groups_sha256 array<string>, places binary, pairs binary, counts binary")
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "aligned-texts")


def listed_pairs(blocks: DataFrame) -> DataFrame:
    """A row for each different pair of each block: ``block, place, pair, n``."""

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, counts in zip(*batch.columns, strict=True):
                pair, n = (np.frombuffer(x.as_py(), np.int64) for x in (pairs, counts))
                columns = (np.full(len(pair), block.as_py()), np.arange(len(pair), dtype=np.int32), pair, n)
                yield pa.record_batch([pa.array(x) for x in columns], ["block", "place", "pair", "n"])

    return blocks.select("block", "pairs", "counts").mapInArrow(flat, "block long, place int, pair long, n long")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair, n, best``: links of each pair in the corpus, and whether no other
    partner of its second id has more.

    There are at most as many second ids as the vocabulary has, so the highest
    counts are small enough for every executor.
    """
    counts = stored(listed_pairs(blocks).groupBy("pair").agg(F.sum("n").alias("n")), "token-pairs")
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(second.alias("b")).agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), second == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def token_links(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``a_id, b_id, n, best``: a translation table between the two vocabularies."""
    counts = pair_counts(aligned_blocks(docs, byte_path, piece_path))
    return counts.select(F.shiftright("pair", 32).alias("a_id"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id"), "n", "best")


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, size: int = BLOCK) -> DataFrame:
    """Tokens, groups and links of every text, and how common its links are.

    ``n_best`` counts the links to the partner that their second id has most often
    in the corpus; ``count_sum`` adds up the corpus-wide counts of all links.
    """
    blocks = aligned_blocks(docs, byte_path, piece_path, size)
    known = listed_pairs(blocks).drop("n").join(pair_counts(blocks), "pair").select("block", "place", "n", "best")
    given = ["doc_ids", *STATISTICS, "groups_sha256", "places"]
    names = ["doc_id", *STATISTICS, "n_best", "count_sum", "groups_sha256"]

    def measure(block: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs.column("place").to_numpy()
        n, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        n[place] = pairs.column("n").to_numpy()
        best[place] = pairs.column("best").to_numpy()
        row = {c: block.column(c)[0].as_py() for c in given}
        places = unpacked(row["places"], sum(row["n_links"]))
        ends = np.cumsum([0, *row["n_links"]])
        sums = [np.diff(np.append(0, np.cumsum(x[places]))[ends]) for x in (best, n)]
        columns = [row["doc_ids"], *(row[c] for c in STATISTICS), *sums]
        return pa.table([*(pa.array(c, pa.int64()) for c in columns), pa.array(row["groups_sha256"], pa.string())], names)

    texts = blocks.select("block", *given).groupBy("block").cogroup(known.groupBy("block"))
    return texts.applyInArrow(measure, ", ".join(f"{c} long" for c in names[:-1]) + ", groups_sha256 string")


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two public vocabularies cut every text of ``documents``."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, folder, "documents"), os.path.join(files, BYTE_VOCABULARY), os.path.join(files, PIECE_VOCABULARY))
