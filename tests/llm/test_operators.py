"""The document operators on small made-up rows, against brute force or known answers."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fulfilment.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    language_model,
    neighbours,
    packing,
    quality,
    repeated_passages,
    similar_sets,
    url_filter,
)
from fulfilment.llm import components as component_search
from fulfilment.llm.common import stored
from fulfilment.llm.components import components
from fulfilment.session import run_dir

SCHEMA = "doc_id long, text string, lang string, digest string, row int"
WORDS = "river stone lamp quiet under morning walks letter green open seven table north bread glass cloud".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, a shared passage, repeats and odd texts."""
    rng = random.Random(5)
    base, shared = prose(rng, 120), prose(rng, 40)
    near = base.split()
    near[60] = "changed"
    rows = [base, " ".join(near), base, base.replace(" ", "  "), prose(rng, 30) + " " + shared, shared + " " + prose(rng, 20)]
    rows += [None, "", "   ", "one two", "ONE TWO", "one  two", "12 34 !!", "é" * 150, "ab " * 90, prose(rng, 3000), "x" * 400]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "d", 1) for i, t in texts.items()], SCHEMA).repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_dedup_keeps_the_smallest_id(docs, texts):
    same = {}
    for i, t in texts.items():
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    got = by_id(exact_dedup.deduplicate_fresh(docs))
    for text, ids in same.items():
        for i in ids:
            want = (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            assert got[i][1:] == want


def test_digest_index_remembers_earlier_batches(spark, docs):
    where = run_dir(spark, "index")
    exact_dedup.deduplicate(docs.where("doc_id < 3"), where)
    later = by_id(exact_dedup.deduplicate(docs.where("doc_id >= 2"), where))
    assert not later[2].kept and later[2].keep_id == 0 and later[4].kept
    digests = exact_dedup.DigestIndex.open(spark, where, 0).rows()
    assert digests.groupBy("digest").count().where("count > 1").isEmpty()


def test_a_text_without_an_id_is_remembered(spark):
    """Its first row has no id, and still no later batch brings the text again."""
    where = run_dir(spark, "index")
    rows = lambda *values: spark.createDataFrame(values, "doc_id long, text string")
    assert exact_dedup.deduplicate(rows((None, "a text")), where).first().kept
    for doc_id in (5, 6):
        assert not exact_dedup.deduplicate(rows((doc_id, "a text")), where).first().kept


def test_a_repeated_batch_keeps_its_texts(spark, docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "PER_BUCKET", 1)
    monkeypatch.setattr(exact_dedup, "LEAST_BUCKETS", 3)
    where = run_dir(spark, "index")
    runs = [sorted(map(str, exact_dedup.deduplicate(docs, where, batch="monday").collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    assert exact_dedup.DigestIndex.open(spark, where, 0).buckets == docs.count()
    assert not exact_dedup.deduplicate(docs, where, batch="tuesday").where("kept").count()


def test_rows_that_share_an_id_keep_their_own_text(spark):
    """Made-up rows: a near copy and unrelated texts under one id, and rows without one."""
    rng = random.Random(8)
    base, other, third, shared = prose(rng, 120), prose(rng, 120), prose(rng, 60), prose(rng, 30)
    near = base.replace(base.split()[60], "changed", 1)
    docs = spark.createDataFrame([(0, base, 1), (5, near, 2), (5, other, 3), (None, third, 4), (None, near, 5), (None, third, 6)], "doc_id long, text string, row int")
    assert sorted(r.row for r in similar_sets.drop_near_duplicates(docs).collect()) in ([1, 3, 4], [1, 3, 6])

    rows = [(1, "x " + shared, 1, "a"), (2, shared + " y", 2, "b"), (2, other, 3, "c"), (2, other[:60], 4, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, spans string")
    got = {r.row: (r.text, r.spans) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == {1: ("x " + shared, "a"), 2: (" y", "b"), 3: (other, "c"), 4: (other[:60], "d")}


def test_signs_that_are_no_letters_have_no_language(spark):
    rows = [(i, t) for i, t in enumerate(["½", "²", "Ⅷ ①", "12 !", "ß", "字"])]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language_id.keep_identified(docs).collect()) == [4, 5]


def test_short_documents_fill_their_sequences(spark):
    """Every token has a place of its own, and rounding leaves little room."""
    rows = [(i, 0, n) for i, n in enumerate([17] * 3000 + [33] * 500 + [1] * 77 + [4096, 4000])]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, start long, length long")).collect()
    assert len(got) == len(rows)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    assert sum(n for *_, n in rows) >= 0.95 * 4096 * len(sequences)


def test_a_rare_suffix_outside_the_training_sample_counts(spark):
    rows = [(i, f"http://a{i}.org/p.html") for i in range(60)] + [(99, "http://b.org/p.rare")]
    marked = url_filter.with_features(url_filter.with_address_parts(spark.createDataFrame(rows, "page_id long, url string"))).withColumn("label", F.lit(1.0))
    shares = {r.file_suffix: r.f_file_suffix_allowed for r in url_filter.suffix_shares(marked, "file_suffix").collect()}
    assert shares == {"html": 61 / 62, "rare": 2 / 3}


def test_drop_copies_leaves_one_of_repeated_rows(docs):
    assert exact_dedup.drop_copies(docs.union(docs)).count() == exact_dedup.drop_copies(docs).count()


def test_drop_copies_deals_texts_once(spark):
    """Rows without an id and with a shared one; large tables are never broadcast."""
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (None, "d"), (None, "c"), (0, "e"), (None, "e"), (2, "a  b"), (3, None), (4, "")]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange" not in plan[plan.index("Window") : plan.index("LeftSemi")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "a b"), (1, "c"), (None, "d"), (0, "e"), (3, None)], key=str)


def test_repeated_passages_match_brute_force(docs, texts):
    seen, got = set(), by_id(repeated_passages.passage_report(docs))
    for i, t in texts.items():
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone[at : at + 100] = True
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        spans = int((np.diff(gone.astype(int)) == -1).sum())
        assert got[i][1:] == (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()), i


def test_passages_of_a_common_anchor_are_compared_across_parts(spark, docs, monkeypatch):
    whole = repeated_passages.passage_report(docs).collect()
    monkeypatch.setattr(repeated_passages, "TOGETHER", 1)
    assert sorted(repeated_passages.passage_report(docs).collect()) == sorted(whole)


def test_the_earliest_copy_stays_when_an_anchor_has_many_parts(spark, monkeypatch):
    """Made-up texts around one shared passage; each part of its anchor has other ids."""
    rng = random.Random(12)
    passage = prose(rng, 30)[:110]
    rows = [(i, prose(rng, 20) + f"<{passage}>" + prose(rng, 20)) for i in range(12)]
    monkeypatch.setattr(repeated_passages, "TOGETHER", 1)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(repeated_passages.passage_report(df))
    seen = set()
    for i, text in rows:
        starts = [at for at in range(len(text) - 99) if text[at : at + 100] in seen]
        assert got[i].n_removed == len({at + j for at in starts for j in range(100)}), i
        seen |= {text[at : at + 100] for at in range(len(text) - 99)}


def test_rotations_of_a_long_text_are_sorted():
    """Random bytes with a copied stretch, longer than three ranks fit into 64 bits."""
    text = np.random.default_rng(3).integers(0, 256, (1 << 21) + 5000).astype(np.uint8)
    text[-3000:] = text[:3000]
    order = repeated_passages.sorted_rotations(text)
    rows = np.stack([np.roll(text, -i)[order[::997]] for i in range(100)], axis=1)
    found = [r.tobytes() for r in rows]
    assert found == sorted(found)
    groups = repeated_passages.shared_prefix_groups(text)
    assert (groups[:2901] == groups[-3000:-99]).all()


@pytest.mark.parametrize("threshold", [similar_sets.SIMILAR, similar_sets.NEAR_DUPLICATE])
def test_similar_sets_share_a_signature_and_unrelated_ones_none(threshold):
    rng = np.random.default_rng(3)
    numbers = lambda n: rng.integers(0, 1 << 64, n, dtype=np.uint64)
    for size in [*range(4, 40), 65, 100, 500, 6700]:
        common = -(-size * threshold.part // threshold.whole)
        elements = numbers(size)
        cut = int(rng.integers(common, size + 1))
        pair = elements[:cut], np.concatenate([elements[:common], elements[cut:]])
        a, b = (threshold.signatures(np.sort(x)) for x in pair)
        assert len(np.intersect1d(a, b)) or common == size
    for size in (5, 7, 12, 30, 100):
        signed = np.concatenate([np.unique(threshold.signatures(numbers(size))) for _ in range(2000)])
        assert len(np.unique(signed)) == len(signed)


@pytest.mark.parametrize("compared", [4, similar_sets.COMPARED])
@pytest.mark.parametrize("threshold", [similar_sets.SIMILAR, similar_sets.NEAR_DUPLICATE])
def test_similar_documents_match_brute_force(spark, monkeypatch, threshold, compared):
    monkeypatch.setattr(similar_sets, "COMPARED", compared)
    rng = random.Random(8)
    rows = {0: None, 1: "", 2: "A b", 3: "a B"}
    for base in (prose(rng, n) for n in (6, 25, 90, 200)):
        for _ in range(8):
            words = base.split()
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                words[rng.randrange(len(words))] = prose(rng, 1)
            rows[len(rows)] = " ".join(words)
    sets = {}
    for i, t in rows.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j : j + threshold.words]) for j in range(max(1, len(w) - threshold.words + 1))} if w else set()
    group = {i: i for i in rows}
    for a, b in combinations(rows, 2):
        if sets[a] and threshold.whole * len(sets[a] & sets[b]) >= threshold.part * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(3)
    got = by_id(similar_sets.similar_documents(df, threshold))
    assert {i: tuple(r[1:]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in rows}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(30, 40)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys([*range(30, 40), 50], 30)}


def test_components_take_few_rounds(spark, monkeypatch):
    """A long chain in two parts and random links in many; each round stores its links once."""
    written = []
    monkeypatch.setattr(component_search, "stored", lambda df, name: written.append(name) or stored(df, name))
    chain = spark.createDataFrame([(i, i + 1) for i in range(1000)], "a long, b long").coalesce(2)
    assert {tuple(r) for r in components(chain).collect()} == {(i, 0) for i in range(1001)}
    assert len(written) <= 4
    rng = random.Random(3)
    links = [(rng.randrange(600), rng.randrange(600)) for _ in range(350)]
    group = {i: i for a, b in links if a != b for i in (a, b)}
    for a, b in links:
        if a != b:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = components(spark.createDataFrame(links, "a long, b long").repartition(40)).collect()
    assert sorted(map(tuple, found)) == sorted(group.items())


def test_byte_bpe_equals_the_public_encoder(docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    bpe = byte_bpe.load(path)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("known", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(2)
    odd = ["".join(rng.choice("aab  b'stre=-é\U0001f600\n\t\x1c 1²漢") for _ in range(40)) for _ in range(200)]
    for text in [*odd, *filter(None, texts.values()), "=" * 5000]:
        [ids] = bpe.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()
    got = by_id(byte_bpe.round_trip(docs, path))
    assert got[6].n_tokens == 0 and all(got[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items())


def test_similar_sets_are_joined_by_fewer_pairs_than_sets():
    """Random sets around two made-up centres; many pairs are near the threshold on either side."""
    rng = np.random.default_rng(5)
    near = similar_sets.NEAR_DUPLICATE
    centres = [rng.integers(1 << 63, size=200).astype(np.uint64) for _ in range(2)]
    sets = [np.unique(np.where(rng.random(200) < rng.choice([0.04, 0.1]), rng.integers(1 << 63, size=200).astype(np.uint64), centres[i % 2])) for i in range(120)]

    def groups(pairs):
        of = list(range(len(sets)))
        for i, j in pairs:
            of = [of[i] if x == of[j] else x for x in of]
        return {frozenset(k for k, x in enumerate(of) if x == y) for y in of}

    linked = [(i, j) for i in range(120) for j in range(i) if similar_sets.similar(sets[i], sets[j], near)]
    found = similar_sets.join_labels(sets, list(range(120)), near)
    assert len(found) < len(sets) < len(linked) and groups(found) == groups(linked)


def test_packing_places_every_token_once(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = packing.load(path)
    assert tokenizer.encode([x or "" for x in texts.values()]) == tokenizer._whole([x or "" for x in texts.values()])
    rows = packing.pack_documents(docs, path).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
    for spans in [*sequences.values(), *([p[:2] for p in ps] for ps in pieces.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
    assert set(pieces) == set(texts) and max(sum(n for _, n in s) for s in sequences.values()) <= packing.CAPACITY
    assert all(sum(n for _, n, _ in ps) == ps[0][2] for ps in pieces.values())
    packed: dict[int, bytes] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        packed[r.doc_id] = packed.get(r.doc_id, b"") + bytes(r.ids)
    end = np.array([packing.END_TOKEN], "<u4").tobytes()
    assert packed == {i: tokenizer.encode([x or ""])[0] + end for i, x in texts.items()}


def test_cutting_stock_covers_demand_near_the_bound():
    rng = np.random.default_rng(1)
    counts = {int(s): int(n) for s, n in zip(range(3, 100, 4), rng.integers(1, 900, 40), strict=False)}
    plan = packing.solve_cutting_stock(counts, 256)
    made = {s: sum(t * p.get(s, 0) for t, p in plan) for s in counts}
    assert all(made[s] >= counts[s] for s in counts)
    assert sum(t for t, _ in plan) <= 1.02 * sum(s * n for s, n in counts.items()) / 256 + 5


def test_neighbours_match_brute_force_on_few_rows(spark):
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(60, 8)).astype(np.float32)]
    vectors[7] = vectors[8] = vectors[0]
    odd = [(100, None), (101, [0.0] * 8), (102, [float("nan")] + [1.0] * 7), (103, [None] + [1.0] * 7), (104, [1.0])]
    df = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>")
    got = neighbours.nearest(df, F.col("vec_id") % 20 == 0, 5).collect()
    matrix = np.array(vectors)
    for q in (0, 20, 40):
        scores = matrix @ matrix[q]
        want = sorted((i for i in range(60) if i != q), key=lambda i: (-round(scores[i], 9), i))[:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == want
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_language_and_quality_models_learn_from_made_up_texts():
    rng = random.Random(3)
    make = lambda words: " ".join(rng.choice(words) for _ in range(60))
    kinds = {"aa": "the thing with that there".split(), "bb": "der die und nicht schon".split()}
    texts, names = zip(*((make(w), k) for k, w in kinds.items() for _ in range(30)), strict=True)
    model = language_id.fit(texts, names)
    found, scores = model.predict([make(kinds["aa"]), make(kinds["bb"]), None, "12 !?"])
    assert found == ["aa", "bb", "und", "und"] and all(0 <= s <= 1 for s in scores)
    good = [make(kinds["aa"]) for _ in range(40)]
    bad = [make(kinds["aa"]) + " " + "$$%% | " * 100 for _ in range(40)]
    judge = quality.fit(good + bad, [1] * 40 + [0] * 40, steps=150)
    marks = judge.predict([make(kinds["bb"]), "## | $$ " * 80, None, ""])
    assert marks[0] > 0.5 > marks[1] and marks[2] == marks[3]
    assert quality.fit([], []).predict(["a"]).tolist() == [0.5]


def test_language_model_prefers_texts_like_the_corpus(spark):
    rng = random.Random(6)
    line = "the cat sat on the mat and the dog lay by the door"
    rows = [(i, " ".join([line] * 20)) for i in range(60)] + [(60, prose(rng, 200)), (61, None), (62, " ")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(language_model.score(df, language_model.train(df)))
    assert got[0].mean_log_probability > got[60].mean_log_probability + 1
    assert got[61].n_words == 0 and got[62].log_probability == 0 and got[61].mean_log_probability is None


def test_language_model_counts_every_word_by_itself(spark):
    """Made-up words, more than any fixed table of the model holds apart."""
    rows = [(i, " ".join(f"w{j}" for j in range(i * 1000, i * 1000 + 1000))) for i in range(100)]
    df = spark.createDataFrame([*rows, (100, "w7 W7 w8"), (101, None)], "doc_id long, text string")
    words = language_model.train(df).vocabulary.words
    assert {r.n: r["count"] for r in words.groupBy("n").count().collect()} == {1: 99_998, 2: 1, 3: 1}


def ordered_above_shuffled(spark, parts, rounds):
    """The share of held-out texts that score above the same text with its words shuffled."""
    rng = random.Random(9)
    known = [(i, p) for i, p in enumerate(parts) if i % 3]
    held = [(i, p) for i, p in enumerate(parts) if not i % 3]
    mixed = [(-1 - i, " ".join(rng.sample(p.split(), len(p.split())))) for i, p in held]
    model = language_model.train(spark.createDataFrame(known, "doc_id long, text string"), rounds)
    got = by_id(language_model.score(spark.createDataFrame(held + mixed, "doc_id long, text string"), model))
    return np.mean([got[i].log_probability > got[-1 - i].log_probability for i, _ in held])


def test_language_model_tells_prose_from_shuffled_words(spark):
    """Prose from Python's own manual, without its 100 most frequent words."""
    from pydoc_data.topics import topics

    texts = [t.split() for t in topics.values()]
    common = {w for w, _ in Counter(w.lower() for t in texts for w in t).most_common(100)}
    texts = [[w for w in t if w.lower() not in common] for t in texts]
    parts = [" ".join(t[i : i + 80]) for t in texts for i in range(0, len(t) - 79, 80)]
    assert ordered_above_shuffled(spark, parts, 8) > 0.75


def test_language_model_learns_the_order_of_infrequent_words(spark):
    """Made-up texts: four kinds of words take turns, and no word is frequent."""
    rng = random.Random(4)
    parts = [" ".join(f"{'abcd'[j % 4]}{rng.randrange(250)}" for j in range(60)) for _ in range(3000)]
    assert ordered_above_shuffled(spark, parts, 4) > 0.95


def test_language_model_learns_from_every_word(spark):
    df = spark.createDataFrame([(i, "one two three") for i in (5, 7, 15)], "doc_id long, text string")
    model = language_model.train(df)
    learnt = model.network.bias != language_model.Network(totals=model.vocabulary.totals).bias
    own = [r["class"] for r in model.vocabulary.words.collect()]
    assert len(own) == 3 and learnt.ravel()[own].all()


def test_url_rules_and_learned_verdicts(spark):
    urls = ["http://a.example.org/es/1", "https://EXAMPLE.org/en/12?x=1", "http://b.org/x", "http://x.com/de/1", "http://x.com/fr/1"]
    urls += ["http://x.com", "http://notorg/x", "no scheme", None, "http://q.net/a1.html#t"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge(df).collect()}
    assert [got[i].rule for i in range(10)] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", "com/fr/"] + [None] * 5
    assert (got[1].host, got[1].path) == ("example.org", "/en/12") and (got[7].host, got[8].path) == ("", "")
    assert {r.verdict for r in got.values()} <= {"allow", "block"} and got[0].verdict == "block"
    assert url_filter.judge(df.limit(0)).count() == 0


def test_pipeline_stages_hand_on_documents(spark, docs, texts):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, "").collect(), SCHEMA)
        assert kept.columns == docs.columns, name
    left = {r.doc_id for r in kept.collect()}
    assert {0, 4, 5, 15} <= left and not left & {1, 2, 3, 6, 7, 8, 12}
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
