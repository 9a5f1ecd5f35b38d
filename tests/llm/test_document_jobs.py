"""Whole jobs over small made-up tables, against plain Python on the same rows."""

import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fulfilment.llm import language_id, neighbours, packing, quality

#: Made-up texts are drawn from these words.
LANGUAGES = {
    "en": "the river was quiet and they walked through green fields with their bread in the morning".split(),
    "de": "der Fluss war still und sie gingen durch grüne Felder mit ihrem Brot am frühen Morgen".split(),
    "es": "el río estaba tranquilo y ellos caminaban por campos verdes con su pan por la mañana".split(),
}


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def folder_of(**tables):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def written():
    """``doc_id: (text, language)``, with some texts that have no language."""
    rng = random.Random(4)
    rows = {i: (" ".join(rng.choices(LANGUAGES[name], k=rng.randint(12, 60))), name) for i, name in enumerate(rng.choices(list(LANGUAGES), k=240))}
    odd = [None, "", "½ ² 12", "\n\t"]
    return rows | {1000 + i: (text, "en") for i, text in enumerate(odd)}


def test_languages_are_learned_without_held_out_labels(spark, written):
    def found(label):
        rows = [(i, text, label(i, lang)) for i, (text, lang) in written.items()]
        return by_id(language_id.document_languages(spark, folder_of(documents=spark.createDataFrame(rows, "doc_id long, text string, lang string"))))

    got = found(lambda i, lang: lang)
    assert {i: r.held_out for i, r in got.items()} == {i: held_out(i) for i in written}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {i for i in written if i >= 1000}
    unseen = [i for i in written if i < 1000 and held_out(i)]
    assert sum(got[i].lang_pred == written[i][1] for i in unseen) >= 0.95 * len(unseen)
    assert found(lambda i, lang: "xx" if held_out(i) else lang) == got


def test_quality_is_learned_without_held_out_labels(spark, written):
    good = {i: int(lang == "en") for i, (_, lang) in written.items()}
    documents = spark.createDataFrame([(i, text) for i, (text, _) in written.items()], "doc_id long, text string")

    def found(label):
        labels = spark.createDataFrame([(i, label(i, q)) for i, q in good.items()], "doc_id long, quality int")
        return by_id(quality.document_quality(spark, folder_of(documents=documents, labels=labels)))

    got = found(lambda i, q: q)
    assert set(got) == set(written) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    unseen = [i for i in written if i < 1000 and held_out(i)]
    assert all(got[i].held_out for i in unseen)
    assert sum(got[i].predicted == good[i] for i in unseen) >= 0.9 * len(unseen)
    assert found(lambda i, q: 1 - q if held_out(i) else q) == got


def test_packed_pieces_hold_the_ids_of_their_documents(spark, written):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    texts = {i: text for i, (text, _) in written.items()} | {2000: " ".join(text or "" for text, _ in written.values())}
    folder = folder_of(documents=spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    rows = packing.packed_documents(spark, folder).collect()
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text in texts.items()}
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (r.length, r.ids_crc32, r.doc_tokens) == (len(piece), zlib.crc32(piece.tobytes()), len(ids[r.doc_id]))


def test_neighbours_are_found_when_most_rows_are_not_ranked_exactly(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(150, 32))
    vectors = centres[rng.integers(150, size=3000)] + 0.6 * rng.normal(size=(3000, 32))
    assert max(neighbours.LEAST_RERANKED, neighbours.RERANKED * len(vectors)) < len(vectors) / 2
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.embedding_neighbours(spark, folder_of(embeddings=df.withColumn("label", F.lit(1)))).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]))
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 3000, 20)) and all(len(set(found)) == 20 for found in got.values())
    hits = 0
    for query, found in got.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(found) & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * len(got)
