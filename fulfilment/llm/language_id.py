"""Language identification with string kernels.

The blended-spectrum presence kernel counts the byte n-grams of one to three
bytes that two texts share, whatever their frequency, scaled by the texts' own
counts.  A few landmark texts per language span a Nyström approximation of that
kernel, and kernel ridge regression learns one language against the rest on it.
As every step after the n-gram lookup is linear, the model folds into one matrix
and a batch of texts is scored by a single product.

Defined cases: a text that is NULL or has no letter is ``und`` with score 0, as
is every text when there was nothing to learn from.  A text whose n-grams are all
unknown gets the language that is likeliest on its own.  Ties go to the language
that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulfilment.llm.common import held_out, id_and_text, read_table, rows_of

UNDETERMINED = "und"
#: Labelled texts per language that the regression is fitted on, and how many of them are landmarks.
TEXTS_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 48
RIDGE = 1e-3

#: Longest text that the model learns from, in characters.
LONGEST_LEARNED = 200_000
#: ASCII signs and digits say nothing about the language and count as blanks.
BLANKED = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))
#: First address of the n-grams of each length; the last is the number of addresses.
ADDRESS = (0, 1 << 8, (1 << 8) + (1 << 16), (1 << 8) + (1 << 16) + (1 << 24))


def has_letter(text: str) -> bool:
    """Whether a text has a letter; fractions, powers and Roman numeral signs are none."""
    return any(map(str.isalpha, text))


def ngrams(text: str) -> np.ndarray:
    """Addresses of all byte n-grams of a lower-cased text, repeats included."""
    one = np.frombuffer(f" {text.lower()} ".encode().translate(BLANKED), np.uint8).astype(np.int32)
    two = (one[:-1] << 8) | one[1:]
    three = (two[:-1] << 8) | one[2:]
    return np.concatenate([one, two + ADDRESS[1], three + ADDRESS[2]])


@dataclass
class LanguageModel:
    """``weights`` has a row for each n-gram that a landmark has."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    column: np.ndarray | None = None

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Which known n-grams each text has, scaled to length one."""
        if self.column is None:
            self.column = np.full(ADDRESS[-1], len(self.grams), np.min_scalar_type(len(self.grams)))
            self.column[self.grams] = np.arange(len(self.grams))
        found = np.zeros((len(texts), len(self.grams) + 1), np.float32)
        for row, text in zip(found, texts, strict=True):
            row[self.column[ngrams(text)]] = 1
        found = found[:, :-1]
        return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and how certain it is, from 0 to 1."""
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        known = [i for i, text in enumerate(texts) if self.languages and text and has_letter(text)]
        if known:
            margins = self.presence([texts[i] for i in known]) @ self.weights + self.bias
            best = margins.argmax(axis=1)
            certain = np.clip((1 + margins[np.arange(len(best)), best]) / 2, 0, 1)
            for i, language, score in zip(known, best.tolist(), certain.tolist(), strict=True):
                names[i], scores[i] = self.languages[language], score
        return names, scores


def fit(texts: Sequence[str], languages: Sequence[str], landmarks: int = LANDMARKS_PER_LANGUAGE) -> LanguageModel:
    """Learn from labelled texts; the first ones of each language are landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
    labels = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(labels == k)[:landmarks] for k in range(len(names))])
    grams = np.unique(np.concatenate([np.unique(ngrams(texts[i])) for i in chosen]))
    model = LanguageModel(names, grams, np.zeros((len(grams), len(names)), np.float32), np.zeros(len(names), np.float32))
    points = np.concatenate([model.presence(texts[i : i + 256]) for i in range(0, len(texts), 256)])
    marks = points[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    large = values > 1e-6 * values[-1]
    onto = marks.T @ (vectors[:, large] / np.sqrt(values[large]))
    mapped = points @ onto
    centre = mapped.mean(axis=0)
    target = np.where(labels[:, None] == np.arange(len(names)), 1.0, -1.0)
    share = 1 / np.bincount(labels, minlength=len(names))[labels][:, None]  # every language weighs the same
    middle = (share * target).sum(axis=0) / share.sum()
    moved = mapped - centre
    gram = moved.T @ (share * moved) + RIDGE * np.eye(moved.shape[1])
    learned = np.linalg.solve(gram, moved.T @ (share * (target - middle)))
    model.weights = (onto @ learned).astype(np.float32)
    model.bias = (middle - centre @ learned).astype(np.float32)
    return model


def labelled_texts(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """A fixed choice of up to ``per_language`` labelled texts of each language.

    Ids are chosen before any text is read, in the order of their hashes.  They are few
    enough for every task, so the texts aren't shuffled.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", "lang", F.row_number().over(order).alias("turn"))
        .where(F.col("turn") <= per_language)
    )
    texts = docs.select("doc_id", "text").where(F.length("text") <= LONGEST_LEARNED)
    return texts.join(F.broadcast(chosen), "doc_id").orderBy("lang", "turn")


def train(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on the labelled documents that aren't held out."""
    rows = [r for r in labelled_texts(docs, per_language).collect() if has_letter(r["text"])]
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts in rows_of(batch, 128):
                names, scores = model.predict(texts)
                yield pa.record_batch(
                    [pa.array(doc_ids, pa.int64()), pa.array(names), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    model.column = None
    return id_and_text(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is in no language at all.

    A short or mixed text has an uncertain language but still has one, so the
    score rejects nothing.  The model learns from ``lang`` where it is given; when
    no label is, nothing can be told apart and rows with a letter stay.
    """
    model = train(docs)
    schema = docs.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, batch.num_rows, 128):
                part = texts.slice(at, 128).to_pylist()
                names = model.predict(part)[0] if model.languages else [None if x and has_letter(x) else UNDETERMINED for x in part]
                yield batch.slice(at, 128).filter(pa.array([x != UNDETERMINED for x in names]))

    model.column = None
    return docs.mapInArrow(keep, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of ``documents``, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    return identify(docs, train(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
