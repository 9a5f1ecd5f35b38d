"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word from the two words on each side of it, never
from the word itself.  The 4,032 most frequent words are a class of their own; every
other word joins those that occur in contexts like its own.  The network gives the
probability of the class, the counts over the whole corpus that of the word within
its class; the logarithms summed over a text are its score.

Contexts are compared by random indexing: each word stands for a few random signs,
and the signs of its neighbours, summed over the corpus, describe where it occurs.
Halving the frequent words by these sums again and again gives families of equal
size, each with one more class for the rare words nearest to it.  The network predicts
the family first and then the class in it, so a word costs 128 outputs, not 4,096.

Every word has its own count, in a table that grows with the corpus.  Documents are
indexed in blocks: each lists its different words once, and only these lists are
joined with the table, so a word in every text adds a row per block.  The network is
trained on every word, where the documents are: each task improves a copy, and Spark
averages the copies.  The driver holds one network and the frequent words.

Words are compared by 64-bit hashes of their lower-case form.  Defined cases: a text
that is NULL or has no words has no tokens, a log-probability of 0 and no mean.  A
word that the model never saw counts as seen once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfilment.llm.common import id_and_text, read_table, rows_of, stored, word_hashes

#: Words in one block of documents, about; a document is never parted.
BLOCK = 1 << 21
#: Families of classes, a power of two, and the classes in each: the first is shared by
#: rare words, the others hold one frequent word each.
FAMILIES = 64
MEMBERS = 64
CLASSES = FAMILIES * MEMBERS
#: Random signs of a word as a neighbour.
SIGNS = 8
SIDES = (-2, -1, 1, 2)
HIDDEN = 24
ROUNDS = 1
BATCH = 8192
#: Numbers of a network in one row on their way to the average.
ROW = 64
IN_WORD = np.arange(256) > 32
SUMS = [f"s{i}" for i in range(SIGNS)]


def neighbour_signs(texts: list[np.ndarray]) -> np.ndarray:
    """For each word, the summed signs of the words before and after it in its text."""
    words = np.concatenate(texts)
    signs = np.unpackbits(words.view(np.uint8).reshape(-1, 8)[:, :2], axis=1).view(np.int8) * np.int8(2) - np.int8(1)
    total = np.zeros((len(words), SIGNS), np.int8)
    total[1:] = signs[:-1, :SIGNS]
    starts = np.cumsum([0, *map(len, texts)])
    total[starts[starts < len(words)]] = 0
    after = signs[1:, SIGNS:].copy()
    after[starts[(starts > 0) & (starts < len(words))] - 1] = 0
    total[:-1] += after
    return total


def directions(signs: np.ndarray, n: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """In which direction the contexts of words differ from the mean context."""
    away = signs / n[:, None] - mean
    return away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)


def families(contexts: np.ndarray) -> list[np.ndarray]:
    """Parts of equal size, halved along the direction in which a part differs most."""
    parts = [np.arange(len(contexts))]
    while len(parts) < FAMILIES:
        halves = []
        for part in parts:
            away = contexts[part] - contexts[part].mean(axis=0) if len(part) else contexts[part]
            along = away @ np.linalg.eigh(away.T @ away)[1][:, -1]
            halves += np.array_split(part[np.argsort(along, kind="stable")], 2)
        parts = halves
    return parts


def packed(places: np.ndarray) -> bytes:
    """Places, compressed; frequent words have small ones, so high bytes are mostly zero."""
    planes = np.ascontiguousarray(places.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def indexed(docs: DataFrame) -> DataFrame:
    """Blocks of documents: their different words, and each text as places in that list."""

    def block(doc_ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        words, places, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        often = np.argsort(-counts, kind="stable")
        rank = np.empty(len(words), np.uint32)
        rank[often] = np.arange(len(words), dtype=np.uint32)
        words, counts, places = words[often], counts[often], rank[places]
        near = neighbour_signs(texts)
        signs = np.stack([np.bincount(places, near[:, i], len(words)) for i in range(SIGNS)]).astype(np.int32)
        columns = [pa.array([doc_ids], pa.list_(pa.int64())), pa.array([[len(x) for x in texts]], pa.list_(pa.int64()))]
        parts = (words.view(np.int64), counts.astype(np.int64), signs)
        return pa.record_batch([*columns, pa.array([packed(places)], pa.binary()), *(pa.array([x.tobytes()], pa.binary()) for x in parts)], names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, size = [], [], 0
        for batch in batches:
            for doc_ids, texts in rows_of(batch):
                for doc_id, text in zip(doc_ids, texts, strict=True):
                    ids.append(doc_id)
                    hashes.append(word_hashes((text or "").lower().encode(), IN_WORD))
                    size += len(hashes[-1])
                    if size >= BLOCK:
                        yield block(ids, hashes)
                        ids, hashes, size = [], [], 0
        if ids:
            yield block(ids, hashes)

    names = ["doc_ids", "sizes", "places", "words", "counts", "signs"]
    rows = id_and_text(docs).mapInArrow(index, "doc_ids array<long>, sizes array<long>, places binary, words binary, counts binary, signs binary")
    return stored(rows.withColumn("block", F.monotonically_increasing_id()), "indexed-texts")


def word_contexts(blocks: DataFrame) -> DataFrame:
    """The count ``n`` and the summed signs ``s0, s1, ...`` of every word."""

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts, signs in zip(*batch.columns, strict=True):
                word, n = (np.frombuffer(x.as_py(), np.int64) for x in (words, counts))
                near = np.frombuffer(signs.as_py(), np.int32).reshape(SIGNS, -1)
                yield pa.record_batch([pa.array(x) for x in (word, n, *near)], ["word", "n", *SUMS])

    rows = blocks.select("words", "counts", "signs").mapInArrow(flat, "word long, n long, " + ", ".join(f"{s} int" for s in SUMS))
    return rows.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", *SUMS)))


def listed_words(blocks: DataFrame) -> DataFrame:
    """A row for each different word of each block: ``block, place, word``."""

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(*batch.columns, strict=True):
                word = np.frombuffer(words.as_py(), np.int64)
                yield pa.record_batch([pa.array(x) for x in (np.full(len(word), block.as_py()), np.arange(len(word), dtype=np.int32), word)], ["block", "place", "word"])

    return blocks.select("block", "words").mapInArrow(flat, "block long, place int, word long")


@dataclass
class Vocabulary:
    """The class and the count of every word, and the words counted in each class."""

    words: DataFrame
    totals: np.ndarray

    @classmethod
    def of(cls, blocks: DataFrame) -> Vocabulary:
        counts = stored(word_contexts(blocks), "word-counts")
        found = counts.orderBy(F.desc("n"), "word").limit(FAMILIES * (MEMBERS - 1)).collect()
        table = np.array([tuple(r) for r in found], np.int64).reshape(-1, 2 + SIGNS)
        frequent, n, signs = table[:, 0], table[:, 1], table[:, 2:]
        mean = signs.sum(axis=0) / max(1, n.sum())
        contexts = directions(signs, n, mean)
        own = np.zeros(len(frequent), np.int64)
        centres = np.zeros((FAMILIES, SIGNS))
        for i, part in enumerate(families(contexts)):
            own[part] = i * MEMBERS + 1 + np.arange(len(part))
            centres[i] = contexts[part].sum(axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        order = np.argsort(frequent)

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word, n, *signs = (c.to_numpy() for c in batch.columns)
                at = order[np.minimum(np.searchsorted(frequent, word, sorter=order), len(frequent) - 1)]
                near = (directions(np.stack(signs, axis=1), n, mean) @ centres.T).argmax(axis=1)
                kind = np.where(frequent[at] == word, own[at], near * MEMBERS)
                yield pa.record_batch([pa.array(x) for x in (word, n, kind)], ["word", "n", "class"])

        words = stored(counts.mapInArrow(assign, "word long, n long, class long"), "word-classes")
        totals = np.zeros(CLASSES)
        for row in words.groupBy("class").agg(F.sum("n").alias("n")).collect():
            totals[row["class"]] = row["n"]
        return cls(words, totals)

    def encoded(self, blocks: DataFrame) -> DataFrame:
        """``doc_id``, the ``classes`` of its words and the log-probability ``within`` them."""
        seen = np.log(self.totals + 1)
        unseen = int(self.totals[::MEMBERS].argmax()) * MEMBERS

        def encode(block: pa.Table, known: pa.Table) -> pa.Table:
            place, kind, n = (known.column(c).to_numpy() for c in ("place", "class", "n"))
            classes, within = np.zeros(len(place), np.uint16), np.zeros(len(place))
            classes[place] = kind
            within[place] = np.log(n) - seen[kind]
            [row] = block.to_pylist()
            places = unpacked(row["places"], sum(row["sizes"]))
            ends = np.cumsum(row["sizes"])
            sums = [float(within[x].sum()) for x in np.split(places, ends[:-1])]
            texts = [x.tobytes() for x in np.split(classes[places], ends[:-1])]
            return pa.table([pa.array(row["doc_ids"], pa.int64()), pa.array(texts, pa.binary()), pa.array(sums)], ["doc_id", "classes", "within"])

        known = (
            listed_words(blocks)
            .join(self.words, "word", "left")
            .select("block", "place", F.coalesce("class", F.lit(unseen)).alias("class"), F.coalesce("n", F.lit(1)).alias("n"))
        )
        texts = blocks.select("block", "doc_ids", "sizes", "places").groupBy("block").cogroup(known.groupBy("block"))
        return stored(texts.applyInArrow(encode, "doc_id long, classes binary, within double"), "texts-as-classes")


def windows(classes: np.ndarray) -> np.ndarray:
    """The classes around each word; outside the text there's one more class."""
    reach = max(SIDES)
    padded = np.full(len(classes) + 2 * reach, CLASSES, np.uint16)
    padded[reach : reach + len(classes)] = classes
    return np.stack([padded[reach + s : reach + s + len(classes)] for s in SIDES])


def sums_by(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys and the sum of the rows of each."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    return ranked[starts], np.add.reduceat(rows[order], starts, axis=0)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities of each row, in place; the logits are held within 60 of zero."""
    np.clip(logits, -60, 60, out=logits)
    np.exp(logits, out=logits)
    logits *= (1 / (logits @ np.ones(logits.shape[1], np.float32)))[:, None]
    return logits


class Network:
    """One hidden layer between the classes around a word and its family and class."""

    def __init__(self, numbers: np.ndarray | None = None, totals: np.ndarray | None = None) -> None:
        shapes = [(len(SIDES), CLASSES + 1, HIDDEN), (HIDDEN,), (HIDDEN, FAMILIES), (FAMILIES,), (FAMILIES, HIDDEN, MEMBERS), (FAMILIES, MEMBERS)]
        ends = np.cumsum([int(np.prod(s)) for s in shapes])
        fresh = numbers is None
        if fresh:
            numbers = np.random.default_rng(7).normal(size=ends[-1]) * 0.1
        self.numbers = np.array(numbers[: ends[-1]], np.float32)
        self.squares = np.full(len(self.numbers), 1e-6, np.float32)
        cut = lambda x: [p.reshape(s) for p, s in zip(np.split(x, ends[:-1]), shapes, strict=True)]
        self.parts, self.paces = cut(self.numbers), cut(self.squares)
        self.tables, self.shift, self.top, self.top_bias, self.out, self.bias = self.parts
        if fresh:
            often = (np.ones(CLASSES) if totals is None else totals + 1).reshape(FAMILIES, MEMBERS)
            self.top_bias[:], self.bias[:] = np.log(often.sum(axis=1) / often.sum()), np.log(often / often.sum(axis=1, keepdims=True))

    def hidden(self, windows: np.ndarray) -> np.ndarray:
        total = self.shift + self.tables[0][windows[0]]
        for table, side in zip(self.tables[1:], windows[1:], strict=True):
            total += table[side]
        return np.tanh(total)

    def log_probability(self, windows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Of each word's class, given the classes around it."""
        order = np.argsort(classes, kind="stable")
        family, member = np.divmod(classes[order].astype(np.int64), MEMBERS)
        hidden, rows = self.hidden(windows[:, order]), np.arange(len(order))
        found = softmax(hidden @ self.top + self.top_bias)[rows, family]
        edges = np.searchsorted(family, np.arange(FAMILIES + 1))
        inner = np.empty((len(order), MEMBERS), np.float32)
        for f in np.flatnonzero(np.diff(edges)):
            part = slice(edges[f], edges[f + 1])
            inner[part] = hidden[part] @ self.out[f] + self.bias[f]
        out = np.empty(len(order))
        out[order] = np.log(np.maximum(found, 1e-30)) + np.log(np.maximum(softmax(inner)[rows, member], 1e-30))
        return out

    def step(self, part: int, at: object, change: np.ndarray, pace: float) -> None:
        """Adagrad on some rows of one part of the network."""
        self.paces[part][at] += change**2
        self.parts[part][at] -= pace * change / np.sqrt(self.paces[part][at])

    def learn(self, windows: np.ndarray, classes: np.ndarray, pace: float = 0.05) -> None:
        """One step on a batch."""
        order = np.argsort(classes, kind="stable")
        windows = windows[:, order]
        family, member = np.divmod(classes[order].astype(np.int64), MEMBERS)
        hidden, rows = self.hidden(windows), np.arange(len(order))
        slope = softmax(hidden @ self.top + self.top_bias)
        slope[rows, family] -= 1
        slope /= len(order)
        below = slope @ self.top.T
        edges = np.searchsorted(family, np.arange(FAMILIES + 1))
        used = np.flatnonzero(np.diff(edges))
        inner = np.empty((len(order), MEMBERS), np.float32)
        for f in used:
            part = slice(edges[f], edges[f + 1])
            inner[part] = hidden[part] @ self.out[f] + self.bias[f]
        softmax(inner)
        inner[rows, member] -= 1
        inner /= len(order)
        change = np.empty((len(used), HIDDEN, MEMBERS), np.float32)
        for i, f in enumerate(used):
            part = slice(edges[f], edges[f + 1])
            below[part] += inner[part] @ self.out[f].T
            change[i] = hidden[part].T @ inner[part]
        below *= 1 - hidden**2
        self.step(4, used, change, pace)
        self.step(5, used, np.add.reduceat(inner, edges[used], axis=0), pace)
        self.step(2, ..., hidden.T @ slope, pace)
        self.step(3, ..., slope.sum(axis=0), pace)
        self.step(1, ..., below.sum(axis=0), pace)
        for i, side in enumerate(windows):
            keys, sums = sums_by(side, below)
            self.step(0, (i, keys), sums, pace)


def train_round(texts: DataFrame, start: Network) -> Network:
    """The average of the networks that the tasks trained from ``start``."""
    first = start.numbers

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(first)
        seen = 0
        for batch in batches:
            for [rows] in rows_of(batch):
                classes = [np.frombuffer(row, np.uint16) for row in rows]
                around, target = np.concatenate([windows(x) for x in classes], axis=1), np.concatenate(classes)
                mixed = np.random.default_rng(seen).permutation(len(target))
                for at in range(0, len(mixed), BATCH):
                    some = mixed[at : at + BATCH]
                    network.learn(around[:, some], target[some])
                seen += len(target)
        if seen:
            filled = np.zeros(-(-len(first) // ROW) * ROW, np.float32)
            filled[: len(first)] = network.numbers
            table = filled.reshape(-1, ROW)
            columns = [pa.array(np.arange(len(table))), pa.array(np.full(len(table), float(seen))), *map(pa.array, table.T.copy())]
            yield pa.record_batch(columns, names)

    names = ["part", "weight", *(f"x{i}" for i in range(ROW))]
    schema = "part long, weight double, " + ", ".join(f"x{i} float" for i in range(ROW))
    mean = [(F.sum(F.col(f"x{i}") * F.col("weight")) / F.sum("weight")).alias(f"x{i}") for i in range(ROW)]
    rows = texts.select("classes").mapInArrow(train, schema).groupBy("part").agg(*mean).collect()
    return Network(np.array([r[1:] for r in sorted(rows)]).ravel()) if rows else start


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    network: Network

    def measured(self, texts: DataFrame) -> DataFrame:
        """``doc_id, n_words, log_probability, mean_log_probability`` of encoded texts."""
        network = self.network

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for doc_ids, rows, within in rows_of(batch):
                    texts = [np.frombuffer(row, np.uint16) for row in rows]
                    sizes = np.array([len(x) for x in texts])
                    around, classes = np.concatenate([windows(x) for x in texts], axis=1), np.concatenate(texts)
                    owner, sums = np.repeat(np.arange(len(texts)), sizes), np.array(within)
                    for at in range(0, len(classes), BATCH):
                        part = slice(at, at + BATCH)
                        sums += np.bincount(owner[part], network.log_probability(around[:, part], classes[part]), len(texts))
                    yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums)], ["doc_id", "n_words", "log_probability"])

        return texts.mapInArrow(measure, "doc_id long, n_words long, log_probability double").withColumn(
            "mean_log_probability", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words"))
        )


def learned(blocks: DataFrame, rounds: int = ROUNDS) -> tuple[LanguageModel, DataFrame]:
    """A model of indexed documents, and the documents as it encodes them."""
    vocabulary = Vocabulary.of(blocks)
    network = Network(totals=vocabulary.totals)
    texts = vocabulary.encoded(blocks)
    for _ in range(rounds):
        network = train_round(texts, network)
    return LanguageModel(vocabulary, network), texts


def train(docs: DataFrame, rounds: int = ROUNDS) -> LanguageModel:
    """Count all words and train the network on all documents."""
    return learned(indexed(docs), rounds)[0]


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_words, log_probability, mean_log_probability`` of every text."""
    return model.measured(model.vocabulary.encoded(indexed(docs)))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every text of ``documents`` is under a model of all of them."""
    model, texts = learned(indexed(read_table(spark, folder, "documents")))
    return model.measured(texts)
