"""Hard negatives for contrastive training: rows of another label that are almost as close.

Candidates are sorted along a Hilbert curve and stored in blocks, and every block has a
zone map: the least and the greatest value of each dimension.  Interval arithmetic on a
zone map bounds the scores that its rows can have with an anchor, so each anchor's
searches read only the blocks whose bounds reach into their window.

The first search finds the closest rows of the anchor's own label, its positives.  The
second finds, for each positive, the closest rows of other labels within a window below
the positive's score.  Scores are inner products of whole numbers and therefore exact.

Defined cases: rows without label or vector, with a NULL or non-finite component, or with
another length than most take no part, nor do components of 2**26 and more, whose scores
might not fit 64 bits.  Equal scores go to the smaller id.  A repeated row is a candidate
for its copies but never for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulfilment.llm.common import read_table, stored
from fulfilment.llm.vectors import common_width, lists, matrix
from fulfilment.session import broadcast_if_small

POSITIVES, NEGATIVES = 5, 10
#: The window below a positive's score, in percent of it.
WINDOW = (30, 90)
MOST = 1 << 26
BLOCK = 1024
#: The curve runs through this many dimensions, each cut into 2**BITS equally filled parts.
CURVE_DIMENSIONS, BITS = 12, 4
#: Rows from which the cuts are taken.
CUT_FROM = 4096
#: Anchors that are searched for together.
ANCHORS = 4096
#: Tasks among which the blocks of one group of anchors are dealt, at most.
STRIPS = 32
NONE = np.iinfo(np.int64).min


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of coordinates of ``bits`` bits."""
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swapped)
            x[i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    index = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            index = index << 1 | (row >> bit & 1)
    return index


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, by floating point where that is exact."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if largest < 2**53:
        return (anchors.astype(float) @ rows.astype(float).T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have in each zone."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return scores(up, low) + scores(down, high), scores(up, high) + scores(down, low)


class Searches:
    """Searches of one group of anchors: the best rows found so far for each."""

    def __init__(self, parts: list[pa.RecordBatch], width: int, k: int, same: bool) -> None:
        asked = pa.Table.from_batches(parts)
        self.row, self.of, self.least, self.most = (asked.column(c).to_numpy() for c in ("row", "of", "least", "most"))
        self.labels = asked.column("label").to_pylist()
        self.k, self.same = k, same
        _, first, self.anchor = np.unique(self.row, return_index=True, return_inverse=True)
        self.vectors = matrix(asked.column("values"), width, np.int64)[first]
        self.floor = self.least.copy()
        self.best = [np.zeros(0, np.int64)] * 4

    def fits(self, label: object) -> np.ndarray:
        """Which searches look at rows of a label."""
        return np.array([(x == label) == self.same for x in self.labels])

    def reach(self, label: object, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which searches may find something in each of some zones of one label."""
        least, most = bounds(self.vectors, low, high)
        return self.fits(label)[:, None] & (most[self.anchor] >= self.floor[:, None]) & (least[self.anchor] <= self.most[:, None])

    def look(self, label: object, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> None:
        """Search some rows of one label."""
        search = np.flatnonzero(self.reach(label, vectors.min(axis=0)[None], vectors.max(axis=0)[None])[:, 0])
        if not len(search):
            return
        anchors, place = np.unique(self.anchor[search], return_inverse=True)
        found = scores(self.vectors[anchors], vectors)[place]
        wanted = (found >= self.floor[search][:, None]) & (found <= self.most[search][:, None]) & (rows != self.row[search][:, None])
        if len(rows) > self.k:
            found = np.where(wanted, found, NONE)
            wanted &= found >= np.partition(found, -self.k, axis=1)[:, -self.k][:, None]
        at, row = np.nonzero(wanted)
        self.keep(search[at], found[at, row], ids[row], rows[row])

    def keep(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        search, score, ids, rows = (np.concatenate(x) for x in zip(self.best, (search, score, ids, rows), strict=True))
        order = np.lexsort((rows, ids, -score, search))
        search = search[order]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        order = order[rank < self.k]
        search = search[rank < self.k]
        self.best = [search, score[order], ids[order], rows[order]]
        full = rank[rank < self.k] == self.k - 1
        self.floor[search[full]] = self.best[1][full]

    def result(self) -> pa.RecordBatch:
        search, score, ids, rows = self.best
        return pa.record_batch([pa.array(x) for x in (self.row[search], self.of[search], rows, ids, score)], ["anchor", "of", "row", "vec_id", "score"])


FOUND = "anchor long, of long, row long, vec_id long, score long"


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[pa.RecordBatch], Iterator[pa.RecordBatch]]]:
    """Slices of sorted batches with one group, kind, block and label each: ``(fresh, asks, slice)``."""
    before = None
    for batch in batches:
        keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("group", "strip", "data", "block")]
        label = batch.column("label").dictionary_encode().indices.to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.any([k[1:] != k[:-1] for k in (*keys, label)], axis=0)) + 1
        for start, end in zip([0, *edges], [*edges, batch.num_rows], strict=True):
            if end > start:
                key = (int(keys[0][start]), int(keys[1][start]))
                yield key != before, bool(keys[2][start]), batch.slice(start, end - start)
                before = key


def in_one_pass(asked: DataFrame, data: DataFrame) -> DataFrame:
    """Searches and data of each ``group, strip`` one after the other in a task."""
    both = asked.withColumn("data", F.lit(False)).unionByName(data.withColumn("data", F.lit(True)), allowMissingColumns=True)
    return both.repartition("group", "strip").sortWithinPartitions("group", "strip", "data", "block", "label")


def zone_maps(rows: DataFrame, width: int) -> DataFrame:
    """A zone map for each label of a block, or several where files or batches part it."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, label = batch.column("block").to_numpy(), batch.column("label").dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (label[1:] != label[:-1])][: len(block)])
            if len(starts):
                values = matrix(batch.column("values"), width, np.int32)
                low, high = (lists(f.reduceat(values, starts, axis=0)) for f in (np.minimum, np.maximum))
                yield pa.record_batch([pa.array(block[starts]), batch.column("label").take(pa.array(starts)), low, high], ["block", "label", "low", "high"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.select("block", "label", "values").mapInArrow(describe, f"block long, label {label}, low array<int>, high array<int>")


class Candidates:
    """Rows in blocks along the curve, and their zone maps."""

    def __init__(self, vectors: DataFrame, width: int) -> None:
        self.width = width
        sample = vectors.orderBy(F.xxhash64("row"), "row").limit(CUT_FROM).select("values").collect()
        values = np.array([r["values"] for r in sample], float).reshape(-1, width)
        along = np.argsort(-values.std(axis=0), kind="stable")[:CURVE_DIMENSIONS]
        cuts = np.quantile(values[:, along], np.arange(1, 1 << BITS) / (1 << BITS), axis=0)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = matrix(batch.column("values"), width)[:, along]
                cells = np.stack([np.searchsorted(c, x, "right") for c, x in zip(cuts.T, points.T, strict=True)], axis=1)
                yield pa.record_batch([*batch.columns, pa.array(hilbert_index(cells, BITS))], [*batch.schema.names, "curve"])

        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema) + ", curve long"
        ordered = vectors.mapInArrow(place, schema).repartitionByRange("label", "curve", "row").sortWithinPartitions("label", "curve", "row")
        self.rows = stored(ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("block", F.floor(F.col("at") / BLOCK)), "candidate-blocks")
        self.zones = stored(zone_maps(self.rows, width), "zone-maps")
        self.strips = min(STRIPS, 1 + self.rows.count() // (64 * BLOCK))

    def search(self, asked: DataFrame, count: int, k: int, same: bool) -> DataFrame:
        """The ``k`` best rows for each search, of its own label or of all others.

        ``asked`` has ``group, row, of, label, values, least, most``: one row for each
        search, with its window.  ``count`` tells how many groups there are.
        """
        width, every = self.width, lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asks: list[pa.RecordBatch] = []
            searches = None
            for fresh, is_data, part in groups(batches):
                if fresh:
                    asks, searches = [], None
                if not is_data:
                    asks.append(part)
                elif asks:
                    searches = searches or Searches(asks, width, k, same)
                    low, high = (matrix(part.column(c), width, np.int64) for c in ("values", "high"))
                    if searches.reach(part.column("label")[0].as_py(), low, high).any():
                        yield part.select(["group", "block"]).slice(0, 1)

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asks: list[pa.RecordBatch] = []
            searches = None
            for fresh, is_data, part in groups(batches):
                if fresh:
                    if searches:
                        yield searches.result()
                    asks, searches = [], None
                if not is_data:
                    asks.append(part)
                elif asks:
                    searches = searches or Searches(asks, width, k, same)
                    for start in range(0, part.num_rows, BLOCK):
                        rows = part.slice(start, BLOCK)
                        searches.look(rows.column("label")[0].as_py(), matrix(rows.column("values"), width, np.int64), *(rows.column(c).to_numpy() for c in ("row", "vec_id")))
            if searches:
                yield searches.result()

        strip = F.pmod(F.xxhash64("block"), F.lit(self.strips)).cast("int").alias("strip")
        dealt = stored(asked.select("*", every(self.strips).alias("strip"), F.lit(-1).cast("long").alias("block")), "searches")
        zones = self.zones.select("block", "label", F.col("low").alias("values"), "high", every(count).alias("group"), strip)
        chosen = stored(in_one_pass(dealt, zones).mapInArrow(choose, "group int, block long").distinct(), "chosen-blocks")
        read = self.rows.join(broadcast_if_small(chosen, 1_000_000), "block").select("group", strip, "block", "row", "vec_id", "label", "values")
        found = in_one_pass(dealt, read).mapInArrow(look, FOUND)
        best = Window.partitionBy("anchor", "of").orderBy(F.desc("score"), "vec_id", "row")
        return stored(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "found-rows")


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or NULL where a vector can't take part."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < MOST))
    return F.when(fine & (F.size(vector) > 0), F.transform(scaled, lambda x: x.cast("int")))


def mine(
    vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """The hardest negatives for each positive of the rows that ``anchors`` marks.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        "vec_id", "label", whole_numbers(F.col("embedding"), scale).alias("values"), F.coalesce(anchors, F.lit(False)).alias("asks")
    ).where("label IS NOT NULL AND values IS NOT NULL")
    width = common_width(usable, "values")
    if width is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    usable = stored(usable.where(F.size("values") == width).withColumn("row", F.monotonically_increasing_id()), "whole-vectors")
    candidates = Candidates(usable, width)
    asking = candidates.rows.where("asks")
    count = 1 + asking.count() // ANCHORS
    cuts = sorted(set(asking.approxQuantile("at", [i / count for i in range(1, count)], 0.1 / count))) if count > 1 else []
    if cuts:
        borders = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="place", outputCol="bucket")
        asking = borders.transform(asking.withColumn("place", F.col("at").cast("double")))
    group = (F.col("bucket") if cuts else F.lit(0)).cast("int").alias("group")
    asking = stored(asking.select(group, "row", F.col("vec_id").alias("anchor_id"), "label", "values"), "anchors")
    long = lambda x: F.lit(x).cast("long")
    closest = candidates.search(
        asking.select("group", "row", long(-1).alias("of"), "label", "values", long(-(2**62)).alias("least"), long(2**62).alias("most")), len(cuts) + 1, positives, same=True
    ).select(F.col("anchor").alias("row"), F.col("row").alias("of"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = window
    pairs = asking.join(closest, "row")
    windows = pairs.select(
        "group", "row", "of", "label", "values",
        F.expr(f"-((-{low} * positive_score - pmod(-{low} * positive_score, 100)) div 100)").alias("least"),
        F.expr(f"({high} * positive_score - pmod({high} * positive_score, 100)) div 100").alias("most"),
    ).where("least <= most")
    found = candidates.search(windows, len(cuts) + 1, negatives, same=False).select(
        F.col("anchor").alias("row"), "of", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return pairs.join(found, ["row", "of"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every ``embeddings`` row whose id is divisible by 100.

    Labels of ids divisible by 7 move on by one, so that no label is a single cluster.
    """
    rows = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
