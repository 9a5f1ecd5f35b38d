"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a few hundred pivots, the
ones with the largest inner product first.  Each block of rows keeps an inverted
file per pivot: where in its order every row has that pivot.  A query walks the
files of its own pivots, which sums up to the footrule distance between its order
and every row's, and the closest share of the rows is ranked again by the exact
inner product.

Rows and queries are dealt into blocks of bounded size, so memory stays the same
however many there are and however alike they look.

Defined cases: vectors that are NULL, zero or hold a NULL or non-finite component
take no part, nor do those of another length than most.  Equal scores go to the
smaller id.  A repeated row is a candidate for its copies but never for itself,
and each copy is a query of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulfilment.llm.common import read_table, stored

NEAREST = 20
PIVOTS = 256
#: How many pivots a row's order holds; all others count as one place further.
ORDERED = 64
#: Share of a block's rows that is ranked again exactly, and the least number.
RERANKED = 0.4
LEAST_RERANKED = 512
ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048

RESULT = "query_row long, query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite and one not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector in order."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :ORDERED]


def inverted_files(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each pivot, the place that every vector gives it."""
    order = pivot_order(vectors, pivots)
    places = np.full((len(pivots), len(vectors)), order.shape[1], np.uint16)
    places[order, np.arange(len(vectors))[:, None]] = np.arange(order.shape[1], dtype=np.uint16)
    return places


def footrule(order: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Footrule distances of one order to all rows, halved and up to a constant.

    With i and j as a pivot's places on both sides, the terms |i - j| of the
    query's pivots and the rest of the row's add up to twice the sum of
    max(i, j), less what is the same for every row.
    """
    total = np.zeros(places.shape[1], np.uint16)
    for i, pivot in enumerate(order):
        total += np.maximum(places[pivot], np.uint16(i))
    return total


def search_block(
    queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of a block for each query: query, row, score."""
    places = inverted_files(vectors.astype(np.float32), pivots)
    keep = min(len(rows), max(LEAST_RERANKED, int(RERANKED * len(rows)))) - 1
    found = []
    for q, order in enumerate(pivot_order(queries.astype(np.float32), pivots)):
        distance = footrule(order, places)
        near = np.flatnonzero(distance <= np.partition(distance, keep)[keep])
        near = near[rows[near] != query_rows[q]]
        scores = np.einsum("ij,j->i", vectors[near], queries[q])
        if len(near) > k:
            good = scores >= -np.partition(-scores, k - 1)[k - 1]
            near, scores = near[good], scores[good]
        best = np.lexsort((ids[near], -scores))[:k]
        found.append((np.full(len(best), q), near[best], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def nearest(vectors: DataFrame, queries: Column, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest rows by inner product for every row that ``queries`` marks.

    ``vectors`` has ``vec_id`` and ``embedding``; returns ``query_id, rank, vec_id,
    score``.
    """
    spark = vectors.sparkSession
    rows = stored(
        vectors.select("vec_id", "embedding", F.coalesce(queries, F.lit(False)).alias("asked"))
        .where(usable(F.col("embedding")))
        .withColumn("row", F.monotonically_increasing_id()),
        "vectors",
    )
    widths = rows.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("asked").cast("long")).alias("asked"))
    most = widths.orderBy(F.desc("n"), "width").first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = most["width"]
    rows = rows.where(F.size("embedding") == width)
    sample = rows.orderBy(F.xxhash64("row"), "row").limit(PIVOTS).select("embedding").collect()
    pivots = np.array([r["embedding"] for r in sample], np.float32)
    row_blocks, query_blocks = 1 + most["n"] // ROWS_PER_BLOCK, 1 + most["asked"] // QUERIES_PER_BLOCK
    deal = lambda blocks: F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    columns = ["row", "vec_id", "embedding"]
    sides = rows.select(*columns, F.lit(False).alias("asks"), deal(row_blocks).alias("row_block"), every(query_blocks).alias("query_block")).unionByName(
        rows.where("asked").select(*columns, F.lit(True).alias("asks"), deal(query_blocks).alias("query_block"), every(row_blocks).alias("row_block"))
    )

    def search(block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy()
        ask, have = block.filter(pa.array(asks)), block.filter(pa.array(~asks))
        if not ask.num_rows or not have.num_rows:
            return pa.table({c: pa.array([], t) for c, t in (("query_row", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()))})
        query_rows, ids = ask.column("row").to_numpy(), have.column("vec_id").to_numpy()
        q, r, scores = search_block(
            _matrix(ask.column("embedding"), width), query_rows, _matrix(have.column("embedding"), width), have.column("row").to_numpy(), ids, pivots, k
        )
        return pa.table({"query_row": query_rows[q], "query_id": ask.column("vec_id").to_numpy()[q], "vec_id": ids[r], "score": scores})

    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        sides.groupBy("row_block", "query_block")
        .applyInArrow(search, RESULT)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every row whose id is divisible by 20."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
