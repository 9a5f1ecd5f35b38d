"""Connected components of links between documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulfilment.llm.common import stored

#: Links that a task contracts at once.
CONTRACTED = 1 << 20


def contracted(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that hang each node on the smallest one that the given links lead to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while (apart := least[left] != least[right]).any():
        left, right = left[apart], right[apart]
        x, y = least[left], least[right]
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while (least[least] != least).any():
            least = least[least]
    hung = least != np.arange(len(nodes))
    return nodes[hung], nodes[least[hung]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def links() -> pa.RecordBatch:
        ends = contracted(*(np.concatenate([x.column(i).to_numpy(zero_copy_only=False) for x in held]) for i in (0, 1)))
        return pa.record_batch([pa.array(x, pa.int64()) for x in ends], ["a", "b"])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(x.num_rows for x in held) >= CONTRACTED:
            yield links()
            held = []
    if held:
        yield links()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of the links ``a, b``.

    The component is its smallest node.  In each round every task first contracts the
    links that it reads.  Then all smaller neighbours of a node hang on the smallest of
    them, and each node hangs on what its neighbour hangs on, until every node hangs on
    the smallest of its component; a chain of n links takes about log n rounds.
    """
    edges = links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    while True:
        least = F.min("b").over(Window.partitionBy("a"))
        met = stored(edges.mapInArrow(_contract, "a long, b long").withColumn("least", least), "links")
        below = met.groupBy(F.col("a").alias("b")).agg(F.min("least").alias("next"))
        if met.where("b <> least").isEmpty() and met.join(below, "b", "left_semi").isEmpty():
            break
        hung = met.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = hung.join(below, "b", "left").select("a", F.coalesce("next", "b").alias("b"))
    roots = met.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return met.select(F.col("a").alias("node"), F.col("b").alias("component")).distinct().unionByName(roots)
