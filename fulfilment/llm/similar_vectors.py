"""Near duplicates among vectors, found with an inverted multi-index.

Each half of a vector has a codebook of its own.  A pair of codewords, one for each
half, is a cell of a grid, and every vector is listed in the cell of its two nearest
codewords.  Whether a neighbour fell into another cell depends on how far the vector
lies from the border between the two codewords, so a vector visits cells in the order
of that distance, walking both halves' sorted lists at once.  It stops where a
neighbour just within the threshold is found with the wanted recall; closer ones are
found more often.  Every pair met this way is checked exactly.

Equal vectors are compared once.  Crowded cells are split into parts of bounded size,
and a part tells how many neighbours each vector has in it and one of them that they
are connected with, never all pairs.

Defined cases: vectors that are NULL, zero or hold a NULL or non-finite component, or
have another length than most, or no label, link with nothing and stand for themselves.
Repeated rows link with each other, also when they share an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfilment.llm.common import read_table, stored
from fulfilment.llm.components import components
from fulfilment.llm.neighbours import usable
from fulfilment.llm.vectors import common_width, lists, matrix
from fulfilment.session import broadcast_if_small

SIMILARITY = 0.93
#: Share of the neighbours exactly at the threshold that the visited cells hold.
RECALL = 0.99
#: Vectors from which the codebooks are learned.
LEARNED_FROM = 10_000
MOST_CODEWORDS = 256
PER_CELL = 256
#: Most vectors of a cell that one task holds, and most visitors it compares with them.
PART, VISITORS = 2048, 8192


def codebook(points: np.ndarray, size: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """Centres of ``points`` by Lloyd's algorithm."""
    centres = points[np.random.default_rng(seed).permutation(len(points))[:size]].copy()
    for _ in range(rounds):
        near = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        for i in np.unique(near):
            centres[i] = points[near == i].mean(axis=0)
    return centres


@dataclass
class Grid:
    """Two codebooks, and how far beyond a border a vector still looks."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    @classmethod
    def learn(cls, sample: np.ndarray, rows: int, similarity: float, recall: float) -> Grid:
        """The grid for ``rows`` vectors, learned from some of them, of length 1."""
        size = int(np.clip(np.sqrt(rows / PER_CELL), 1, min(MOST_CODEWORDS, len(sample))))
        middle = sample.shape[1] // 2
        grid = cls((codebook(sample[:, :middle], size), codebook(sample[:, middle:], size)))
        aside = np.random.default_rng(2).normal(size=sample.shape)
        aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        moved = similarity * sample + np.sqrt(1 - similarity**2) * aside
        every = np.arange(len(sample))
        beyond = sum(b[every, c] for (_, b), (c, _) in zip(grid.borders(sample), grid.borders(moved), strict=True))
        grid.reach = float(np.quantile(beyond, recall, method="higher"))
        return grid

    def borders(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half, the nearest codeword and the squared distances to the borders with all."""
        out, start = [], 0
        for book in self.books:
            half = vectors[:, start : start + book.shape[1]]
            start += book.shape[1]
            far = (book**2).sum(axis=1) - 2 * half @ book.T
            near = far.argmin(axis=1)
            apart = np.linalg.norm(book[:, None] - book[None], axis=2)
            beyond = (far - far[np.arange(len(far)), near][:, None]) / (2 * np.maximum(apart[near], 1e-12))
            out.append((near, beyond**2))
        return out

    def visited(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cell of each vector, and pairs of a vector's place and another cell it visits."""
        (near, first), (close, second) = self.borders(vectors)
        size = len(self.books[1])
        along, across = np.argsort(first, axis=1, kind="stable"), np.argsort(second, axis=1, kind="stable")
        first, second = np.take_along_axis(first, along, axis=1), np.take_along_axis(second, across, axis=1)
        places, cells = [], []
        for step in range(first.shape[1]):
            at, other = np.nonzero(second <= self.reach - first[:, step : step + 1])
            if not len(at):
                break
            places.append(at)
            cells.append(along[at, step] * size + across[at, other])
        own = near * size + close
        at, cell = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (places, cells))
        away = cell != own[at]
        return own, at[away], cell[away]


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors with length 1, whatever their size."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def listed(vectors: DataFrame, grid: Grid, width: int) -> DataFrame:
    """``vectors`` with their ``cell`` and the other cells they visit, as ``visits``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                vectors = unit(matrix(part.column("embedding"), width))
                own, at, cells = grid.visited(vectors)
                order = np.argsort(at, kind="stable")
                ends = np.searchsorted(at[order], np.arange(len(own) + 1)).astype(np.int32)
                visits = pa.ListArray.from_arrays(pa.array(ends), pa.array(cells[order]))
                given = [part.column(c) for c in ("node", "label", "copies")]
                yield pa.record_batch([*given, lists(vectors), pa.array(own), visits], names)

    names = ["node", "label", "copies", "vector", "cell", "visits"]
    label = vectors.schema["label"].dataType.simpleString()
    schema = f"node long, label {label}, copies long, vector array<double>, cell long, visits array<long>"
    return stored(vectors.mapInArrow(place, schema), "listed-vectors")


def dealt(vectors: DataFrame) -> DataFrame:
    """Every vector as a member of its cell and as a visitor of others.

    ``cell, part, share`` is one task's work: ``part`` numbers the members of a
    crowded cell, ``share`` its visitors.
    """
    sizes = (
        vectors.select("cell", F.lit(1).alias("members"), F.lit(0).alias("visitors"))
        .unionByName(vectors.select(F.explode("visits").alias("cell"), F.lit(0).alias("members"), F.lit(1).alias("visitors")))
        .groupBy("cell")
        .agg(F.sum("members").alias("members"), F.sum("visitors").alias("visitors"))
    )
    parts = F.col("members") / PART
    shares = (F.col("visitors") + F.when(parts >= 1, F.col("members")).otherwise(0)) / VISITORS
    crowded = sizes.select("cell", F.floor(parts).alias("more_parts"), F.floor(shares).alias("more_shares")).where("more_parts + more_shares > 0")
    crowded = broadcast_if_small(stored(crowded, "crowded-cells"), 1_000_000)
    more = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    deal = lambda c, salt: F.pmod(F.xxhash64("node", F.lit(salt)), more(c) + 1)
    given = ["node", "label", "copies", "vector"]
    members = (
        vectors.join(crowded, "cell", "left")
        .withColumn("part", deal("more_parts", 0))
        .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), more("more_shares"))))
        .select("cell", "part", "share", *given, "visits", F.lit(None).cast("long").alias("home"))
    )
    visitors = (
        vectors.select(F.explode("visits").alias("to"), "cell", *given)
        .join(crowded.withColumnRenamed("cell", "to"), "to", "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), more("more_parts"))))
        .select(F.col("to").alias("cell"), "part", deal("more_shares", 1).alias("share"), *given, F.lit(None).cast("array<long>").alias("visits"), F.col("cell").alias("home"))
    )
    parts_before = (
        vectors.join(crowded.where("more_parts > 0"), "cell")
        .withColumn("own", deal("more_parts", 0))
        .where("own > 0")
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("own") - 1)))
        .select("cell", "part", deal("more_shares", 1).alias("share"), *given, F.lit(None).cast("array<long>").alias("visits"), F.col("cell").alias("home"))
    )
    return members.unionByName(visitors).unionByName(parts_before)


def connected(links: np.ndarray) -> np.ndarray:
    """For each row a column that it is connected with, or -1.

    The first rows of ``links`` are the columns themselves, the others visitors.
    """
    root = np.full(len(links), -1)
    size = links.shape[1]
    for start in np.flatnonzero(links.sum(axis=0) > links.diagonal()):
        if root[start] >= 0:
            continue
        fresh = np.array([start])
        while len(fresh):
            reached = np.flatnonzero(links[:, fresh[fresh < size]].any(axis=1) & (root < 0))
            root[reached] = start
            visitors = reached[reached >= size]
            through = np.flatnonzero(links[visitors].any(axis=0) & (root[:size] < 0)) if len(visitors) else visitors
            root[through] = start
            fresh = np.concatenate([reached[reached < size], through])
    return root


FOUND = "node long, root long, n_links long"


def linked(members: DataFrame, similarity: float, width: int) -> DataFrame:
    """For each vector its number of neighbours in each part, and one connected vector."""

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        cell, share = key[0].as_py(), key[2].as_py()
        home = rows.column("home").combine_chunks()
        visits = home.is_valid().to_numpy(zero_copy_only=False)
        order = np.argsort(visits, kind="stable")
        rows, visits = rows.take(pa.array(order)), visits[order]
        node, copies = (rows.column(c).to_numpy() for c in ("node", "copies"))
        home = rows.column("home").combine_chunks().fill_null(cell).to_numpy(zero_copy_only=False)
        vectors = matrix(rows.column("vector"), width)
        labels = rows.column("label").combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
        out = []
        for label in np.unique(labels[~visits]):
            at = np.flatnonzero(labels == label)
            size = int((~visits[at]).sum())
            own, guests = at[:size], at[size:]
            links = np.empty((len(at), size), bool)
            for start in range(0, len(at), 1024):
                links[start : start + 1024] = vectors[at[start : start + 1024]] @ vectors[own].T >= similarity
            links[np.arange(size), np.arange(size)] = False
            if not links.any():
                continue
            count = np.zeros(len(at), np.int64)
            if share == 0:
                count[:size] = links[:size] @ copies[own]
            count[size:] = links[size:] @ copies[own]
            # A member that visits the guest's cell counts it there; the others count it here.
            met = np.flatnonzero(links[size:].any(axis=1))
            seen = rows.column("visits").take(pa.array(own)).to_pylist() if len(met) else []
            homes, which = np.unique(home[guests[met]], return_inverse=True)
            back = np.array([np.isin(homes, x) for x in seen]).reshape(size, len(homes)) if len(met) else None
            if len(met):
                count[:size] += ((links[size:][met] & ~back.T[which]) * copies[guests[met]][:, None]).sum(axis=0)
            root = connected(links)
            some = np.flatnonzero(root >= 0)
            out.append((node[at[some]], node[own[root[some]]], count[some]))
        columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["node", "root", "n_links"])

    return stored(members.groupBy("cell", "part", "share").applyInArrow(compare, FOUND), "linked-vectors")


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Groups of vectors with one label that are connected by a cosine of at least ``similarity``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns for every row
    ``vec_id``, ``n_links`` (other rows linked with it), ``component_id`` (the smallest
    id of its group) and ``kept``, which is true for that id.
    """
    rows = stored(
        vectors.select(
            F.monotonically_increasing_id().alias("row"), "vec_id", "label",
            F.when(usable(F.col("embedding")) & F.col("label").isNotNull(), F.col("embedding")).alias("embedding"),
        ),
        "vectors",
    )
    good = rows.where("embedding IS NOT NULL")
    width = common_width(good)
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if width is None:
        return alone.withColumn("kept", F.lit(True))
    good = good.where(F.size("embedding") == width)
    different = stored(
        good.groupBy("label", "embedding").agg(F.min("row").alias("node"), F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies")),
        "different-vectors",
    )
    sample = different.orderBy(F.xxhash64("node"), "node").limit(LEARNED_FROM).select("embedding").collect()
    grid = Grid.learn(unit(np.array([r["embedding"] for r in sample], float)), different.count(), similarity, recall)
    found = linked(dealt(listed(different, grid, width)), similarity, width)
    counts = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = different.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    known = placed.join(least, "component").join(counts, "node", "left").select(
        "label", "embedding", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of one label among all ``embeddings``."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
