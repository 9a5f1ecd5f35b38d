"""Reading tables, held-out rows and stored intermediate results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfilment.session import run_dir

FOLDS = 3
HELD_OUT_FOLD = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the third that no model learns from."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    What follows starts from files, so a lost executor repeats only its own
    reads and never the work that made the rows.
    """
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one when ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_number(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number of its own for each row, in the order of ``doc_id``.

    Ids that are all given and different are such numbers already.  Otherwise the rows
    are sorted by id, rows without one last, and stored with their new numbers.
    """
    number = F.col("doc_id").cast("long")
    unclear = docs.groupBy(number.alias("doc_id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL")
    if unclear.isEmpty():
        return docs.withColumn(name, number)
    order = [number.asc_nulls_last(), F.xxhash64("text")]
    return stored(docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id()), "numbered-rows")


def rows_of(batch: pa.RecordBatch, size: int = 256) -> Iterator[tuple[list, ...]]:
    """The columns of an Arrow batch as lists, ``size`` rows at a time."""
    for start in range(0, batch.num_rows, size):
        yield tuple(column.to_pylist() for column in batch.slice(start, size).columns)


class Numbered(dict):
    """Words numbered in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def last(self, count: int) -> list[str]:
        """The newest ``count`` words, oldest first."""
        return list(islice(reversed(self), count))[::-1]


def character_class(member: Iterable[str]) -> str:
    """The inside of a ``[...]`` that matches the given characters, as ranges."""
    ranges: list[list[int]] = []
    for point in map(ord, member):
        if ranges and point == ranges[-1][1] + 1:
            ranges[-1][1] = point
        else:
            ranges.append([point, point])
    return "".join(f"\\U{first:08x}-\\U{last:08x}" for first, last in ranges)


def unicode_classes() -> tuple[str, str, str]:
    """Letters, numbers and white space below U+10000, for the ``re`` module.

    ``re`` has no ``\\p{L}``, but runs twice as fast as the engines that do.
    """
    import regex

    plane = "".join(chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000)
    letters, numbers, spaces = (character_class(regex.findall(p, plane)) for p in (r"\p{L}", r"\p{N}", r"\s"))
    return letters, numbers, spaces


_ODD = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def odd_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of an odd number and of its inverse modulo 2**64.

    With them, sums over a text give the hash of any part of it, wherever it stands.
    """
    global _powers
    if len(_powers[0]) < size:
        size = 1 << size.bit_length()
        _powers = tuple(
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, x, np.uint64)]))
            for x in (_ODD, pow(_ODD, -1, 1 << 64))
        )
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = np.arange(1, 257, dtype=np.uint64)


def word_hashes(text: bytes, in_word: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; ``in_word`` says which bytes words are made of."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.take(in_word, data, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = odd_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])
