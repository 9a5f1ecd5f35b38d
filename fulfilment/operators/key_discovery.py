"""Which columns identify a row: all smallest unique column sets of a table.

Two different rows that agree in some columns disprove that set of columns for good,
together with all sets within it.  Two bounded samples therefore rule out most sets on the
driver: rows from anywhere, and rows that share a value with others, such as whole
deliveries.  The smallest sets left are then tested on all rows by a hash of their values,
first on a small share of the hashes, which finds repeats cheaply, and at last on every
one.  Only that last test can confirm a set.  Rows whose hashes are equal are compared by
their values, so a set is never ruled out because of a hash.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_ROWS = 4000
#: One in so many values takes part in the first test on all rows.
FIRST_SHARE = 64
#: Most pairs of rows that are fetched for a set whose values repeat.
EXAMPLES = 256

Columns = tuple[str, ...]


def repeated_in(rows: list, columns: Columns) -> set[Columns]:
    """The sets of ``columns`` whose values repeat among a few different rows."""
    found: set[Columns] = set()
    groups: dict[Columns, np.ndarray] = {(): np.zeros(len(rows), np.int64)}
    for c in columns:
        numbers: dict = {}
        own = np.array([numbers.setdefault(r[c], len(numbers)) for r in rows], np.int64)
        for s, before in list(groups.items()):
            groups[(*s, c)] = np.unique(before * (len(numbers) + 1) + own, return_inverse=True)[1]
    for s, group in groups.items():
        if s and len(rows) and group.max() + 1 < len(rows):
            found.add(s)
    return found


def neighbours(rows: DataFrame, sample: list) -> list:
    """A few rows that share a value of some column with others.

    Only columns count whose values rarely repeat in ``sample``; for the others it holds
    enough neighbours itself.
    """
    varied = [c for c in rows.columns if 2 * len({r[c] for r in sample}) > len(sample)]
    share = max(1, rows.count() * max(1, len(varied)) // SAMPLE_ROWS)
    near = [F.pmod(F.xxhash64(c), F.lit(share)) == 0 for c in varied]
    return rows.where(reduce(Column.__or__, near, F.lit(False))).orderBy(F.xxhash64(*rows.columns)).limit(2 * SAMPLE_ROWS).collect()


def fingerprint(columns: Columns) -> Column:
    """A hash of the values in ``columns``, NULL being a value of its own."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def repeated(rows: DataFrame, columns: Columns) -> bool:
    """Whether the values of ``columns`` repeat in ``rows``."""
    return not rows.groupBy(*columns).count().where("count > 1").isEmpty()


def agreements(rows: DataFrame, sets: Collection[Columns], share: int = 1) -> set[Columns]:
    """Columns in which two rows agree, covering each of ``sets`` whose values repeat.

    Looks at one in ``share`` hashes.  Only hashes cross the network.  They are dealt
    before they are counted, as hardly any repeat and each task would otherwise
    remember all of its rows.
    """
    numbered = dict(enumerate(sorted(sets)))
    each = rows.select(F.inline(F.array(*[F.struct(F.lit(i).alias("set"), fingerprint(s).alias("hash")) for i, s in numbered.items()])))
    if share > 1:
        each = each.where(F.pmod("hash", F.lit(share)) == 0)
    twice = each.repartition("hash").groupBy("set", "hash").count().where("count > 1")
    part = F.pmod(F.xxhash64("hash"), F.lit(EXAMPLES)).alias("part")
    hashes: dict[int, list[int]] = {}
    for r in twice.groupBy("set", part).agg(F.min("hash").alias("hash")).collect():
        hashes.setdefault(r["set"], []).append(r["hash"])
    if not hashes:
        return set()
    known = {i: fingerprint(numbered[i]).isin(h) for i, h in hashes.items()}
    chosen = [F.when(known[i], F.struct(F.lit(i).alias("set"), fingerprint(numbered[i]).alias("hash"))) for i in hashes]
    few = rows.where(reduce(Column.__or__, known.values()))
    row = F.struct(*rows.columns)
    pairs = few.select(row.alias("row"), F.explode(F.array_compact(F.array(*chosen))).alias("of")).groupBy("of").agg(F.min("row").alias("a"), F.max("row").alias("b"))
    found = {tuple(c for c in rows.columns if p["a"][c] == p["b"][c]) for p in pairs.collect()}
    unclear = without({numbered[i] for i in hashes}, found)
    return found | {s for s in unclear if repeated(rows, s)}


def smallest(sets: Collection[Columns]) -> set[Columns]:
    """The sets that contain no other of them."""
    return {s for s in sets if not any(set(o) < set(s) for o in sets)}


def without(sets: Collection[Columns], wrong: Collection[Columns]) -> set[Columns]:
    """The sets that lie in none of the disproved ones."""
    return {s for s in sets if not any(set(s) <= set(w) for w in wrong)}


def smallest_keys(rows: DataFrame) -> list[Columns]:
    """All smallest unique column sets of ``rows``, which are different and stored."""
    every = [s for n in range(1, len(rows.columns) + 1) for s in combinations(rows.columns, n)]
    whole = tuple(rows.columns)
    sample = rows.orderBy(F.xxhash64(*rows.columns)).limit(SAMPLE_ROWS).collect()
    possible = {whole} | set(every) - repeated_in(sample, whole) - repeated_in(neighbours(rows, sample), whole)
    keys: set[Columns] = set()
    while tested := smallest(possible) - keys:
        for share in (FIRST_SHARE, 1):
            left = (tested & possible) - {whole}
            possible = without(possible, agreements(rows, left, share)) if left else possible
        keys |= tested & possible
    return sorted(keys, key=lambda s: (len(s), s))


def source_key_discovery(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The smallest keys of each table and how many different rows lack part of them.

    ``tables`` holds the different rows of each table, stored.
    """
    found = []
    for name, rows in tables.items():
        keys = smallest_keys(rows)
        empty = [F.count_if(F.greatest(*[F.col(c).isNull() for c in k], F.lit(False))) for k in keys]
        counts = rows.agg(*[e.alias(str(i)) for i, e in enumerate(empty)]).first()
        found += [(name, ",".join(k), counts[i]) for i, k in enumerate(keys)]
    return spark.createDataFrame(found, "table_name string, key_columns string, rows_with_null long")
