"""Reports on what stands out, against brute force on made-up rows."""

import datetime as dt
import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fulfilment.operators import key_discovery, patterns, stock
from fulfilment.plans import gold
from fulfilment.session import run_dir
from tests import frames

DAY = dt.date(2025, 1, 1)
KEYS_OF_ITEMS = ["delivery,item,quantity", "delivery,plant,quantity", "delivery,unit,quantity"]


@pytest.mark.parametrize("seed", range(3))
def test_smallest_keys_equal_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(key_discovery, "SAMPLE_ROWS", 5)
    rng = random.Random(seed)
    names = ("a", "b", "c", "d", "e")
    rows = {tuple(rng.choice([None, *range(n)]) for n in (2, 3, 8, 15, 40)) for _ in range(60)}
    df = spark.createDataFrame(sorted(rows, key=str), ", ".join(f"{n} int" for n in names))
    unique = [s for n in range(1, 6) for s in combinations(range(5), n) if len({tuple(r[i] for i in s) for r in rows}) == len(rows)]
    want = {tuple(names[i] for i in s): sum(any(r[i] is None for i in s) for r in rows) for s in unique if not any(set(o) < set(s) for o in unique)}
    got = key_discovery.source_key_discovery(spark, {"t": df}).collect()
    assert {tuple(r.key_columns.split(",")): r.rows_with_null for r in got} == want


def test_equal_hashes_of_different_values_disprove_no_key(spark, monkeypatch):
    monkeypatch.setattr(key_discovery, "fingerprint", lambda columns: F.pmod(F.xxhash64(*columns), F.lit(5)))
    df = spark.range(300).select(F.col("id").alias("a"), (F.col("id") % 150).alias("b"), (F.col("id") % 4).alias("c"))
    assert {r.key_columns for r in key_discovery.source_key_discovery(spark, {"t": df}).collect()} == {"a", "b,c"}


def test_rare_repeats_need_few_tests_on_all_rows(spark, monkeypatch):
    """Deliveries in which one item in fifty comes twice, with another quantity."""
    tested = []
    on_all_rows = key_discovery.agreements
    monkeypatch.setattr(key_discovery, "SAMPLE_ROWS", 1000)
    monkeypatch.setattr(key_discovery, "agreements", lambda rows, sets, share=1: tested.extend(sets) or on_all_rows(rows, sets, share))
    n = F.col("id")
    items = spark.range(40_000).select((n / 2).cast("int").alias("delivery"), (n % 2).alias("item"), (n % 7).alias("plant"), (n % 3).alias("unit"), F.lit(0).alias("quantity"))
    df = items.unionByName(items.where("delivery % 50 = 0").withColumn("quantity", F.lit(1)))
    assert [r.key_columns for r in key_discovery.source_key_discovery(spark, {"t": df}).collect()] == KEYS_OF_ITEMS
    assert len(tested) <= 2 * len(KEYS_OF_ITEMS)


def test_keys_of_tables_without_rows(spark):
    df = spark.createDataFrame([], "a int, b int")
    assert {r.key_columns for r in key_discovery.source_key_discovery(spark, {"t": df}).collect()} == {"a", "b"}


def split_by_hand(series):
    """The same splits by recursion with floating point."""
    e, o = sum(x for x, _ in series), sum(x for _, x in series)
    gaps = [abs(sum(y for _, y in series[:i]) - sum(x for x, _ in series[:i]) * o / e) for i in range(1, len(series))]
    if not gaps or max(gaps) <= 2 * math.sqrt(o * (e - o) / e) + 1e-9:
        return [len(series)]
    at = next(i for i, g in enumerate(gaps, 1) if g >= max(gaps) - 1e-9)
    return split_by_hand(series[:at]) + split_by_hand(series[at:])


def test_known_shifts_are_found(spark):
    rng = random.Random(4)
    level = lambda unit, day: 0.9 if day < 40 or unit == "steady" else 0.5 if day < 90 else 0.8
    rows = [(unit, DAY + dt.timedelta(day), 50, sum(rng.random() < level(unit, day) for _ in range(50))) for unit in ("moved", "steady", None) for day in range(120)]
    rows += [("none", DAY, 0, 0), ("one", DAY, 5, 2)]
    daily = spark.createDataFrame(rows, "business_unit string, actual_delivery_date date, eligible_items long, otif_items long")
    found = {}
    for r in patterns.otif_shift_detection(daily).collect():
        found.setdefault(r.business_unit, []).append(r)
    for unit in ("moved", "steady", None):
        sizes = split_by_hand([(e, o) for u, _, e, o in rows if u == unit])
        edges = [sum(sizes[:i]) for i in range(1, len(sizes))]
        assert sorted(r.shift_date for r in found.get(unit, [])) == [DAY + dt.timedelta(e) for e in edges]
    assert any(abs((r.shift_date - DAY).days - 40) <= 3 and r.pct_before > 80 and r.pct_after < 60 for r in found["moved"])
    assert not {"none", "one"} & set(found)


def test_a_sample_of_samples_is_the_sample(spark):
    fact = gold.fact_delivery_item(frames.sources(spark)).cache()
    whole = patterns.audit_sample(fact, size=1)
    parts = [patterns.audit_sample(fact.where(c), size=1).drop("draw_number") for c in ("delivery_id < '8000000003'", "delivery_id >= '8000000003'")]
    assert sorted(map(str, patterns.audit_sample(parts[0].union(parts[1]), size=1).collect())) == sorted(map(str, whole.collect()))
    assert whole.count() == whole.select("business_unit").distinct().count()


def test_movements_without_a_date_are_no_stock(spark):
    rows = [(1, None, "561", "M", "1000", "0001", 50), (2, dt.date(2025, 1, 5), "101", "M", "1000", "0001", 7), (3, None, "561", "N", "1000", "0001", 5)]
    moved = spark.createDataFrame(rows, "MOVE_ID long, BUDAT date, BWART string, MATNR string, WERKS string, LGORT string, MENGE int")
    ledger = {(r.material_id, r.month.month): (r.opening_stock, r.closing_stock) for r in stock.stock_history(moved, DAY, dt.date(2025, 2, 1)).collect()}
    assert ledger == {("M", 1): (0, 7), ("M", 2): (7, 7), ("N", 1): (0, 0), ("N", 2): (0, 0)}
