"""Results stay exact when one key holds a large share of the rows.

The hot rows are made up for the test and generated on the executors with
``spark.range``: one delivery item key repeated 200,000 times, and one
delivery with 50,000 distinct items that all ship the same order line.
"""

import os

import pytest
from pyspark.sql import functions as F

from fulfilment.operators import kpis, quality, reports, silver
from fulfilment.plans import gold
from fulfilment.schemas import LIKP, LIPS
from fulfilment.sources.tables import read_table

COPIES = 200_000
WIDE_ITEMS = 50_000
HOT_ITEM = "HOTDLV0001"
WIDE = "HOTDLV0002"
EMPTY = "HOTDLV0003"


@pytest.fixture(scope="module")
def tables(spark, root):
    folder = os.path.join(root, "sf0.001")
    names = ("lips", "likp", "vbap", "vbak", "mara", "delivery_type_decode", "plant_business_unit")
    return {t: read_table(spark, folder, t) for t in names}


@pytest.fixture(scope="module")
def open_line(tables):
    """An order line no delivery item of the base extract ships."""
    lips, vbap = tables["lips"], tables["vbap"]
    refs = lips.select(F.col("VGBEL").alias("VBELN"), F.col("VGPOS").alias("POSNR"))
    line = vbap.join(refs, ["VBELN", "POSNR"], "left_anti").orderBy("VBELN", "POSNR").first()
    assert line is not None
    return line


@pytest.fixture(scope="module")
def hot(spark, tables, open_line):
    """The base items plus the repeated key and the wide delivery."""
    ref = [F.lit(open_line["VBELN"]).alias("VGBEL"), F.lit(open_line["POSNR"]).alias("VGPOS")]
    rest = [F.lit(open_line["MATNR"]).alias("MATNR"), F.lit(open_line["WERKS"]).alias("WERKS"), F.lit("0001").alias("LGORT")]
    copies = spark.range(COPIES).select(
        F.lit(HOT_ITEM).alias("VBELN"), F.lit("000010").alias("POSNR"), *ref, *rest,
        ((F.col("id") % 7) + 1).cast("int").alias("LFIMG"), F.lit("EA").alias("MEINS"),
    )
    wide = spark.range(WIDE_ITEMS).select(
        F.lit(WIDE).alias("VBELN"), F.lpad(F.col("id").cast("string"), 6, "0").alias("POSNR"), *ref, *rest,
        F.lit(1).alias("LFIMG"), F.lit("EA").alias("MEINS"),
    )
    lips = tables["lips"].select(*LIPS.fieldNames()).unionByName(copies).unionByName(wide)
    headers = spark.createDataFrame([(WIDE, "LF", None, None, None), (EMPTY, "LF", None, None, None)], LIKP)
    return lips, tables["likp"].unionByName(headers)


def test_repeated_key_keeps_one_survivor(tables, hot):
    lips, _ = hot
    base = silver.dedup_delivery_items(tables["lips"]).count()
    kept = silver.dedup_delivery_items(lips)
    assert kept.count() == base + 1 + WIDE_ITEMS
    survivor = kept.where(F.col("VBELN") == HOT_ITEM).collect()
    assert len(survivor) == 1 and survivor[0]["LFIMG"] == 7


def test_every_dropped_copy_is_reported(hot):
    lips, _ = hot
    dropped = quality.dropped_duplicate_rows(lips).where(F.col("delivery_id") == HOT_ITEM)
    assert dropped.count() == COPIES - 1
    assert dropped.where(F.col("delivery_item_id") != "000010").count() == 0


def test_empty_deliveries_with_a_wide_delivery(tables, hot):
    lips, likp = hot
    base = {r["delivery_id"] for r in quality.empty_deliveries(tables["likp"], tables["lips"]).collect()}
    got = {r["delivery_id"] for r in quality.empty_deliveries(likp, lips).collect()}
    assert got == base | {EMPTY}


def test_open_order_lines_with_a_hot_order_line(tables, hot, open_line):
    lips, _ = hot
    key = (open_line["VBELN"], open_line["POSNR"])
    cols = ("sales_order_id", "sales_order_item_id")
    base = {tuple(r[c] for c in cols) for r in reports.open_order_lines(tables["vbap"], tables["vbak"], tables["lips"]).collect()}
    got = {tuple(r[c] for c in cols) for r in reports.open_order_lines(tables["vbap"], tables["vbak"], lips).collect()}
    assert key in base
    assert got == base - {key}


def test_fact_keeps_one_row_per_item_with_hot_keys(tables, hot):
    """The hot item, the wide delivery and the shared order line neither
    drop nor repeat fact rows, and the wide delivery's items count as in
    transit."""
    lips, likp = hot
    base = gold.fact_delivery_item(tables)
    fact = gold.fact_delivery_item({**tables, "lips": lips, "likp": likp})
    n = base.count()
    assert fact.count() == n + 1 + WIDE_ITEMS
    assert fact.select("delivery_id", "delivery_item_id").distinct().count() == n + 1 + WIDE_ITEMS
    wide = fact.where(F.col("delivery_id") == WIDE).groupBy("delivery_status").count().collect()
    assert [(r["delivery_status"], r["count"]) for r in wide] == [("in_transit", WIDE_ITEMS)]
    assert kpis.kpi_otif(fact).collect() == kpis.kpi_otif(base).collect()


def test_profile_is_the_same_on_both_join_paths_with_hot_keys(spark, root, hot, monkeypatch):
    """The hot rows repeat one material, plant, delivery and order line;
    broadcast targets and per-value counts must give the same profile."""
    lips, likp = hot
    folder = os.path.join(root, "sf0.001")
    sources = {t: read_table(spark, folder, t) for t in ("vbak", "vbap", "mara", "mard", "plant_business_unit", "delivery_type_decode")}
    sources.update({"lips": lips, "likp": likp})
    broadcast = sorted(tuple(r) for r in quality.source_quality_profile(sources).collect())
    monkeypatch.setattr(quality, "REFERENCE_BROADCAST_MAX_ROWS", 0)
    shuffled = sorted(tuple(r) for r in quality.source_quality_profile(sources).collect())
    assert broadcast == shuffled
    key_unique = [r for r in broadcast if r[0] == "lips" and r[1] == "key_unique"]
    repeated = lips.count() - lips.select("VBELN", "POSNR").distinct().count()
    assert key_unique == [("lips", "key_unique", lips.count(), repeated)]
    assert repeated >= COPIES - 1


def test_items_cross_the_network_twice_unless_one_delivery_is_hot(spark, tables, monkeypatch, capsys):
    monkeypatch.setattr(silver, "MATERIAL_BROADCAST_MAX_ROWS", 10**6)
    found = []
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for rows in (silver.EVEN_PART_ROWS, 0):
            monkeypatch.setattr(silver, "EVEN_PART_ROWS", rows)
            fact = gold.fact_delivery_item(tables)
            fact.explain()
            found.append((capsys.readouterr().out.count("Exchange hashpartitioning"), sorted(map(str, fact.collect()))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    (even, rows), (hot, same) = found
    assert (even, hot) == (6, 7) and rows == same


@pytest.mark.parametrize("report", [quality.duplicate_delivery_items])
def test_items_are_dealt_before_they_are_counted_unless_one_delivery_is_hot(tables, monkeypatch, capsys, report):
    monkeypatch.setattr(silver, "GROUPED_PART_ROWS", 1000)
    found = []
    for rows in (silver.EVEN_PART_ROWS, 0):
        monkeypatch.setattr(silver, "EVEN_PART_ROWS", rows)
        counted = report(tables["lips"])
        counted.explain()
        before_dealing = capsys.readouterr().out.rpartition("Exchange")[2]
        found.append(("Aggregate" in before_dealing, sorted(map(str, counted.collect()))))
    (even, rows), (hot, same) = found
    assert (even, hot) == (False, True) and rows == same


def test_large_extracts_deal_order_lines_once_unless_one_order_is_hot(spark, tables, monkeypatch, capsys):
    found = []
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    count = tables["lips"].count()
    try:
        for large, even in ((count, {"VBELN", "VGBEL"}), (count // 20, {"VBELN", "VGBEL"}), (count // 20, {"VBELN"})):
            monkeypatch.setattr(silver, "GROUPED_PART_ROWS", large)
            monkeypatch.setattr(silver, "count_spread", lambda rows, *keys, even=even: (count, even))
            fact = gold.fact_delivery_item(tables)
            fact.explain()
            found.append((capsys.readouterr().out.count("Exchange hashpartitioning"), sorted(map(str, fact.collect()))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [exchanges for exchanges, _ in found] == [6, 5, 6]
    assert found[0][1] == found[1][1] == found[2][1]


def test_no_task_sorts_far_more_items_than_planned_for(spark, tables, monkeypatch):
    """However few parts the session asks for."""
    lips = tables["lips"]
    parts = lips.count() // 100 + 1
    monkeypatch.setattr(silver, "GROUPED_PART_ROWS", 100)
    assert silver.dedup_delivery_items(lips).rdd.getNumPartitions() == parts > int(spark.conf.get("spark.sql.shuffle.partitions"))
