"""The fact, exceptions, KPIs and access filters on hand-built sources
(tests/frames.py), checked against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fulfilment.operators import access, kpis, quality, silver
from fulfilment.plans import acceptance, gold
from tests import frames

D = dt.date


@pytest.fixture(scope="module")
def src(spark):
    return frames.sources(spark)


@pytest.fixture(scope="module")
def fact(src):
    return gold.fact_delivery_item(src).cache()


def by_key(df):
    return {(r.delivery_id, r.delivery_item_id): r for r in df.collect()}


def test_one_row_per_item_key(src, fact):
    distinct_keys = src["lips"].select("VBELN", "POSNR").distinct().count()
    assert fact.count() == distinct_keys == 7
    assert list(fact.columns) == list(gold.FACT_COLUMNS)


def test_survivor_is_highest_quantity(fact):
    row = by_key(fact)[("8000000001", "000001")]
    assert row.delivered_quantity == 100
    assert (row.is_on_time, row.is_in_full, row.is_otif) == (True, True, True)
    assert row.lead_time_days == 5
    assert row.delivery_type == "Outbound delivery"
    assert row.business_unit == "North"


def test_flags_per_item(fact):
    rows = by_key(fact)
    late_short = rows[("8000000002", "000001")]
    assert (late_short.is_on_time, late_short.is_in_full, late_short.is_otif) == (False, False, False)
    over = rows[("8000000003", "000001")]
    assert (over.is_on_time, over.is_in_full, over.is_otif) == (True, True, True)
    assert over.delivery_type == "Return delivery"
    no_plan = rows[("8000000004", "000001")]
    assert no_plan.is_on_time is None and no_plan.is_otif is None and no_plan.business_unit is None
    transit = rows[("8000000005", "000001")]
    assert transit.delivery_status == "in_transit" and transit.is_otif is None
    assert transit.delivery_type == "ZZ"


def test_orphan_stays_in_fact(fact):
    orphan = by_key(fact)[("8000000007", "000001")]
    assert orphan.sales_order_id is None
    assert orphan.delivery_status == "unknown"
    assert orphan.material_description is None


def test_exception_reasons(src):
    checked = gold.fact_with_checks(src)
    exc = quality.dq_exceptions(src["lips"], checked)
    got = sorted((r.delivery_id, r.delivery_item_id, r.reason) for r in exc.collect())
    assert got == sorted(
        [
            ("8000000001", "000001", "DUPLICATE_ITEM"),
            ("8000000001", "000001", "DUPLICATE_ITEM"),
            ("8000000001", "000002", "MISSING_ORDER_HEADER"),
            ("8000000004", "000001", "MISSING_PLANNED_DATE"),
            ("8000000004", "000001", "UNMAPPED_PLANT"),
            ("8000000005", "000001", "UNKNOWN_DELIVERY_TYPE"),
            ("8000000007", "000001", "MISSING_DELIVERY_HEADER"),
            ("8000000007", "000001", "ORPHAN_ORDER_LINE"),
            ("8000000007", "000001", "UNKNOWN_MATERIAL"),
            ("8000000007", "000001", "UNMAPPED_PLANT"),
        ]
    )


def test_lips_rows_equal_fact_rows_plus_duplicates(src, fact):
    dups = quality.dropped_duplicate_rows(src["lips"]).count()
    assert src["lips"].count() == fact.count() + dups


def test_otif_overall(fact):
    r = kpis.kpi_otif(fact).first()
    assert (r.eligible_items, r.on_time_items, r.in_full_items, r.otif_items) == (3, 2, 2, 2)
    assert r.otif_pct == pytest.approx(200 / 3)


def test_otif_by_business_unit(fact):
    got = {r.business_unit: (r.eligible_items, r.otif_items, r.otif_pct) for r in kpis.kpi_otif(fact, ["business_unit"]).collect()}
    assert got == {"North": (1, 1, 100.0), "South": (1, 0, 0.0), "West": (1, 1, 100.0), None: (0, 0, None)}


def test_otif_of_empty_fact_is_one_row(fact):
    r = kpis.kpi_otif(fact.where(F.lit(False))).collect()
    assert len(r) == 1 and r[0].eligible_items == 0 and r[0].otif_pct is None


def test_fill_rate_caps_over_delivery(fact):
    r = kpis.kpi_fill_rate(fact).first()
    assert (r.lines, float(r.filled_quantity), float(r.ordered_quantity)) == (4, 310.0, 350.0)
    assert r.fill_rate == pytest.approx(310 / 350)


def test_fill_rate_sums_split_deliveries(spark, src):
    # one order line of 100 shipped as 60 and then 40 in a second delivery
    lines = frames.frame(spark, "vbap", [("0000000001", "000010", "000000000000000001", "1000", 100, "EA")])
    heads = frames.frame(
        spark, "likp",
        [("8000000001", "LF", D(2025, 1, 1), D(2025, 1, 6), D(2025, 1, 6)),
         ("8000000002", "LF", D(2025, 1, 1), D(2025, 1, 9), D(2025, 1, 9))],
    )
    items = frames.frame(
        spark, "lips",
        [("8000000001", "000001", "0000000001", "000010", "000000000000000001", "1000", "0001", 60, "EA"),
         ("8000000002", "000001", "0000000001", "000010", "000000000000000001", "1000", "0001", 40, "EA")],
    )
    f = gold.fact_delivery_item({**src, "vbap": lines, "likp": heads, "lips": items})
    assert [r.is_in_full for r in f.collect()] == [False, False]
    r = kpis.kpi_fill_rate(f).first()
    assert (r.lines, r.fill_rate) == (1, 1.0)
    line = kpis.order_line_fulfilment(f).first()
    assert (float(line.delivered_quantity), line.items, line.is_in_full, line.is_on_time) == (100.0, 2, True, True)


def test_lead_time_statistics(fact):
    r = kpis.kpi_lead_time(fact).first()
    assert (r.items, r.mean_days, r.min_days, r.max_days, r.median_days) == (4, 6.0, 5, 7, 6.0)
    assert r.p90_days == pytest.approx(6.7)


def test_order_line_fulfilment(fact):
    got = {
        (r.sales_order_id, r.sales_order_item_id): (r.is_in_full, r.is_on_time)
        for r in kpis.order_line_fulfilment(fact).collect()
    }
    assert got == {
        ("0000000001", "000010"): (True, True),
        ("0000000001", "000020"): (False, False),
        ("0000000002", "000010"): (True, True),
        ("0000000002", "000020"): (True, None),
        ("0000000009", "000010"): (None, True),
    }


def test_scorecard_subtotals_add_up(fact):
    card = kpis.kpi_scorecard(fact).collect()
    detail = [r for r in card if r.grouping_level == 0]
    total = [r for r in card if r.grouping_level == 3]
    assert len(total) == 1
    assert sum(r.eligible_items for r in detail) == total[0].eligible_items == 3
    assert sum(r.otif_items for r in detail) == total[0].otif_items == 2


def test_whole_unit_grant(src, fact):
    rows = access.row_security_business_unit(fact, src["access_grants"], ["north_analyst"]).collect()
    assert sorted(r.delivery_id for r in rows) == ["8000000001", "8000000001", "8000000005"]
    assert {r.business_unit for r in rows} == {"North"}


def test_site_grant_narrows_to_plant_and_location(src, fact):
    assert access.row_security_business_unit(fact, src["access_grants"], ["south_site"]).count() == 0
    rows = access.row_security_warehouse(fact, src["access_grants"], ["south_site"]).collect()
    assert [(r.plant, r.storage_location) for r in rows] == [("2000", "0001")]


@pytest.mark.parametrize("roles", [[], ["nobody"], ["no_such_role"]])
def test_no_grant_no_rows(src, fact, roles):
    assert access.row_security_warehouse(fact, src["access_grants"], roles).count() == 0
    assert access.row_security_business_unit(fact, src["access_grants"], roles).count() == 0


def test_column_security_blanks_customers(fact):
    hidden = access.column_security(fact, ["north_analyst"])
    assert hidden.schema == fact.schema
    assert hidden.where(F.col("customer_id").isNotNull()).count() == 0
    assert hidden.count() == fact.count()
    shown = access.column_security(fact, ["cs_manager"])
    assert shown.where(F.col("customer_id").isNotNull()).count() > 0


def test_dim_warehouse_is_distinct_locations(src):
    dim = gold.dim_warehouse(src["mard"], src["plant_business_unit"])
    assert sorted(tuple(r) for r in dim.collect()) == [
        ("1000", "0001", "North"), ("2000", "0001", "South"), ("3000", "0002", "West"),
    ]


def test_dedup_does_not_depend_on_partitioning(src):
    base = sorted(tuple(r) for r in silver.dedup_delivery_items(src["lips"]).collect())
    spread = sorted(tuple(r) for r in silver.dedup_delivery_items(src["lips"].repartition(5)).collect())
    assert base == spread


def test_source_keys_are_checked(spark, src):
    gold.check_source_keys(src)
    doubled = {**src, "vbak": src["vbak"].unionByName(src["vbak"])}
    with pytest.raises(gold.SourceKeyError):
        gold.check_source_keys(doubled)


def test_exceptions_summary(src):
    got = {
        (r.reason, r.business_unit): (r.exception_rows, r.distinct_items)
        for r in quality.exceptions_summary(src["lips"], gold.fact_with_checks(src), src["plant_business_unit"]).collect()
    }
    assert got == {
        ("DUPLICATE_ITEM", "North"): (2, 1),
        ("MISSING_ORDER_HEADER", "North"): (1, 1),
        ("UNKNOWN_DELIVERY_TYPE", "North"): (1, 1),
        ("MISSING_PLANNED_DATE", None): (1, 1),
        ("UNMAPPED_PLANT", None): (2, 2),
        ("MISSING_DELIVERY_HEADER", None): (1, 1),
        ("ORPHAN_ORDER_LINE", None): (1, 1),
        ("UNKNOWN_MATERIAL", None): (1, 1),
    }


@pytest.mark.parametrize("period, column", [("day", "day"), ("week", "week_start"), ("month", "month")])
def test_scorecard_periods(fact, period, column):
    card = kpis.kpi_scorecard(fact, period)
    assert card.columns[1] == column
    total = [r for r in card.collect() if r.grouping_level == 3]
    assert len(total) == 1 and total[0].eligible_items == 3


def test_scorecard_week_starts_on_monday(fact):
    weeks = {r.week_start for r in kpis.kpi_scorecard(fact, "week").collect() if r.week_start is not None}
    assert weeks and all(w.weekday() == 0 for w in weeks)


def test_unknown_period_is_rejected(fact):
    with pytest.raises(ValueError):
        kpis.kpi_scorecard(fact, "quarter")


def test_acceptance_looks_up_only_items_that_must_be_reported(spark, capsys):
    rows = gold.fact_delivery_item(frames.sources(spark))
    fact = spark.createDataFrame(rows.collect(), rows.schema)
    exceptions = spark.createDataFrame([], "delivery_id string, delivery_item_id string, reason string")
    source = frames.sources(spark)
    acceptance.acceptance_report(fact, exceptions, source["lips"], source["plant_business_unit"]).explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert any("isnull(sales_order_id" in line for line in filters)


def test_units_of_large_extracts_are_compared_in_parts_of_bounded_size(spark, monkeypatch):
    source = frames.sources(spark)
    found = quality.unit_of_measure_mismatch(source["lips"], source["vbap"].withColumn("MEINS", F.lit("other")))
    usual = sorted(map(str, found.collect()))
    monkeypatch.setattr(silver, "GROUPED_PART_ROWS", 1)
    monkeypatch.setattr(silver, "count_spread", lambda rows, *keys: (20, set(keys)))
    spread = quality.unit_of_measure_mismatch(source["lips"], source["vbap"].withColumn("MEINS", F.lit("other")))
    assert usual and sorted(map(str, spread.collect())) == usual
    assert "REPARTITION_BY_NUM" in spread._jdf.queryExecution().executedPlan().toString()
