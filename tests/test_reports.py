"""Operational and data-quality reports on the hand-built sources
(tests/frames.py), checked against values worked out by hand."""

import datetime as dt

import pytest

from fulfilment.operators import quality, reports
from fulfilment.plans import gold
from tests import frames

D = dt.date


@pytest.fixture(scope="module")
def src(spark):
    return frames.sources(spark)


@pytest.fixture(scope="module")
def fact(src):
    return gold.fact_delivery_item(src).cache()


def test_delayed_deliveries_rank_late_and_overdue_items(fact):
    got = [(r.delivery_id, r.days_late, r.delivery_status) for r in reports.delayed_deliveries(fact, D(2025, 1, 20), 10).collect()]
    assert got == [("8000000005", 11, "in_transit"), ("8000000002", 2, "delivered")]
    assert reports.delayed_deliveries(fact, "2025-01-20", 1).count() == 1


def test_in_transit_backlog(fact):
    rows = reports.in_transit_backlog(fact, D(2025, 1, 20)).collect()
    assert [(r.business_unit, r.plant, r.items, float(r.quantity), r.oldest_planned_date, r.overdue_items) for r in rows] == [
        ("North", "1000", 1, 10.0, D(2025, 1, 9), 1)
    ]
    assert reports.in_transit_backlog(fact, D(2025, 1, 10)).first().overdue_items == 0


def test_late_delivery_aging(fact):
    got = {(r.business_unit, r.bucket): r.items for r in reports.late_delivery_aging(fact).collect()}
    assert got == {("North", "on_time"): 2, ("South", "late_2_3"): 1, ("West", "on_time"): 1}


def test_over_deliveries(fact):
    rows = reports.over_deliveries(fact).collect()
    assert [(r.delivery_id, float(r.excess)) for r in rows] == [("8000000003", 10.0)]


def test_empty_deliveries(src):
    assert [r.delivery_id for r in quality.empty_deliveries(src["likp"], src["lips"]).collect()] == ["8000000006"]


def test_orphans_know_whether_the_order_exists(src):
    rows = quality.orphan_delivery_items(src["lips"], src["vbap"]).collect()
    assert [(r.delivery_id, r.referenced_order_item_id, r.order_exists) for r in rows] == [("8000000007", "000990", True)]


def test_open_order_lines(spark, src):
    extra = frames.frame(spark, "vbap", [("0000000003", "000020", "000000000000000002", "2000", 7, "EA")])
    rows = reports.open_order_lines(src["vbap"].unionByName(extra), src["vbak"], src["lips"]).collect()
    assert [(r.sales_order_id, r.sales_order_item_id, r.order_quantity, r.customer_id) for r in rows] == [
        ("0000000003", "000020", 7, None)
    ]


def test_unit_of_measure_mismatch(spark, src):
    # made-up copy of the order line with a unit written with a leading space
    lines = src["vbap"].replace("KG", " kg", subset=["MEINS"])
    rows = quality.unit_of_measure_mismatch(src["lips"], lines).collect()
    assert [(r.delivery_id, r.item_unit, r.order_unit) for r in rows] == [("8000000004", "KG", " kg")]


def test_stock_without_material(src):
    rows = quality.stock_without_material(src["mard"], src["mara"]).collect()
    assert [(r.material_id, r.plant) for r in rows] == [("000000000000000077", "3000")]


def test_shipments_without_stock_record(src):
    got = sorted((r.delivery_id, r.delivery_item_id) for r in quality.shipments_without_stock_record(src["lips"], src["mard"]).collect())
    assert got == [("8000000001", "000002"), ("8000000003", "000001"), ("8000000007", "000001")]


def test_material_description_issues(src):
    got = sorted((r.material_id, r.issue) for r in quality.material_description_issues(src["mara"]).collect())
    assert got == [("000000000000000002", "untrimmed"), ("000000000000000003", "missing")]


def test_duplicate_delivery_items(src):
    rows = quality.duplicate_delivery_items(src["lips"]).collect()
    assert [(r.delivery_id, r.row_count, r.distinct_versions, r.dropped_rows, r.kept_quantity) for r in rows] == [
        ("8000000001", 3, 2, 2, 100)
    ]


def test_stock_position_and_open_demand(spark, src):
    pos = {(r.plant, r.storage_location): (r.business_unit, r.stock_rows, r.materials, r.stock_on_hand)
           for r in reports.stock_position(src["mard"], src["plant_business_unit"]).collect()}
    assert pos == {("1000", "0001"): ("North", 1, 1, 500), ("2000", "0001"): ("South", 2, 2, 0), ("3000", "0002"): ("West", 1, 1, 7)}
    extra = frames.frame(spark, "vbap", [("0000000003", "000020", "000000000000000001", "1000", 700, "EA")])
    open_lines = reports.open_order_lines(src["vbap"].unionByName(extra), src["vbak"], src["lips"])
    rows = reports.open_demand_vs_stock(open_lines, src["mard"]).collect()
    assert [(r.material_id, r.plant, r.open_quantity, r.stock_on_hand, r.shortfall) for r in rows] == [
        ("000000000000000001", "1000", 700, 500, 200)
    ]
