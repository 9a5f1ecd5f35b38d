"""Stock, service and sign-off reports on hand-made rows with answers worked out by hand."""

import datetime as dt

from fulfilment import jobs
from fulfilment.operators import access, stock
from fulfilment.plans import acceptance, gold
from tests import frames

D = dt.date
MOVES = "MOVE_ID long, BUDAT date, MATNR string, WERKS string, LGORT string, MENGE int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def moves(spark):
    return spark.createDataFrame(
        [
            (1, D(2024, 12, 31), "M1", "1000", "0001", 10),
            (2, D(2025, 1, 5), "M1", "1000", "0001", 5),
            (2, D(2025, 1, 5), "M1", "1000", "0001", 5),
            (3, D(2025, 1, 31), "M1", "1000", "0001", -8),
            (4, D(2025, 3, 1), "M1", "1000", "0001", -7),
            (5, D(2025, 4, 1), "M1", "1000", "0001", 99),
            (6, D(2025, 4, 1), "M2", "1000", "0001", None),
        ],
        MOVES,
    )


def test_history_has_a_row_for_months_without_movements(spark):
    got = stock.stock_history(moves(spark), D(2025, 1, 1), D(2025, 3, 1)).where("material_id = 'M1'")
    assert [r[3:] for r in rows(got)] == [
        (D(2025, 1, 1), 10, 5, 8, 7),
        (D(2025, 2, 1), 7, 0, 0, 7),
        (D(2025, 3, 1), 7, 0, 7, 0),
    ]


def test_reconciliation_lists_differences_and_unknown_quantities(spark):
    mard = frames.frame(spark, "mard", [("M1", "1000", "0001", 100), ("M3", "1000", "0001", None), ("M4", "1000", "0001", 0)])
    assert rows(stock.stock_reconciliation(mard, moves(spark))) == [
        ("M1", "1000", "0001", 100, 99 + 0, 1),
        ("M3", "1000", "0001", None, 0, None),
    ]


def test_short_shipment_looks_at_the_evening_before(spark):
    short = spark.createDataFrame(
        [
            ("D1", "1", "U", "M1", "1000", "0001", D(2025, 1, 5), 10, 4),
            ("D2", "1", "U", "M1", "1000", "0001", D(2025, 1, 6), 16, 4),
            ("D3", "1", "U", "M1", "1000", None, D(2025, 1, 6), 10, 4),
        ],
        "delivery_id string, delivery_item_id string, business_unit string, material_id string, plant string, "
        "storage_location string, actual_delivery_date date, order_quantity int, delivered_quantity int",
    )
    got = stock.short_shipments_vs_stock(short, moves(spark)).select("delivery_id", "missing_quantity", "stock_before", "cause")
    assert rows(got) == [("D1", 6, 10, "stock_available"), ("D2", 12, 15, "stock_short"), ("D3", 6, None, "no_record")]


def test_transfers_serve_the_largest_shortfall_first(spark):
    lines = spark.createDataFrame(
        [("M1", "3000", 50), ("M1", "4000", 80), ("M1", "1000", 10), ("M2", "3000", 5), ("M1", None, 7)],
        "material_id string, plant string, order_quantity int",
    )
    mard = frames.frame(spark, "mard", [("M1", "1000", "0001", 60), ("M1", "1000", "0002", 50), ("M1", "2000", "0001", 20), ("M1", "3000", "0001", None)])
    # 100 and 20 to give, 80 and 50 wanted
    assert rows(stock.stock_reallocation_plan(lines, mard)) == [
        ("M1", "1000", "3000", 20),
        ("M1", "1000", "4000", 80),
        ("M1", "2000", "3000", 20),
    ]


def test_access_matrix_has_every_pair(spark):
    items = spark.createDataFrame(
        [("North", "1000", "0001"), ("South", "2000", "0001"), ("South", "2000", None), (None, "4000", "0001")],
        "business_unit string, plant string, storage_location string",
    )
    got = {(r.role, r.business_unit): (r.total_items, r.visible_items) for r in access.access_matrix(items, frames.frame(spark, "access_grants", frames.GRANTS)).collect()}
    assert len(got) == 9
    assert got["north_analyst", "North"] == (1, 1)
    assert got["south_site", "South"] == (2, 1)
    assert {v for (role, _), v in got.items() if role == "nobody"} == {(1, 0), (2, 0)}


def test_acceptance_cases_fail_when_the_fact_is_wrong(spark):
    s = frames.sources(spark)
    checked = gold.fact_with_checks(s)
    exceptions = gold.gold_tables(s, checked)["dq_exceptions"]

    def report(fact):
        return {r.case_id: (r.items_in_scope, r.status) for r in acceptance.acceptance_report(fact, exceptions, s["lips"], s["plant_business_unit"]).collect()}

    fact = checked.select(*gold.FACT_COLUMNS)
    good = report(fact)
    assert set(good) == {1, 2, 4, 5, 6, 7, 8, 9, 10, 14, 15}
    assert {status for _, status in good.values()} == {"passed"}
    twice = report(fact.unionByName(fact).selectExpr("* EXCEPT (is_on_time)", "false AS is_on_time"))
    assert {c for c, (_, status) in twice.items() if status == "failed"} == {1, 4, 7, 8, 14}


def test_catalog_counts_values_exactly(spark):
    table = spark.createDataFrame([("a", 1), ("A", None), ("", 1), ("a", 2)], "t string, n int")
    got = rows(acceptance.gold_catalog({"x": table, "empty": table.limit(0)}))
    assert got == [
        ("empty", "n", 2, "int", 0, 0, 0),
        ("empty", "t", 1, "string", 0, 0, 0),
        ("x", "n", 2, "int", 4, 1, 2),
        ("x", "t", 1, "string", 4, 0, 3),
    ]


def test_otif_by_unit_reads_only_the_tables_it_needs(spark, tmp_path):
    for name, df in frames.sources(spark).items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    plan = jobs.otif_by_business_unit(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    read = set(jobs.otif_by_business_unit(spark, str(tmp_path)).inputFiles())
    assert "KUNNR" not in plan and "MAKTX" not in plan and "DESCRIPTION" not in plan
    assert {f.split("/")[-2] for f in read} == {"lips.parquet", "likp.parquet", "vbap.parquet", "plant_business_unit.parquet"}
