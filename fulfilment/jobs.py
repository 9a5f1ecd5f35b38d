"""Runnable jobs: each takes a Spark session and a data folder holding the
source tables as ``<table>.parquet`` and returns a DataFrame.

These are the entry points a scheduler calls.  Each reads only the tables it
needs, builds the plan with the library operators, and leaves execution to
Spark.  Jobs that must persist a table write it under the cluster's shared
folder (``spark.checkpoint.dir``) and return the stored table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfilment import session
from fulfilment.functions import rules
from fulfilment.operators import access, key_discovery, kpis, patterns, quality, reports, service, silver, stock
from fulfilment.plans import acceptance, bronze, gold
from fulfilment.schemas import SOURCE_FILES
from fulfilment.sources import files
from fulfilment.sources.tables import read_table
from fulfilment.streaming import items as streams
from fulfilment.streaming import order_lines

FACT_INPUTS = ("lips", "likp", "vbap", "vbak", "mara", "delivery_type_decode", "plant_business_unit")
SOURCE_TABLES = ("vbak", "vbap", "likp", "lips", "mara", "mard", "plant_business_unit", "delivery_type_decode")
COUNTED_TABLES = SOURCE_TABLES + ("access_grants",)

# Reference date of the extract: the day the source snapshot was taken.
EXTRACT_DATE = dt.date(2025, 7, 4)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _sources(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: _t(spark, folder, n) for n in names}


def fact(spark: SparkSession, folder: str, columns: Sequence[str] = gold.FACT_COLUMNS) -> DataFrame:
    """The gold fact as a plan over the source tables (not written), joining
    only the lookups that ``columns`` need."""
    return gold.fact_delivery_item(_sources(spark, folder, FACT_INPUTS), columns=columns)


def _stored(spark: SparkSession, df: DataFrame, name: str, view: bool = False) -> DataFrame:
    """Write ``df`` into a new folder for this run under the shared folder and
    return the stored table (optionally registered as view ``name``).

    Reading back from storage cuts the lineage: a lost executor recomputes
    from the written files, not from the sources.
    """
    location = session.run_dir(spark, name)
    df.write.mode("errorifexists").parquet(location)
    stored = spark.read.parquet(location)
    if view:
        stored.createOrReplaceTempView(name)
    return stored


# ---- cleaned and gold layers -------------------------------------------------


def dedup_delivery_items(spark: SparkSession, folder: str) -> DataFrame:
    return silver.dedup_delivery_items(_t(spark, folder, "lips"))


def silver_delivery_items(spark: SparkSession, folder: str) -> DataFrame:
    s = _sources(spark, folder, ("lips", "likp", "vbap", "vbak"))
    df = silver.silver_delivery_items(s["lips"], s["likp"], s["vbap"], s["vbak"])
    return _stored(spark, df, "silver_delivery_items", view=True)


def fact_delivery_item(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, fact(spark, folder), "fact_delivery_item", view=True)


def dim_material(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, gold.dim_material(_t(spark, folder, "mara")), "dim_material", view=True)


def dim_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    df = gold.dim_warehouse(_t(spark, folder, "mard"), _t(spark, folder, "plant_business_unit"))
    return _stored(spark, df, "dim_warehouse", view=True)


def dq_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    s = _sources(spark, folder, FACT_INPUTS)
    df = quality.dq_exceptions(s["lips"], gold.fact_with_checks(s))
    return _stored(spark, df, "dq_exceptions", view=True)


def gold_refresh(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the gold tables in ``warehouse``, a lasting folder on shared storage."""
    s = _sources(spark, folder, SOURCE_TABLES)
    return gold.gold_refresh(spark, s, warehouse or session.run_dir(spark, "gold"))


def current_gold_tables(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Read the newest complete gold tables in a session of their own.

    Without a ``warehouse`` they are refreshed from ``folder`` first.
    """
    if warehouse is None:
        warehouse = session.run_dir(spark, "gold")
        gold_refresh(spark, folder, warehouse)
    return gold.current_tables(spark.newSession(), warehouse)


def join_delivery_header(spark: SparkSession, folder: str) -> DataFrame:
    items = silver.dedup_delivery_items(_t(spark, folder, "lips"))
    return silver.join_delivery_header(items, _t(spark, folder, "likp"))


def join_order_line(spark: SparkSession, folder: str) -> DataFrame:
    items = silver.dedup_delivery_items(_t(spark, folder, "lips"))
    return silver.join_order_line(items, _t(spark, folder, "vbap"))


def join_order_header(spark: SparkSession, folder: str) -> DataFrame:
    items = silver.dedup_delivery_items(_t(spark, folder, "lips"))
    lines = silver.join_order_line(items, _t(spark, folder, "vbap"))
    return silver.join_order_header(lines, _t(spark, folder, "vbak"))


def lookup_material(spark: SparkSession, folder: str) -> DataFrame:
    items = silver.dedup_delivery_items(_t(spark, folder, "lips"))
    return silver.lookup_material(items, _t(spark, folder, "mara"))


def decode_delivery_type(spark: SparkSession, folder: str) -> DataFrame:
    return silver.decode_delivery_type(_t(spark, folder, "likp"), _t(spark, folder, "delivery_type_decode"))


def lookup_business_unit(spark: SparkSession, folder: str) -> DataFrame:
    items = silver.dedup_delivery_items(_t(spark, folder, "lips"))
    return silver.lookup_business_unit(items, _t(spark, folder, "plant_business_unit"))


# ---- the per-item rules, shown next to their inputs ---------------------------
#
# Each rule query joins only the tables its rule needs; the full fact would
# add order, material and lookup joins that the rule never reads.


def _items_with_header(spark: SparkSession, folder: str) -> DataFrame:
    items = silver.dedup_delivery_items(_t(spark, folder, "lips"))
    return silver.join_delivery_header(items, _t(spark, folder, "likp"), with_flag=True)


def _items_with_line(items: DataFrame, vbap: DataFrame) -> DataFrame:
    lines = silver.order_lines(vbap).drop("order_unit")
    return items.join(
        lines,
        (items["VGBEL"] == lines["sales_order_id"]) & (items["VGPOS"] == lines["sales_order_item_id"]),
        "left",
    )


def lead_time_days(spark: SparkSession, folder: str) -> DataFrame:
    s = _sources(spark, folder, ("lips", "likp", "vbap", "vbak"))
    items = silver.silver_with_header_flag(s["lips"], s["likp"], s["vbap"], s["vbak"])
    return items.select(
        "delivery_id", "delivery_item_id", "order_date", "actual_delivery_date",
        rules.lead_time_days("order_date", "actual_delivery_date").alias("lead_time_days"),
    )


def is_on_time(spark: SparkSession, folder: str) -> DataFrame:
    return _items_with_header(spark, folder).select(
        F.col("VBELN").alias("delivery_id"),
        F.col("POSNR").alias("delivery_item_id"),
        F.col("LFDAT").alias("planned_delivery_date"),
        F.col("WADAT_IST").alias("actual_delivery_date"),
        rules.is_on_time("LFDAT", "WADAT_IST").alias("is_on_time"),
    )


def is_in_full(spark: SparkSession, folder: str) -> DataFrame:
    items = _items_with_line(silver.dedup_delivery_items(_t(spark, folder, "lips")), _t(spark, folder, "vbap"))
    return items.select(
        F.col("VBELN").alias("delivery_id"),
        F.col("POSNR").alias("delivery_item_id"),
        "order_quantity",
        F.col("LFIMG").alias("delivered_quantity"),
        rules.is_in_full("order_quantity", "LFIMG").alias("is_in_full"),
    )


def is_otif(spark: SparkSession, folder: str) -> DataFrame:
    items = _items_with_line(_items_with_header(spark, folder), _t(spark, folder, "vbap"))
    on_time = rules.is_on_time("LFDAT", "WADAT_IST")
    in_full = rules.is_in_full("order_quantity", "LFIMG")
    return items.select(
        F.col("VBELN").alias("delivery_id"),
        F.col("POSNR").alias("delivery_item_id"),
        on_time.alias("is_on_time"),
        in_full.alias("is_in_full"),
        rules.is_otif(on_time, in_full).alias("is_otif"),
    )


def delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    return _items_with_header(spark, folder).select(
        F.col("VBELN").alias("delivery_id"),
        F.col("POSNR").alias("delivery_item_id"),
        rules.delivery_status("_has_header", "WADAT_IST").alias("delivery_status"),
    )


# ---- KPIs -----------------------------------------------------------------------

OTIF = ("is_on_time", "is_in_full", "is_otif")
DATED_OTIF = (*OTIF, "business_unit", "actual_delivery_date")
FILL_RATE = (
    "delivery_id", "delivery_item_id", "sales_order_id", "sales_order_item_id",
    "order_quantity", "delivered_quantity", "actual_delivery_date", "delivery_status",
)
SCORECARD = (*OTIF, *FILL_RATE, "lead_time_days", "business_unit")


def kpi_otif(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_otif(fact(spark, folder, OTIF))


def otif_by_business_unit(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_otif(fact(spark, folder, [*OTIF, "business_unit"]), ["business_unit"])


def otif_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_otif(fact(spark, folder, [*OTIF, "customer_id"]), ["customer_id"])


def otif_by_delivery_type(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_otif(fact(spark, folder, [*OTIF, "delivery_type"]), ["delivery_type"])


def otif_by_material_group(spark: SparkSession, folder: str) -> DataFrame:
    """OTIF per material group, taken in the fact's own material lookup."""
    return kpis.kpi_otif(gold.fact_with_checks(_sources(spark, folder, FACT_INPUTS)), ["material_group"])


def otif_by_order_type(spark: SparkSession, folder: str) -> DataFrame:
    """OTIF per sales order type, taken in the fact's own order header join."""
    return kpis.kpi_otif(gold.fact_with_checks(_sources(spark, folder, FACT_INPUTS)), ["order_type"])


def otif_by_plant_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.otif_by_plant_location(fact(spark, folder, [*OTIF, "plant", "storage_location", "business_unit"]))


def otif_by_customer_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.otif_by_customer_month(fact(spark, folder, [*OTIF, "customer_id", "actual_delivery_date"]))


def otif_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.otif_weekly_trend(fact(spark, folder, DATED_OTIF))


def rolling_28d_otif(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_28d_otif(fact(spark, folder, DATED_OTIF))


def kpi_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_fill_rate(fact(spark, folder, FILL_RATE))


def fill_rate_by_business_unit(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_fill_rate(fact(spark, folder, [*FILL_RATE, "business_unit"]), ["business_unit"])


def kpi_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_lead_time(fact(spark, folder, ["lead_time_days"]))


def lead_time_by_business_unit(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_lead_time(fact(spark, folder, ["lead_time_days", "business_unit"]), ["business_unit"])


def lead_time_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.lead_time_distribution(fact(spark, folder, ["lead_time_days"]))


def lead_time_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.lead_time_percentiles_approx(fact(spark, folder))


def distinct_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.distinct_customers_approx(fact(spark, folder))


def kpi_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_scorecard(fact(spark, folder, SCORECARD))


def kpi_scorecard_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard by business unit and calendar week (Monday start)."""
    return kpis.kpi_scorecard(fact(spark, folder, SCORECARD), "week")


def kpi_scorecard_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard by business unit and day, for operational decisions."""
    return kpis.kpi_scorecard(fact(spark, folder, SCORECARD), "day")


def secured_kpi_scorecard(spark: SparkSession, folder: str, roles: Sequence[str] = ("cs_manager",)) -> DataFrame:
    """The monthly scorecard over only the items that ``roles`` may see."""
    visible = access.row_security_warehouse(fact(spark, folder, [*SCORECARD, "plant", "storage_location"]), _t(spark, folder, "access_grants"), roles)
    return kpis.kpi_scorecard(visible)


def code_list_check(spark: SparkSession, folder: str) -> DataFrame:
    """Order types and material groups that aren't on their code list."""
    return quality.code_list_check(_t(spark, folder, "vbak"), _t(spark, folder, "mara"))


def fill_rate_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Fill rate per customer, next to the customer OTIF report."""
    return kpis.kpi_fill_rate(fact(spark, folder, [*FILL_RATE, "customer_id"]), ["customer_id"])


def otif_by_plant_month(spark: SparkSession, folder: str) -> DataFrame:
    """OTIF per shipping plant and month of actual delivery."""
    return reports.otif_by_plant_month(fact(spark, folder, [*DATED_OTIF, "plant"]))


def order_line_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.order_line_fulfilment(fact(spark, folder))


def worst_customers_otif(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worst_customers_otif(fact(spark, folder, [*OTIF, "customer_id"]))


def worst_materials_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worst_materials_fill_rate(fact(spark, folder, [*FILL_RATE, "material_id"]))


# ---- operational reports -----------------------------------------------------------


def delayed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delayed_deliveries(fact(spark, folder), EXTRACT_DATE, 100)


def in_transit_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return reports.in_transit_backlog(fact(spark, folder), EXTRACT_DATE)


def late_delivery_aging(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_delivery_aging(fact(spark, folder))


def over_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.over_deliveries(fact(spark, folder))


def delivery_before_order(spark: SparkSession, folder: str) -> DataFrame:
    return quality.delivery_before_order(fact(spark, folder))


def returns_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.returns_share(_t(spark, folder, "vbak"))


def stock_position(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_position(_t(spark, folder, "mard"), _t(spark, folder, "plant_business_unit"))


def stock_by_material_group(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_by_material_group(
        _t(spark, folder, "mard"), _t(spark, folder, "mara"), _t(spark, folder, "plant_business_unit")
    )


def open_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_order_lines(_t(spark, folder, "vbap"), _t(spark, folder, "vbak"), _t(spark, folder, "lips"))


def open_demand_vs_stock(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_demand_vs_stock(open_order_lines(spark, folder), _t(spark, folder, "mard"))


def split_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.split_delivery_lines(_t(spark, folder, "lips"), _t(spark, folder, "vbap"))


def empty_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.empty_deliveries(_t(spark, folder, "likp"), _t(spark, folder, "lips"))


def shipments_without_stock_record(spark: SparkSession, folder: str) -> DataFrame:
    return quality.shipments_without_stock_record(_t(spark, folder, "lips"), _t(spark, folder, "mard"))


def late_delivery_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Late items by whether the plan, goods issue or both missed the standard lead time."""
    return service.late_delivery_root_cause(fact(spark, folder), _t(spark, folder, "marc"))


def otif_proof_of_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """OTIF per unit by goods issue and by receipt at the customer."""
    items = fact(spark, folder, ["delivery_id", "is_in_full", "business_unit"])
    return service.otif_proof_of_delivery(items, _t(spark, folder, "delivery_times"))


def stock_history(
    spark: SparkSession, folder: str, first: dt.date = dt.date(2024, 7, 1), last: dt.date = dt.date(2025, 7, 1)
) -> DataFrame:
    """The stock ledger per location for the months from ``first`` to ``last``."""
    return stock.stock_history(_t(spark, folder, "matdoc"), first, last)


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Locations whose recorded stock isn't the sum of their movements."""
    return stock.stock_reconciliation(_t(spark, folder, "mard"), _t(spark, folder, "matdoc"))


def short_shipments_vs_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Whether there was enough stock before each short shipment left."""
    short = _stored(spark, stock.short_items(fact(spark, folder)), "short_items")
    return stock.short_shipments_vs_stock(short, _t(spark, folder, "matdoc"))


def stock_reallocation_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers from plants with surplus stock to plants with open orders."""
    return stock.stock_reallocation_plan(open_order_lines(spark, folder), _t(spark, folder, "mard"))


def open_order_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each open order line its plant can ship, oldest orders first."""
    return stock.open_order_allocation(open_order_lines(spark, folder), _t(spark, folder, "mard"))


def stock_age(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """When the stock of each location was received."""
    return stock.stock_age(_t(spark, folder, "matdoc"), as_of)


def stock_out_periods(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Periods without stock and the order lines that waited meanwhile."""
    s = _sources(spark, folder, ("vbap", "vbak", "lips", "likp"))
    periods = _stored(spark, stock.stock_outs(_t(spark, folder, "matdoc"), as_of), "stock_outs")
    waiting = stock.waiting_lines(s["vbap"], s["vbak"], s["lips"], s["likp"], as_of)
    return stock.stock_out_periods(periods, _stored(spark, stock.waiting_without_stock(periods, waiting), "waiting_without_stock"))


def late_delivery_patterns(spark: SparkSession, folder: str, min_items: int = 30, min_ratio: float = 1.5) -> DataFrame:
    """Combinations of plant, customer, material group and type that are late unusually often."""
    counts = patterns.late_counts(gold.fact_with_checks(_sources(spark, folder, FACT_INPUTS)))
    return patterns.late_delivery_patterns(_stored(spark, counts, "late_counts"), min_items, min_ratio)


def order_process_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The paths that orders take from order to receipt."""
    s = _sources(spark, folder, ("vbak", "lips", "likp", "delivery_times"))
    return patterns.order_process_paths(s["vbak"], s["lips"], s["likp"], s["delivery_times"])


# ---- data quality ------------------------------------------------------------------


def audit_sample(spark: SparkSession, folder: str, size: int = 20, seed: int = 42) -> DataFrame:
    """Items of each business unit whose OTIF is to be checked by hand."""
    return patterns.audit_sample(fact(spark, folder), size, seed)


def source_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """All smallest column sets that identify a row of each source table."""
    tables = {n: _stored(spark, df.distinct(), f"different_{n}") for n, df in _sources(spark, folder, SOURCE_TABLES).items()}
    return key_discovery.source_key_discovery(spark, tables)


def acceptance_report(spark: SparkSession, folder: str) -> DataFrame:
    """The business acceptance cases, checked on every item of the fact."""
    s = _sources(spark, folder, FACT_INPUTS)
    checked = _stored(spark, gold.fact_with_checks(s), "fact_with_checks")
    exceptions = quality.dq_exceptions(s["lips"], checked)
    return acceptance.acceptance_report(checked.select(*gold.FACT_COLUMNS), exceptions, s["lips"], s["plant_business_unit"])


def gold_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Type, missing and distinct values of every column of the gold tables."""
    s = _sources(spark, folder, SOURCE_TABLES)
    checked = _stored(spark, gold.fact_with_checks(s), "fact_with_checks")
    return acceptance.gold_catalog(gold.gold_tables(s, checked))


def duplicate_delivery_items(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_delivery_items(_t(spark, folder, "lips"))


def orphan_delivery_items(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_delivery_items(_t(spark, folder, "lips"), _t(spark, folder, "vbap"))


def source_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_quality_profile(_sources(spark, folder, SOURCE_TABLES))


def exceptions_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = _sources(spark, folder, FACT_INPUTS)
    return quality.exceptions_summary(s["lips"], gold.fact_with_checks(s), s["plant_business_unit"])


def unit_of_measure_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unit_of_measure_mismatch(_t(spark, folder, "lips"), _t(spark, folder, "vbap"))


def stock_without_material(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stock_without_material(_t(spark, folder, "mard"), _t(spark, folder, "mara"))


def material_description_issues(spark: SparkSession, folder: str) -> DataFrame:
    return quality.material_description_issues(_t(spark, folder, "mara"))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.table_row_counts(_sources(spark, folder, COUNTED_TABLES))


# ---- access ---------------------------------------------------------------------


def access_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Items of each business unit that every role can see."""
    items = fact(spark, folder, ["business_unit", "plant", "storage_location"])
    return access.access_matrix(items, _t(spark, folder, "access_grants"))


def row_security_business_unit(spark: SparkSession, folder: str, roles: Sequence[str] = ("aster_analyst",)) -> DataFrame:
    return access.row_security_business_unit(fact(spark, folder), _t(spark, folder, "access_grants"), roles)


def row_security_warehouse(
    spark: SparkSession, folder: str, roles: Sequence[str] = ("site_lead_2100", "cs_manager")
) -> DataFrame:
    return access.row_security_warehouse(fact(spark, folder), _t(spark, folder, "access_grants"), roles)


def column_security(spark: SparkSession, folder: str, roles: Sequence[str] = ("aster_analyst",)) -> DataFrame:
    return access.column_security(fact(spark, folder), roles)


def secured_otif_by_business_unit(spark: SparkSession, folder: str, roles: Sequence[str] = ("cs_manager",)) -> DataFrame:
    visible = access.row_security_warehouse(fact(spark, folder, [*OTIF, "business_unit", "plant", "storage_location"]), _t(spark, folder, "access_grants"), roles)
    return kpis.kpi_otif(visible, ["business_unit"])


def secured_dim_warehouse(spark: SparkSession, folder: str, roles: Sequence[str] = ("corvid_analyst",)) -> DataFrame:
    dim = gold.dim_warehouse(_t(spark, folder, "mard"), _t(spark, folder, "plant_business_unit"))
    return access.row_security_business_unit(dim, _t(spark, folder, "access_grants"), roles)


# ---- sources and sinks -------------------------------------------------------------


def audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    at = dt.datetime(2025, 7, 1, 6, 0, 0, tzinfo=dt.timezone.utc)
    return files.audit_columns(_t(spark, folder, "mara"), SOURCE_FILES["mara"], at)


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    return files.table_preview(spark, _t(spark, folder, "vbak"), 5, ["VBELN"])


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export vbak as CSV under the shared folder and read the export back."""
    vbak = _t(spark, folder, "vbak")
    path = session.run_dir(spark, "csv_export_vbak")
    files.csv_export(vbak, path)
    return files.csv_typed_scan(spark, path, vbak.schema)


def bronze_ingest(spark: SparkSession, raw_path: str, namespace: str = "bronze") -> DataFrame:
    """Load the CSV extracts in ``raw_path`` into ``namespace``; rows per table."""
    return bronze.bronze_ingest(spark, raw_path, namespace, session.run_dir(spark, "bronze"))


# ---- streaming ------------------------------------------------------------------------


def _item_files(spark: SparkSession, folder: str, name: str = "lips") -> tuple[str, str]:
    """The folder and file pattern under which an extract arrives: one file
    beside the other tables, or a folder of part files."""
    table = f"{folder}/{name}.parquet"
    return (table, "*.parquet") if session.is_folder(spark, table) else (folder, f"{name}.parquet")


def stream_delivery_item_dedup(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream the lips extract of ``folder`` through the streaming dedup.

    Give the same ``work_dir`` on shared storage again to go on where an
    earlier run stopped; without it the job starts over in a new folder.
    """
    source, pattern = _item_files(spark, folder)
    work = work_dir or session.run_dir(spark, "stream_delivery_item_dedup")
    return streams.run_item_dedup(spark, source, work, pattern=pattern)


def stream_otif_by_unit_day(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream the lips extract of ``folder`` into daily OTIF counts per unit.

    ``work_dir`` is as in :func:`stream_delivery_item_dedup`.
    """
    source, pattern = _item_files(spark, folder)
    static = _sources(spark, folder, tuple(n for n in FACT_INPUTS if n != "lips"))
    work = work_dir or session.run_dir(spark, "stream_otif_by_unit_day")
    return streams.run_daily_otif(spark, source, static, work, pattern=pattern)


def stream_overdue_order_lines(
    spark: SparkSession, folder: str, work_dir: str | None = None, days: int = 10, as_of: dt.date = EXTRACT_DATE
) -> DataFrame:
    """Stream order lines and delivery items into alerts for overdue lines.

    ``work_dir`` is as in :func:`stream_delivery_item_dedup`.
    """
    lines, items = (_item_files(spark, folder, n) for n in ("vbap", "lips"))
    work = work_dir or session.run_dir(spark, "stream_overdue_order_lines")
    return order_lines.run_overdue_lines(spark, lines, items, _t(spark, folder, "vbak"), _t(spark, folder, "likp"), work, days, as_of)
