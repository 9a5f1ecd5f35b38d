"""Sign-off of the gold tables: business acceptance cases and the catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfilment.functions import rules
from fulfilment.operators import quality, silver

ITEM = ("delivery_id", "delivery_item_id")


def _cases() -> dict[int, tuple[Column, Column]]:
    """Which items each case is about, and what must hold for them."""
    planned, actual = F.col("planned_delivery_date"), F.col("actual_delivery_date")
    ordered, delivered = F.col("order_quantity"), F.col("delivered_quantity")
    on_time, in_full, otif = F.col("is_on_time"), F.col("is_in_full"), F.col("is_otif")
    known = F.col("delivery_status") != rules.UNKNOWN
    return {
        1: ((actual == planned) & (delivered == ordered), on_time & in_full & otif),
        2: (actual > F.date_add(planned, 1), ~on_time & ~otif),
        4: (actual == F.date_add(planned, 1), on_time),
        5: (delivered < ordered, ~in_full & ~otif),
        6: (delivered > ordered, in_full),
        7: (planned.isNull() & known, on_time.isNull() & F.col("_no_plan")),
        8: (actual.isNull() & known, (F.col("delivery_status") == rules.IN_TRANSIT) & on_time.isNull()),
        9: (F.col("order_date").isNotNull() & actual.isNotNull(), F.col("lead_time_days") == F.datediff(actual, "order_date")),
        10: (F.col("_unit").isNotNull(), F.col("business_unit") == F.col("_unit")),
        15: (F.col("sales_order_id").isNull(), F.col("_orphan")),
    }


#: The cases that some items must be listed in the exception table.
REPORTED = (7, 15)
#: The case that repeated delivery items end up as one row of the fact.
ONE_ROW_PER_KEY = 14


def _count_cases(items: DataFrame, cases: Mapping[int, tuple[Column, Column]]) -> DataFrame:
    """Items that each case is about, and those that fail it, in one pass."""
    counts = [
        F.struct(
            F.lit(case).alias("case_id"),
            F.count_if(scope).alias("items_in_scope"),
            F.count_if(scope & ~F.coalesce(holds, F.lit(False))).alias("items_failed"),
        )
        for case, (scope, holds) in cases.items()
    ]
    return items.agg(F.array(*counts).alias("_cases")).select(F.inline("_cases"))


def acceptance_report(fact: DataFrame, exceptions: DataFrame, lips: DataFrame, plants: DataFrame) -> DataFrame:
    """One row per acceptance case with the items it covers and those that fail it.

    Most cases about single items are counted in one pass over the fact.  Only items
    that must be in the exception table are looked up there, so the others never cross
    the network for it.  The case about repeated keys counts keys.  A case that covers
    nothing is not tested.
    """
    reason = F.col("reason")
    reported = (
        exceptions.where(reason.isin(quality.MISSING_PLANNED_DATE, quality.ORPHAN_ORDER_LINE))
        .groupBy(*ITEM)
        .agg(F.bool_or(reason == quality.MISSING_PLANNED_DATE).alias("_no_plan"), F.bool_or(reason == quality.ORPHAN_ORDER_LINE).alias("_orphan"))
    )
    units = silver.plant_units(plants).withColumnRenamed("business_unit", "_unit")
    items = fact.join(units, fact["plant"] == units["_unit_plant"], "left")
    cases = _cases()
    listed = {case: cases.pop(case) for case in REPORTED}
    in_scope = reduce(Column.__or__, [scope for scope, _ in listed.values()])
    single = _count_cases(items, cases).unionByName(_count_cases(fact.where(in_scope).join(reported, list(ITEM), "left"), listed))
    repeated = (
        lips.groupBy(F.col("VBELN").alias(ITEM[0]), F.col("POSNR").alias(ITEM[1]))
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
        .join(fact.groupBy(*ITEM).agg(F.count(F.lit(1)).alias("_rows")), list(ITEM), "left")
        .agg(F.count(F.lit(1)).alias("items_in_scope"), F.count_if(~F.col("_rows").eqNullSafe(1)).alias("items_failed"))
        .select(F.lit(ONE_ROW_PER_KEY).alias("case_id"), "items_in_scope", "items_failed")
    )
    status = F.when(F.col("items_in_scope") == 0, "not_tested").when(F.col("items_failed") > 0, "failed").otherwise("passed")
    return single.unionByName(repeated).withColumn("status", status)


def _columns_of(name: str, df: DataFrame) -> DataFrame:
    """Catalog rows of one table.

    Each value is counted once per task and column before the shuffle, and one
    pass over the table serves all of its columns.
    """
    positions = [F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("_value")) for i, c in enumerate(df.columns, 1)]
    n = F.col("_n")
    counted = (
        df.select(F.inline(F.array(*positions)))
        .groupBy("position", "_value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("position")
        .agg(
            F.sum(n).alias("row_count"),
            F.sum(F.when(F.col("_value").isNull(), n)).alias("null_count"),
            F.count("_value").alias("distinct_count"),
        )
    )
    listed = df.sparkSession.createDataFrame(
        [(name, f.name, i, f.dataType.simpleString()) for i, f in enumerate(df.schema, 1)],
        "table_name string, column_name string, position int, data_type string",
    )
    return listed.join(counted, "position", "left").select(
        *listed.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")]
    )


def gold_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type, NULLs and exact distinct values of every column of ``tables``."""
    return reduce(DataFrame.unionByName, [_columns_of(name, df) for name, df in tables.items()])
