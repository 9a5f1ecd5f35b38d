"""Stock over time: the monthly ledger, its agreement with recorded stock,
shortages at goods issue and transfers between plants.

A movement may arrive more than once and counts once.  Movements are summed per
stock location and day, month or in all before anything else happens to them, so
a location with a large share of all movements is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulfilment.functions import rules

LOCATION = ("material_id", "plant", "storage_location")


def movements(matdoc: DataFrame) -> DataFrame:
    """Each movement once, with its location, day and quantity (0 if NULL)."""
    return matdoc.dropDuplicates(["MOVE_ID"]).select(
        F.col("MATNR").alias("material_id"),
        F.col("WERKS").alias("plant"),
        F.col("LGORT").alias("storage_location"),
        F.col("BUDAT").alias("day"),
        F.coalesce("MENGE", F.lit(0)).cast("bigint").alias("quantity"),
    )


def stock_history(matdoc: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Opening stock, receipts, issues and closing stock per location and month.

    Every location has a row for each month from ``first`` to ``last``, also
    without movements.  A movement without a date belongs to no month.  The running balance is a window over monthly sums, whose
    number per location is bounded by the calendar.
    """
    q = F.when(F.col("day").isNotNull(), F.col("quantity")).otherwise(F.lit(0))
    monthly = (
        movements(matdoc)
        .groupBy(*LOCATION, F.trunc("day", "month").alias("month"))
        .agg(F.sum(F.greatest(q, F.lit(0))).alias("received"), F.sum(F.greatest(-q, F.lit(0))).alias("issued"))
    )
    months = F.sequence(F.trunc(F.lit(first), "month"), F.trunc(F.lit(last), "month"), F.expr("INTERVAL 1 MONTH"))
    calendar = (
        monthly.select(*LOCATION).distinct()
        .select(*LOCATION, F.explode(months).alias("month"), F.lit(0).alias("received"), F.lit(0).alias("issued"))
    )
    ledger = monthly.unionByName(calendar).groupBy(*LOCATION, "month").agg(
        F.sum("received").alias("received"), F.sum("issued").alias("issued")
    )
    so_far = Window.partitionBy(*LOCATION).orderBy("month")
    net = F.col("received") - F.col("issued")
    return (
        ledger.withColumn("closing_stock", F.sum(net).over(so_far))
        .where(F.col("month").between(F.trunc(F.lit(first), "month"), F.lit(last)))
        .select(*LOCATION, "month", (F.col("closing_stock") - net).alias("opening_stock"), "received", "issued", "closing_stock")
    )


def stock_reconciliation(mard: DataFrame, matdoc: DataFrame) -> DataFrame:
    """Locations whose recorded stock isn't the sum of their movements.

    A location that has no stock record counts as 0; one whose record holds no
    quantity can't agree and is always listed.
    """
    recorded = mard.select(
        F.col("MATNR").alias("material_id"),
        F.col("WERKS").alias("plant"),
        F.col("LGORT").alias("storage_location"),
        F.col("LABST").cast("bigint").alias("_labst"),
        F.lit(True).alias("_listed"),
    )
    moved = movements(matdoc).groupBy(*LOCATION).agg(F.sum("quantity").alias("_moved"))
    both = recorded.join(moved, list(LOCATION), "full").select(
        *LOCATION,
        F.when(F.col("_listed"), F.col("_labst")).otherwise(F.lit(0)).cast("bigint").alias("recorded_stock"),
        F.coalesce("_moved", F.lit(0)).cast("bigint").alias("movement_stock"),
    )
    difference = F.col("recorded_stock") - F.col("movement_stock")
    return both.withColumn("difference", difference).where(~F.col("difference").eqNullSafe(0))


def short_items(fact: DataFrame) -> DataFrame:
    """Delivered items with less than the ordered quantity."""
    return fact.where((F.col("delivery_status") == rules.DELIVERED) & ~F.col("is_in_full")).select(
        "delivery_id", "delivery_item_id", "business_unit", *LOCATION, "actual_delivery_date",
        "order_quantity", "delivered_quantity",
    )


def short_shipments_vs_stock(short: DataFrame, matdoc: DataFrame) -> DataFrame:
    """For each item of :func:`short_items`, the stock on the evening before goods issue.

    Balances are worked out once per location and day on which something moved or
    was shipped short, then joined to the items, so the items themselves never
    pass through a window.  ``short`` is read twice; give it stored.
    """
    asked = short.select(*LOCATION, F.col("actual_delivery_date").alias("day"), F.lit(None).cast("bigint").alias("quantity"))
    days = movements(matdoc).where(F.col("day").isNotNull()).unionByName(asked).groupBy(*LOCATION, "day").agg(
        F.sum("quantity").alias("_net"), F.count_if(F.col("quantity").isNull()).alias("_asked")
    )
    earlier = Window.partitionBy(*LOCATION).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    balances = days.withColumn("stock_before", F.sum("_net").over(earlier)).where("_asked > 0").select(
        *LOCATION, F.col("day").alias("actual_delivery_date"), "stock_before"
    )
    cause = (
        F.when(F.col("stock_before").isNull(), "no_record")
        .when(F.col("stock_before") >= F.col("order_quantity"), "stock_available")
        .otherwise("stock_short")
    )
    return short.join(balances, [*LOCATION, "actual_delivery_date"], "left").select(
        "delivery_id", "delivery_item_id", "business_unit", *LOCATION, "actual_delivery_date",
        (F.col("order_quantity") - F.col("delivered_quantity")).alias("missing_quantity"),
        "stock_before", cause.alias("cause"),
    )


def stock_reallocation_plan(open_lines: DataFrame, mard: DataFrame) -> DataFrame:
    """Which plant sends how much of a material to which other plant.

    Within a material, surpluses and shortfalls are each laid end to end, largest
    first.  Where one ends, a transfer ends; its sender and receiver are those
    whose stretch ends there or next.  That takes one sort per material and never
    pairs its plants.
    """
    demand = open_lines.select("material_id", "plant", (-F.col("order_quantity").cast("bigint")).alias("quantity"))
    stock = mard.select(F.col("MATNR").alias("material_id"), F.col("WERKS").alias("plant"), F.col("LABST").cast("bigint").alias("quantity"))
    balance = (
        demand.unionByName(stock)
        .where(F.col("material_id").isNotNull() & F.col("plant").isNotNull())
        .groupBy("material_id", "plant")
        .agg(F.sum("quantity").alias("_over"))
        .where("_over <> 0")
        .withColumn("_sends", F.col("_over") > 0)
    )
    largest = Window.partitionBy("material_id", "_sends").orderBy(F.abs("_over").desc(), "plant")
    ends = (
        balance.withColumn("_end", F.sum(F.abs("_over")).over(largest.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("material_id", "_end")
        .agg(F.max(F.when(F.col("_sends"), F.col("plant"))).alias("_from"), F.max(F.when(~F.col("_sends"), F.col("plant"))).alias("_to"))
    )
    along = Window.partitionBy("material_id").orderBy("_end")
    onwards = along.rowsBetween(0, Window.unboundedFollowing)
    return ends.select(
        "material_id",
        F.first("_from", ignorenulls=True).over(onwards).alias("from_plant"),
        F.first("_to", ignorenulls=True).over(onwards).alias("to_plant"),
        (F.col("_end") - F.coalesce(F.lag("_end").over(along), F.lit(0))).alias("quantity"),
    ).where(F.col("from_plant").isNotNull() & F.col("to_plant").isNotNull())


def open_order_allocation(open_lines: DataFrame, mard: DataFrame) -> DataFrame:
    """How much of each open order line its plant can ship, oldest orders first.

    What earlier days take is summed per day first, so that lines are only put in
    order within a day, however many ask for one material.
    """
    pair = ["material_id", "plant"]
    stock = mard.groupBy(F.col("MATNR").alias("material_id"), F.col("WERKS").alias("plant")).agg(F.sum("LABST").cast("bigint").alias("_stock"))
    lines = open_lines.withColumn("_wanted", F.greatest(F.coalesce("order_quantity", F.lit(0)), F.lit(0)).cast("bigint"))
    earlier_days = Window.partitionBy(*pair).orderBy(F.col("order_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        lines.groupBy(*pair, "order_date")
        .agg(F.sum("_wanted").alias("_day"))
        .join(stock, pair)
        .select(*pair, F.col("order_date").alias("_date"), (F.col("_stock") - F.coalesce(F.sum("_day").over(earlier_days), F.lit(0))).alias("_left"))
        .where("_left > 0")
    )
    days = days.withColumnsRenamed({c: f"_{c}" for c in pair})
    same = [F.col(c) == F.col(f"_{c}") for c in pair] + [F.col("order_date").eqNullSafe(F.col("_date"))]
    before = Window.partitionBy(*pair, "order_date").orderBy("sales_order_id", "sales_order_item_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.coalesce("_left", F.lit(0)) - F.coalesce(F.sum("_wanted").over(before), F.lit(0))
    return lines.join(days, same, "left").withColumn("allocated_quantity", F.greatest(F.least("_wanted", left), F.lit(0))).select(
        "sales_order_id", "sales_order_item_id", "customer_id", "order_date", *pair, "order_quantity", "allocated_quantity"
    )


def stock_age(matdoc: DataFrame, as_of: dt.date) -> DataFrame:
    """When the stock of each location was received, if the oldest units leave first."""
    receipt = F.greatest("quantity", F.lit(0))
    days = (
        movements(matdoc)
        .where(F.col("day") <= F.lit(as_of))
        .groupBy(*LOCATION, "day")
        .agg(F.sum("quantity").alias("_net"), F.sum(receipt).alias("_received"))
    )
    location = Window.partitionBy(*LOCATION)
    later = location.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    missing = F.sum("_net").over(location) - F.coalesce(F.sum("_received").over(later), F.lit(0))
    return days.withColumn("quantity", F.least("_received", missing)).where("quantity > 0").select(
        *LOCATION, F.col("day").alias("receipt_date"), "quantity", F.datediff(F.lit(as_of), "day").alias("age_days")
    )


#: Days of one bucket in which periods and waiting lines meet.
MEETING_DAYS = 32


def stock_outs(matdoc: DataFrame, as_of: dt.date) -> DataFrame:
    """Longest periods in which a plant had none of a material, up to ``as_of``."""
    pair = ["material_id", "plant"]
    order = Window.partitionBy(*pair).orderBy("day")
    empty = F.sum("_net").over(order) <= 0
    days = (
        movements(matdoc)
        .where(F.col("day") <= F.lit(as_of))
        .groupBy(*pair, "day")
        .agg(F.sum("quantity").alias("_net"))
        .select(*pair, "day", empty.alias("_empty"), F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.lit(as_of)).alias("_until"))
    )
    starts = F.col("_empty") & ~F.coalesce(F.lag("_empty").over(order), F.lit(False))
    return (
        days.withColumn("_period", F.sum(starts.cast("int")).over(order))
        .where("_empty")
        .groupBy(*pair, "_period")
        .agg(F.min("day").alias("first_day"), F.max("_until").alias("last_day"))
        .drop("_period")
    )


def waiting_lines(vbap: DataFrame, vbak: DataFrame, lips: DataFrame, likp: DataFrame, as_of: dt.date) -> DataFrame:
    """Order lines with the days from order to the day before their first goods issue."""
    issued = likp.where(F.col("WADAT_IST").isNotNull()).select("VBELN", "WADAT_IST")
    first_issue = lips.select("VBELN", "VGBEL", "VGPOS").join(issued, "VBELN").groupBy("VGBEL", "VGPOS").agg(F.min("WADAT_IST").alias("_issued"))
    return (
        vbap.join(vbak.select("VBELN", F.col("ERDAT").alias("_from")), "VBELN")
        .join(first_issue.withColumnsRenamed({"VGBEL": "VBELN", "VGPOS": "POSNR"}), ["VBELN", "POSNR"], "left")
        .select(
            F.col("VBELN").alias("sales_order_id"), F.col("POSNR").alias("sales_order_item_id"), F.col("MATNR").alias("material_id"),
            F.col("WERKS").alias("plant"), "_from", F.coalesce(F.date_sub("_issued", 1), F.lit(as_of)).alias("_to"),
        )
        .where(F.col("_from") <= F.col("_to"))
    )


def waiting_without_stock(periods: DataFrame, waiting: DataFrame) -> DataFrame:
    """Pairs of a stock-out and an order line that waited during it.

    Both are laid out over buckets of days and meet in the first one that they share,
    so a line is compared only with periods near its own days.
    """
    bucket = lambda day: F.floor(F.datediff(day, F.lit(dt.date(1970, 1, 1))) / MEETING_DAYS)
    over = lambda first, last: F.explode(F.sequence(bucket(F.col(first)), bucket(F.col(last)))).alias("_bucket")
    first, last = F.greatest("first_day", "_from"), F.least("last_day", "_to")
    return (
        periods.select("*", over("first_day", "last_day"))
        .join(waiting.select("*", over("_from", "_to")), ["material_id", "plant", "_bucket"])
        .where((first <= last) & (F.col("_bucket") == bucket(first)))
        .select("material_id", "plant", "first_day", "last_day", "sales_order_id", "sales_order_item_id", (F.datediff(last, first) + 1).alias("waiting_days"))
    )


def stock_out_periods(periods: DataFrame, met: DataFrame) -> DataFrame:
    """Every stock-out with the order lines that waited, or one row without any.

    Both inputs are read twice; give the results of :func:`stock_outs` and
    :func:`waiting_without_stock` stored.
    """
    key = ["material_id", "plant", "first_day"]
    quiet = periods.join(met.select(*key).distinct(), key, "left_anti").withColumn("waiting_days", F.lit(0))
    return met.unionByName(quiet, allowMissingColumns=True)
