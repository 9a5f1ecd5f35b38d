"""Operational reports over the gold fact and the sources: late and
in-transit items, OTIF trends, rankings, stock and open demand.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulfilment.functions import rules
from fulfilment.operators import kpis, silver

SUM_QTY = kpis.SUM_QTY


def _date(d: dt.date | str) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def delayed_deliveries(fact: DataFrame, as_of: dt.date | str, k: int = 100) -> DataFrame:
    """The ``k`` items furthest past their planned date: delivered late, or
    still in transit at ``as_of`` beyond the one-day tolerance.

    A top-k (``TakeOrderedAndProject``): each task keeps only its best k
    rows, so only ``k x tasks`` rows reach the final sort.
    """
    days_late = F.datediff(F.coalesce("actual_delivery_date", _date(as_of)), F.col("planned_delivery_date"))
    rows = fact.where(
        F.col("planned_delivery_date").isNotNull()
        & F.col("delivery_status").isin(rules.DELIVERED, rules.IN_TRANSIT)
    ).withColumn("days_late", days_late.cast("int"))
    return (
        rows.where(F.col("days_late") > 1)
        .orderBy(F.col("days_late").desc(), "delivery_id", "delivery_item_id")
        .limit(k)
        .select(
            "delivery_id", "delivery_item_id", "business_unit", "customer_id",
            "planned_delivery_date", "actual_delivery_date", "delivery_status", "days_late",
        )
    )


def in_transit_backlog(fact: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Items in transit per business unit and plant, with how many are past
    their planned date plus one day at ``as_of``."""
    rows = fact.where(F.col("delivery_status") == rules.IN_TRANSIT)
    return rows.groupBy("business_unit", "plant").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("delivered_quantity").cast(SUM_QTY).alias("quantity"),
        F.min("planned_delivery_date").alias("oldest_planned_date"),
        F.count_if(F.date_add("planned_delivery_date", 1) < _date(as_of)).alias("overdue_items"),
    )


def late_delivery_aging(fact: DataFrame) -> DataFrame:
    """Delivered items bucketed by days late against plan, per unit."""
    d = F.datediff("actual_delivery_date", "planned_delivery_date")
    bucket = (
        F.when(d < 0, "early")
        .when(d <= 1, "on_time")
        .when(d <= 3, "late_2_3")
        .when(d <= 7, "late_4_7")
        .when(d <= 14, "late_8_14")
        .otherwise("late_15_plus")
    )
    rows = fact.where(
        (F.col("delivery_status") == rules.DELIVERED) & F.col("planned_delivery_date").isNotNull()
    ).withColumn("bucket", bucket)
    return rows.groupBy("business_unit", "bucket").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("delivered_quantity").cast(SUM_QTY).alias("quantity"),
    )


def over_deliveries(fact: DataFrame) -> DataFrame:
    """Items that delivered more than the ordered quantity, with the excess."""
    return fact.where(F.col("delivered_quantity") > F.col("order_quantity")).select(
        "delivery_id", "delivery_item_id", "business_unit", "order_quantity", "delivered_quantity",
        (F.col("delivered_quantity") - F.col("order_quantity")).alias("excess"),
    )


def otif_by_plant_location(fact: DataFrame) -> DataFrame:
    """OTIF per plant and storage location, with the plant's unit.

    The unit is a function of the plant, so it rides along as a grouping
    column without splitting any group.
    """
    return kpis.kpi_otif(fact, ["plant", "storage_location", "business_unit"])


def week_start(d: F.Column | str) -> F.Column:
    """The Monday on or before ``d``."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "week")


def otif_weekly_trend(fact: DataFrame) -> DataFrame:
    """Weekly OTIF per unit and the change from the previous calendar week.

    The previous week's rate comes from a window over each unit's weekly
    rows (one row per week, bounded by the calendar): the preceding row
    counts only when it is exactly seven days earlier, so a missing week
    yields NULL instead of comparing with an older one.
    """
    weekly = (
        fact.where(F.col("actual_delivery_date").isNotNull())
        .withColumn("week_start", week_start("actual_delivery_date"))
        .transform(lambda df: kpis.kpi_otif(df, ["business_unit", "week_start"]))
        .select("business_unit", "week_start", "eligible_items", "otif_items", "otif_pct")
    )
    w = Window.partitionBy("business_unit").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_pct = F.when(prev_week == F.date_sub("week_start", 7), F.lag("otif_pct").over(w))
    return weekly.select(
        "business_unit", "week_start", "eligible_items", "otif_items", "otif_pct",
        (F.col("otif_pct") - prev_pct).alias("otif_pct_change"),
    )


def rolling_28d_otif(fact: DataFrame, days: int = 28) -> DataFrame:
    """Rolling ``days``-day OTIF per unit for each day with eligible items.

    Items are first reduced to one row per (unit, day); the range window
    then runs over those daily rows, whose number per unit is bounded by
    the calendar, not by the data volume.
    """
    e = F.col("is_on_time").isNotNull() & F.col("is_in_full").isNotNull()
    daily = (
        fact.where(e & F.col("actual_delivery_date").isNotNull())
        .groupBy("business_unit", F.col("actual_delivery_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("_e"), F.count_if(F.col("is_otif")).alias("_o"))
        .withColumn("_dn", F.unix_date("day"))
    )
    w = Window.partitionBy("business_unit").orderBy("_dn").rangeBetween(-(days - 1), 0)
    out = daily.select(
        "business_unit", "day",
        F.sum("_e").over(w).alias("eligible_items"),
        F.sum("_o").over(w).alias("otif_items"),
    )
    return out.withColumn("otif_pct", rules.pct("otif_items", "eligible_items"))


def otif_by_customer_month(fact: DataFrame) -> DataFrame:
    """Customer service level: OTIF per customer and month of actual delivery."""
    rows = fact.where(F.col("actual_delivery_date").isNotNull()).withColumn(
        "month", F.trunc("actual_delivery_date", "month")
    )
    return kpis.kpi_otif(rows, ["customer_id", "month"])


def otif_by_plant_month(fact: DataFrame) -> DataFrame:
    """Site-level service: OTIF per plant and month of actual delivery, with
    the plant's unit carried along (it never splits a plant's group)."""
    rows = fact.where(F.col("actual_delivery_date").isNotNull()).withColumn(
        "month", F.trunc("actual_delivery_date", "month")
    )
    return kpis.kpi_otif(rows, ["plant", "business_unit", "month"])


def _ranked(df: DataFrame, order: Sequence[F.Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` is a distributed top-k; the ranking window then
    runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def worst_customers_otif(fact: DataFrame, min_items: int = 50, k: int = 20) -> DataFrame:
    """Customers with the lowest OTIF among those with ``min_items`` eligible items."""
    per = kpis.kpi_otif(fact.where(F.col("customer_id").isNotNull()), ["customer_id"])
    per = per.where(F.col("eligible_items") >= min_items)
    order = [F.col("otif_pct").asc_nulls_last(), F.col("customer_id").asc()]
    return _ranked(per, order, k).select("rank", "customer_id", "eligible_items", "otif_items", "otif_pct")


def worst_materials_fill_rate(fact: DataFrame, min_lines: int = 20, k: int = 20) -> DataFrame:
    """Materials with the lowest fill rate among those with ``min_lines`` lines."""
    per = kpis.kpi_fill_rate(fact, ["material_id"]).where(F.col("lines") >= min_lines)
    order = [F.col("fill_rate").asc_nulls_last(), F.col("material_id").asc_nulls_last()]
    return _ranked(per, order, k).select(
        "rank", "material_id", "lines", "filled_quantity", "ordered_quantity", "fill_rate"
    )


def returns_share(vbak: DataFrame) -> DataFrame:
    """Share of return orders (type exactly ``RE``) per order month."""
    rows = vbak.select(F.trunc("ERDAT", "month").alias("month"), "AUART")
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("AUART") == "RE").alias("return_orders"),
    )
    return agg.withColumn("return_share", rules.ratio("return_orders", "orders"))


def stock_position(mard: DataFrame, plants: DataFrame) -> DataFrame:
    """Stock rows, distinct materials and stock on hand per plant and location."""
    agg = mard.groupBy(F.col("WERKS").alias("plant"), F.col("LGORT").alias("storage_location")).agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.count_distinct("MATNR").alias("materials"),
        F.sum("LABST").cast("bigint").alias("stock_on_hand"),
    )
    return silver.with_business_unit(agg, plants).select(
        "plant", "storage_location", "business_unit", "stock_rows", "materials", "stock_on_hand"
    )


def stock_by_material_group(mard: DataFrame, mara: DataFrame, plants: DataFrame) -> DataFrame:
    """Distinct materials and stock on hand per business unit and material group."""
    groups = silver.broadcast_if_small(
        mara.select(F.col("MATNR").alias("_g_mat"), F.col("MATKL").alias("material_group")),
        silver.MATERIAL_BROADCAST_MAX_ROWS,
    )
    rows = mard.join(groups, mard["MATNR"] == groups["_g_mat"], "left")
    rows = silver.with_business_unit(rows, plants, "WERKS")
    return rows.groupBy("business_unit", "material_group").agg(
        F.count_distinct("MATNR").alias("materials"),
        F.sum("LABST").cast("bigint").alias("stock_on_hand"),
    )


def open_order_lines(vbap: DataFrame, vbak: DataFrame, lips: DataFrame) -> DataFrame:
    """Order lines that no delivery item (duplicates included) ships, with
    their customer and order date.

    The referenced lines are made distinct before the anti join, so an
    order line shipped by very many items is combined map-side rather than
    sent whole to one join task.
    """
    refs = lips.select(F.col("VGBEL").alias("_o"), F.col("VGPOS").alias("_p")).distinct()
    open_lines = vbap.join(refs, (vbap["VBELN"] == refs["_o"]) & (vbap["POSNR"] == refs["_p"]), "left_anti")
    heads = silver.order_headers(vbak)
    return open_lines.join(heads, open_lines["VBELN"] == heads["_ord_vbeln"], "left").select(
        F.col("VBELN").alias("sales_order_id"),
        F.col("POSNR").alias("sales_order_item_id"),
        F.col("MATNR").alias("material_id"),
        F.col("WERKS").alias("plant"),
        F.col("KWMENG").alias("order_quantity"),
        "customer_id",
        "order_date",
    )


def open_demand_vs_stock(open_lines: DataFrame, mard: DataFrame) -> DataFrame:
    """Undelivered ordered quantity against stock on hand per material and plant.

    Both sides are aggregated to one row per (material, plant) before they
    meet, so the hot material is combined map-side on both.
    """
    demand = open_lines.groupBy("material_id", "plant").agg(
        F.count(F.lit(1)).alias("open_lines"),
        F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("bigint").alias("open_quantity"),
    )
    stock = mard.groupBy(F.col("MATNR").alias("_s_mat"), F.col("WERKS").alias("_s_plant")).agg(
        F.sum("LABST").cast("bigint").alias("_stock")
    )
    j = demand.join(
        stock, (demand["material_id"] == stock["_s_mat"]) & (demand["plant"] == stock["_s_plant"]), "left"
    )
    on_hand = F.coalesce("_stock", F.lit(0)).cast("bigint")
    return j.select(
        "material_id", "plant", "open_lines", "open_quantity", on_hand.alias("stock_on_hand"),
        F.greatest(F.col("open_quantity") - on_hand, F.lit(0)).cast("bigint").alias("shortfall"),
    )


def split_delivery_lines(lips: DataFrame, vbap: DataFrame) -> DataFrame:
    """Order lines shipped by two or more deduplicated items."""
    items = silver.dedup_delivery_items(lips)
    lines = silver.order_lines(vbap)
    j = items.join(
        lines, (items["VGBEL"] == lines["sales_order_id"]) & (items["VGPOS"] == lines["sales_order_item_id"]), "inner"
    )
    agg = j.groupBy("sales_order_id", "sales_order_item_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("VBELN").alias("deliveries"),
        F.sum("LFIMG").cast("bigint").alias("delivered_quantity"),
        F.max("order_quantity").alias("order_quantity"),
    )
    return agg.where(F.col("items") >= 2)
