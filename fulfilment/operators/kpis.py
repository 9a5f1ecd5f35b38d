"""The three delivery KPIs - OTIF, fill rate and lead time - over the gold
fact, overall or per group, plus the dashboard scorecard.

Every KPI keeps its numerator and denominator as exact counts or sums and
divides last, so groups can be rolled up without averaging percentages, and
Spark's partial (map-side) aggregation keeps each shuffle to one row per
group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfilment.functions import rules

SUM_QTY = "decimal(23,3)"


def _eligible() -> Column:
    return F.col("is_on_time").isNotNull() & F.col("is_in_full").isNotNull()


def otif_aggregates() -> list[Column]:
    """Eligible, on-time, in-full and OTIF item counts.

    An item is eligible when both flags are known; items in transit or
    without a planned date are left out of the denominator rather than being
    counted as failures (``NULL AND FALSE`` would be false).
    """
    e = _eligible()
    return [
        F.count_if(e).alias("eligible_items"),
        F.count_if(e & F.col("is_on_time")).alias("on_time_items"),
        F.count_if(e & F.col("is_in_full")).alias("in_full_items"),
        F.count_if(e & F.col("is_otif")).alias("otif_items"),
    ]


def otif_rates() -> list[Column]:
    return [
        rules.pct("on_time_items", "eligible_items").alias("on_time_pct"),
        rules.pct("in_full_items", "eligible_items").alias("in_full_pct"),
        rules.pct("otif_items", "eligible_items").alias("otif_pct"),
    ]


OTIF_COLUMNS = (
    "eligible_items", "on_time_items", "in_full_items", "otif_items", "on_time_pct", "in_full_pct", "otif_pct",
)


def kpi_otif(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """OTIF counts and rates per group of ``by`` (one row when empty).

    NULL group values form their own group.  Without grouping the result
    has exactly one row, also for an empty fact.
    """
    by = list(by)
    agg = fact.groupBy(*by).agg(*otif_aggregates())
    return agg.select(*by, *[F.col(c) for c in OTIF_COLUMNS[:4]], *otif_rates())


def counted_fill_items(fact: DataFrame) -> DataFrame:
    """Items that count towards fill rate: delivered, matched to an order
    line, with both quantities known."""
    return fact.where(
        (F.col("delivery_status") == rules.DELIVERED)
        & F.col("sales_order_id").isNotNull()
        & F.col("order_quantity").isNotNull()
        & F.col("delivered_quantity").isNotNull()
    )


def fill_rate_lines(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per delivered order line with its capped filled quantity.

    Split deliveries are summed per line first, then capped at the ordered
    quantity.  A line belongs to the group of its latest counted item
    (latest actual date, then delivery and item number), so it is counted
    once even when its items fall in different groups.
    """
    by = list(by)
    latest = F.struct("actual_delivery_date", "delivery_id", "delivery_item_id")
    aggs = [
        F.sum("delivered_quantity").alias("_delivered"),
        F.max("order_quantity").alias("_ordered"),
    ]
    if by:
        aggs.append(F.max_by(F.struct(*by), latest).alias("_grp"))
    lines = counted_fill_items(fact).groupBy("sales_order_id", "sales_order_item_id").agg(*aggs)
    return lines.select(
        *[F.col(f"_grp.{c}").alias(c) for c in by],
        F.least(F.col("_delivered"), F.col("_ordered").cast(SUM_QTY)).alias("_filled"),
        F.col("_ordered"),
    )


def fill_rate_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum("_filled").cast(SUM_QTY).alias("filled_quantity"),
        F.sum("_ordered").cast(SUM_QTY).alias("ordered_quantity"),
    ]


def kpi_fill_rate(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fill rate: capped delivered quantity over ordered quantity of the
    delivered order lines, per group of ``by`` (one row when empty)."""
    by = list(by)
    agg = fill_rate_lines(fact, by).groupBy(*by).agg(*fill_rate_aggregates())
    return agg.select(
        *by, "lines", "filled_quantity", "ordered_quantity",
        rules.ratio("filled_quantity", "ordered_quantity").alias("fill_rate"),
    )


def kpi_lead_time(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, range, median and 90th percentile of lead time in days.

    Percentiles are exact, interpolating linearly at position ``f*(n-1)``.
    Spark keeps one counter per distinct value, and lead times take only a
    few hundred distinct values, so the buffer stays small at any volume.
    """
    by = list(by)
    lt = F.col("lead_time_days")
    return fact.groupBy(*by).agg(
        F.count(lt).alias("items"),
        F.avg(lt).alias("mean_days"),
        F.min(lt).alias("min_days"),
        F.max(lt).alias("max_days"),
        F.percentile(lt, F.lit(0.5)).alias("median_days"),
        F.percentile(lt, F.lit(0.9)).alias("p90_days"),
    )


PERIOD_COLUMNS = {"day": "day", "week": "week_start", "month": "month"}


def period_start(d: Column | str, period: str) -> Column:
    """The first day of the ``day``, ``week`` (Monday) or ``month`` holding ``d``."""
    c = F.col(d) if isinstance(d, str) else d
    if period == "day":
        return c
    if period in ("week", "month"):
        return F.trunc(c, period)
    raise ValueError(f"unknown period {period!r}")


def kpi_scorecard(fact: DataFrame, period: str = "month") -> DataFrame:
    """OTIF, fill rate and lead time by business unit and period of actual
    delivery, with unit subtotals (level 1) and a grand total (level 3).

    ``period`` is ``day``, ``week`` (starting Monday, column ``week_start``)
    or ``month`` (the first day, column ``month``).

    One pass over the fact, ending in a single rollup:

    1. items are aggregated per (unit, period, order line), giving the item
       measures and partial line sums at once; items without an order line
       share one row per (unit, period);
    2. a window over each order line (a handful of rows) totals the line and
       marks the row holding its latest counted item as the line's owner, so
       a line counts once, in the group of its latest item;
    3. one rollup sums the item measures and the owned line measures.
    """
    start = period_start("actual_delivery_date", period)
    p = PERIOD_COLUMNS[period]
    items = fact.where(F.col("actual_delivery_date").isNotNull()).withColumn(p, start)
    e = _eligible()
    counted = (
        (F.col("delivery_status") == rules.DELIVERED)
        & F.col("sales_order_id").isNotNull()
        & F.col("order_quantity").isNotNull()
        & F.col("delivered_quantity").isNotNull()
    )
    latest = F.struct("actual_delivery_date", "delivery_id", "delivery_item_id")
    per_line = items.groupBy("business_unit", p, "sales_order_id", "sales_order_item_id").agg(
        F.count_if(e).alias("_eligible"),
        F.count_if(e & F.col("is_otif")).alias("_otif"),
        F.count("lead_time_days").alias("_lt_items"),
        F.sum("lead_time_days").alias("_lt_sum"),
        F.sum(F.when(counted, F.col("delivered_quantity"))).alias("_delivered"),
        F.max(F.when(counted, F.col("order_quantity"))).alias("_ordered"),
        F.max(F.when(counted, latest)).alias("_latest"),
    )
    line = Window.partitionBy("sales_order_id", "sales_order_item_id")
    owned = per_line.select(
        "*",
        (F.col("_latest") == F.max("_latest").over(line)).alias("_owner"),
        F.least(F.sum("_delivered").over(line), F.max("_ordered").over(line).cast(SUM_QTY)).alias("_line_filled"),
        F.max("_ordered").over(line).alias("_line_ordered"),
    )
    owner = F.coalesce(F.col("_owner"), F.lit(False))
    agg = owned.rollup("business_unit", p).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("_eligible").cast("bigint").alias("eligible_items"),
        F.sum("_otif").cast("bigint").alias("otif_items"),
        F.sum("_lt_items").cast("bigint").alias("lead_time_items"),
        F.try_divide(F.sum("_lt_sum").cast("double"), F.sum("_lt_items").cast("double")).alias("lead_time_avg"),
        F.sum(F.when(owner, F.col("_line_filled"))).cast(SUM_QTY).alias("filled_quantity"),
        F.sum(F.when(owner, F.col("_line_ordered"))).cast(SUM_QTY).alias("ordered_quantity"),
    )
    return agg.select(
        "business_unit",
        p,
        "grouping_level",
        "eligible_items",
        "otif_items",
        rules.pct("otif_items", "eligible_items").alias("otif_pct"),
        "lead_time_items",
        "lead_time_avg",
        "filled_quantity",
        "ordered_quantity",
        rules.ratio("filled_quantity", "ordered_quantity").alias("fill_rate"),
    )


def order_line_fulfilment(fact: DataFrame) -> DataFrame:
    """Delivered items rolled up to their order line.

    In full when the summed delivered quantity covers the order; on time
    when every item is (false if any is late, NULL if any is unknown).
    """
    rows = fact.where((F.col("delivery_status") == rules.DELIVERED) & F.col("sales_order_id").isNotNull())
    agg = rows.groupBy("sales_order_id", "sales_order_item_id").agg(
        F.max("order_quantity").alias("order_quantity"),
        F.sum("delivered_quantity").cast(SUM_QTY).alias("delivered_quantity"),
        F.count(F.lit(1)).alias("items"),
        F.count_if(~F.col("is_on_time")).alias("_late"),
        F.count_if(F.col("is_on_time").isNull()).alias("_unknown"),
        F.max("actual_delivery_date").alias("last_actual_date"),
    )
    return agg.select(
        "sales_order_id",
        "sales_order_item_id",
        "order_quantity",
        "delivered_quantity",
        "items",
        rules.is_in_full("order_quantity", "delivered_quantity").alias("is_in_full"),
        F.when(F.col("_late") > 0, F.lit(False))
        .when(F.col("_unknown") > 0, F.lit(None).cast("boolean"))
        .otherwise(F.lit(True))
        .alias("is_on_time"),
        "last_actual_date",
    )


def lead_time_distribution(fact: DataFrame) -> DataFrame:
    """Histogram of lead time: items per day value and share of all values.

    The total comes from a global window over the already aggregated
    histogram, which has one row per distinct day value only.
    """
    hist = (
        fact.where(F.col("lead_time_days").isNotNull())
        .groupBy("lead_time_days")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    total = F.sum("items").over(Window.partitionBy())
    return hist.select("lead_time_days", "items", rules.ratio(F.col("items"), total).alias("share"))


def lead_time_percentiles_approx(fact: DataFrame, by: Sequence[str] = ("business_unit",), accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th lead time percentiles per group.

    ``percentile_approx`` keeps a mergeable quantile sketch per group whose
    rank error is at most ``1/accuracy`` of the group size, with memory
    independent of the data volume; the item count is exact.
    """
    by = list(by)
    q = F.percentile_approx("lead_time_days", [0.5, 0.9, 0.99], accuracy)
    agg = (
        fact.where(F.col("lead_time_days").isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
    )
    return agg.select(
        *by, "items",
        F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"), F.col("_q")[2].alias("p99_days"),
    )


def distinct_customers_approx(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per business unit and delivery month.

    Uses a mergeable HLL sketch (``hll_sketch_agg``): it counts small sets
    exactly in its list mode and keeps about 0.8% standard error at
    ``lg_config_k = 14`` for large ones, in a few kilobytes per group.
    """
    items = fact.where(F.col("actual_delivery_date").isNotNull()).withColumn(
        "month", F.trunc("actual_delivery_date", "month")
    )
    agg = items.groupBy("business_unit", "month").agg(
        F.hll_sketch_agg(F.col("customer_id"), lg_config_k).alias("_sk")
    )
    return agg.select("business_unit", "month", F.hll_sketch_estimate("_sk").alias("customers"))
