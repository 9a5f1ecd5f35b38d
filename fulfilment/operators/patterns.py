"""What stands out in the delivered items: late combinations, shifts of the OTIF
level, the paths that orders take, and a sample for checks by hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulfilment.session import broadcast_each_if_small

PATTERN = ("plant", "customer_id", "material_group", "delivery_type")
FREQUENT_BROADCAST_MAX_ROWS = 1_000_000
SAMPLE_COLUMNS = (
    "business_unit", "delivery_id", "delivery_item_id", "draw_number", "planned_delivery_date", "actual_delivery_date",
    "order_quantity", "delivered_quantity", "is_on_time", "is_in_full", "is_otif",
)


def late_counts(items: DataFrame) -> DataFrame:
    """Items and late items for each combination of all four columns."""
    return (
        items.where(F.col("is_on_time").isNotNull())
        .groupBy(*PATTERN)
        .agg(F.count(F.lit(1)).alias("items"), F.count_if(~F.col("is_on_time")).alias("late_items"))
    )


def late_delivery_patterns(counts: DataFrame, min_items: int = 30, min_ratio: float = 1.5) -> DataFrame:
    """Combinations of one to four fixed columns that are late unusually often.

    ``counts`` is the stored :func:`late_counts`.  A pattern has no more items than
    each of its values, so values that are too rare by themselves are blanked first.
    That merges most of the combinations before all patterns are counted.
    """
    whole = counts.agg(F.sum("items").alias("items"), F.sum("late_items").alias("late")).first()
    every, late = whole["items"] or 0, whole["late"] or 0
    frequent = {
        c: counts.where(F.col(c).isNotNull()).groupBy(c).agg(F.sum("items").alias("_n")).where(F.col("_n") >= min_items).select(c, F.lit(True).alias(f"_{c}"))
        for c in PATTERN
    }
    small = broadcast_each_if_small({c: (df, FREQUENT_BROADCAST_MAX_ROWS) for c, df in frequent.items()})
    for c in PATTERN:
        counts = counts.join(small[c], c, "left").withColumn(c, F.when(F.col(f"_{c}"), F.col(c))).drop(f"_{c}")
    merged = counts.groupBy(*PATTERN).agg(F.sum("items").alias("items"), F.sum("late_items").alias("late_items"))
    fixed = [F.grouping(c) == 0 for c in PATTERN]
    patterns = merged.cube(*PATTERN).agg(
        F.sum("items").alias("items"),
        F.sum("late_items").alias("late_items"),
        F.grouping_id().alias("_left_out"),
        *[f.alias(f"_{c}") for c, f in zip(PATTERN, fixed, strict=True)],
    )
    named = F.col("_left_out") < 2 ** len(PATTERN) - 1
    for c in PATTERN:
        named = named & (~F.col(f"_{c}") | F.col(c).isNotNull())
    ratio = Fraction(str(min_ratio))
    exact = lambda c, factor: F.col(c).cast("decimal(18,0)") * F.lit(Decimal(factor)).cast("decimal(20,0)")
    often = exact("late_items", every * ratio.denominator) >= exact("items", late * ratio.numerator)
    share = F.col("late_items") / F.col("items")
    return patterns.where(named & F.lit(late > 0) & (F.col("items") >= min_items)).where(often).select(
        *PATTERN, "items", "late_items", (F.lit(100.0) * F.col("late_items") / F.col("items")).alias("late_pct"), (share / F.lit(late / max(every, 1))).alias("ratio")
    )


def split_series(days: list, eligible: list[int], otif: list[int]) -> list[tuple]:
    """The days on which a series changes its level, with the shares around them.

    A part of the series is split where its running count of OTIF items is furthest
    from a straight line, if that is more than twice what chance would give.
    """
    segments, todo = [], [(0, len(days))] if days else []
    while todo:
        start, end = todo.pop()
        all_e, all_o = sum(eligible[start:end]), sum(otif[start:end])
        furthest, after, e, o = 0, None, 0, 0
        for i in range(start, end - 1):
            e, o = e + eligible[i], o + otif[i]
            gap = abs(o * all_e - e * all_o)
            if gap > furthest:
                furthest, after = gap, i + 1
        if after is not None and furthest**2 > 4 * all_e * all_o * (all_e - all_o):
            todo += [(after, end), (start, after)]
        else:
            segments.append((start, 100.0 * all_o / all_e))
    return [(days[start], before, now) for (_, before), (start, now) in zip(segments, segments[1:])]


def otif_shift_detection(daily: DataFrame) -> DataFrame:
    """The days on which a business unit's OTIF level shifted.

    ``daily`` has ``business_unit, actual_delivery_date, eligible_items`` and
    ``otif_items``.  A unit has at most one row for each day, so its series is small
    however many items there are.
    """

    def shifts(series: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(series)).sort_by("actual_delivery_date")
        found = split_series(*(rows.column(c).to_pylist() for c in ("actual_delivery_date", "eligible_items", "otif_items")))
        days, before, after = zip(*found, strict=True) if found else ((), (), ())
        unit = pa.array([rows.column("business_unit")[0].as_py()] * len(found), pa.string())
        names = ["business_unit", "shift_date", "pct_before", "pct_after"]
        yield pa.record_batch([unit, pa.array(days, pa.date32()), pa.array(before, pa.float64()), pa.array(after, pa.float64())], names)

    return (
        daily.where("eligible_items > 0")
        .select("business_unit", "actual_delivery_date", "eligible_items", "otif_items")
        .groupBy("business_unit")
        .applyInArrow(shifts, "business_unit string, shift_date date, pct_before double, pct_after double")
    )


def audit_sample(items: DataFrame, size: int = 20, seed: int = 42) -> DataFrame:
    """The same ``size`` eligible items per business unit for everyone who draws.

    An item's draw number depends on its key and the seed alone, and the smallest
    numbers are drawn, so the sample of several parts is the sample of their samples.
    """
    number = F.sha2(F.concat_ws(":", F.lit(str(seed)), "delivery_id", "delivery_item_id"), 256)
    drawn = Window.partitionBy("business_unit").orderBy("draw_number", "delivery_id", "delivery_item_id")
    return (
        items.where(F.col("is_on_time").isNotNull() & F.col("is_in_full").isNotNull())
        .withColumn("draw_number", number)
        .withColumn("_turn", F.row_number().over(drawn))
        .where(F.col("_turn") <= size)
        .select(*SAMPLE_COLUMNS)
    )


#: What can happen to an order, in the order in which events of one day are told.
EVENTS = ("ordered", "created", "issued", "received")


def order_process_paths(vbak: DataFrame, lips: DataFrame, likp: DataFrame, times: DataFrame) -> DataFrame:
    """How often orders take each path from order to receipt, and how long it takes."""
    event = lambda turn, day: F.struct(day.alias("day"), F.lit(turn).alias("turn"))
    deliveries = lips.select(F.col("VGBEL").alias("order"), F.col("VBELN").alias("delivery")).distinct()
    heads = likp.select(F.col("VBELN").alias("delivery"), "ERDAT", "WADAT_IST")
    received = times.select(F.col("VBELN").alias("delivery"), F.to_date(F.col("RECEIVED_AT").cast("timestamp_ntz")).alias("RECEIVED"))
    shipped = (
        deliveries.join(heads, "delivery", "left")
        .join(received, "delivery", "left")
        .select("order", F.explode(F.array(event(1, F.col("ERDAT")), event(2, F.col("WADAT_IST")), event(3, F.col("RECEIVED")))).alias("event"))
    )
    ordered = vbak.select(F.col("VBELN").alias("order"), event(0, F.col("ERDAT")).alias("event"), F.lit(True).alias("_known"))
    every = (
        shipped.withColumn("_known", F.lit(None).cast("boolean"))
        .unionByName(ordered)
        .groupBy("order")
        .agg(F.array_sort(F.collect_list(F.when(F.col("event.day").isNotNull(), F.col("event")))).alias("events"), F.max("_known").alias("_known"))
        .where(F.col("_known") & (F.size("events") > 0))
    )
    names = F.array(*map(F.lit, EVENTS))
    days = F.datediff(F.element_at("events", -1)["day"], F.element_at("events", 1)["day"])
    path = F.array_join(F.transform("events", lambda e: names[e["turn"]]), ">")
    return every.groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("orders"), F.avg(days).alias("mean_days"))
