"""Data-quality checks: the exception table, source profiling and the
focused reports on duplicates, orphans and broken references.

All checks are joins, anti joins and aggregates.  Nothing is removed from
the fact because of a finding; findings are reported next to it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfilment import session
from fulfilment.operators import silver

DUPLICATE_ITEM = "DUPLICATE_ITEM"
MISSING_DELIVERY_HEADER = "MISSING_DELIVERY_HEADER"
MISSING_PLANNED_DATE = "MISSING_PLANNED_DATE"
UNKNOWN_DELIVERY_TYPE = "UNKNOWN_DELIVERY_TYPE"
ORPHAN_ORDER_LINE = "ORPHAN_ORDER_LINE"
MISSING_ORDER_HEADER = "MISSING_ORDER_HEADER"
UNKNOWN_MATERIAL = "UNKNOWN_MATERIAL"
UNMAPPED_PLANT = "UNMAPPED_PLANT"

# Dropped copies of one item key are generated in chunks of this many rows,
# each chunk in its own task, so a key repeated a billion times never
# builds one huge array or lands in one task.
DUPLICATE_CHUNK_ROWS = 100_000


def duplicate_key_counts(lips: DataFrame) -> DataFrame:
    """Item keys present in more than one lips row, with row and version counts.

    The items are dealt by delivery number once for counting rows and versions.  If one
    delivery holds a large share of them, they are counted in each task before
    anything is shuffled.
    """
    row = F.struct(*silver.LIPS_COLUMNS)
    return (
        silver.dealt(lips, "VBELN").groupBy("VBELN", "POSNR")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(row).alias("distinct_versions"),
            F.max("LFIMG").alias("kept_quantity"),
        )
        .where(F.col("row_count") > 1)
    )


def duplicate_delivery_items(lips: DataFrame) -> DataFrame:
    """Item keys that appear more than once, with rows, distinct versions,
    rows dropped by deduplication and the surviving delivered quantity
    (the highest, which is what the survivor rule keeps)."""
    d = duplicate_key_counts(lips)
    return d.select(
        F.col("VBELN").alias("delivery_id"),
        F.col("POSNR").alias("delivery_item_id"),
        "row_count",
        "distinct_versions",
        (F.col("row_count") - 1).alias("dropped_rows"),
        F.col("kept_quantity").cast("int"),
    )


def dropped_duplicate_rows(lips: DataFrame) -> DataFrame:
    """One ``(delivery_id, delivery_item_id)`` row per lips row that
    deduplication drops.

    The rows of one key are identical in this output, so they are generated
    from the per-key count instead of ranking the raw rows: first one row
    per chunk, spread over tasks by a shuffle, then the rows of each chunk.
    """
    d = duplicate_key_counts(lips).select("VBELN", "POSNR", (F.col("row_count") - 1).alias("_dropped"))
    chunk = F.lit(DUPLICATE_CHUNK_ROWS)
    chunks = (
        d.select(
            "VBELN", "POSNR", "_dropped",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_dropped") - 1) / chunk))).alias("_chunk"),
        )
        .repartition("VBELN", "POSNR", "_chunk")
    )
    size = F.least(chunk, F.col("_dropped") - F.col("_chunk") * chunk)
    return chunks.select(
        F.col("VBELN").alias("delivery_id"),
        F.col("POSNR").alias("delivery_item_id"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_n"),
    ).select("delivery_id", "delivery_item_id", F.lit(DUPLICATE_ITEM).alias("reason"))


def _reason_candidates() -> list[Column]:
    """One reason-or-NULL per rule, over the columns of the checked fact."""
    has_header = F.col("_has_header")
    matched = F.col("sales_order_id").isNotNull()
    return [
        F.when(~has_header, F.lit(MISSING_DELIVERY_HEADER)),
        F.when(has_header & F.col("planned_delivery_date").isNull(), F.lit(MISSING_PLANNED_DATE)),
        F.when(has_header & ~F.col("_type_known"), F.lit(UNKNOWN_DELIVERY_TYPE)),
        F.when(~matched, F.lit(ORPHAN_ORDER_LINE)),
        F.when(matched & ~F.col("_has_order_header"), F.lit(MISSING_ORDER_HEADER)),
        F.when(~F.col("_material_known"), F.lit(UNKNOWN_MATERIAL)),
        F.when(~F.col("_unit_known"), F.lit(UNMAPPED_PLANT)),
    ]


def item_reasons(checked_fact: DataFrame) -> DataFrame:
    """Reasons found on the surviving item of each key, one row each.

    ``checked_fact`` is :func:`fulfilment.plans.gold.fact_with_checks`.
    Only root causes are reported: a missing header suppresses the date and
    type reasons, and an orphan line suppresses the order header reason.
    """
    return checked_fact.select(
        "delivery_id", "delivery_item_id", F.explode(F.array_compact(F.array(*_reason_candidates()))).alias("reason")
    )


def dq_exceptions(lips: DataFrame, checked_fact: DataFrame) -> DataFrame:
    """The exception table: ``(delivery_id, delivery_item_id, reason)``.

    ``DUPLICATE_ITEM`` appears once per dropped lips row; every other reason
    at most once per item.  Being in transit is not an exception.
    """
    return item_reasons(checked_fact).unionByName(dropped_duplicate_rows(lips))


def exceptions_summary(lips: DataFrame, checked_fact: DataFrame, plants: DataFrame) -> DataFrame:
    """Exception rows and distinct items per reason and business unit.

    Counts are taken without materialising the exception table: item
    reasons carry their item's unit from the same fact row, and dropped
    duplicates are counted per key from the lips aggregate, with the unit of
    the key's surviving row (its plant, chosen by ``min_by`` over the
    survivor order).  A key repeated millions of times is thus one row
    before anything is joined or shuffled again.
    """
    per_item = checked_fact.select(
        "business_unit",
        F.explode(F.array_compact(F.array(*_reason_candidates()))).alias("reason"),
    ).select("reason", "business_unit", F.lit(1).cast("bigint").alias("_rows"))
    dup_keys = (
        lips.groupBy("VBELN", "POSNR")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by("WERKS", silver.survivor_rank_key()).alias("_plant"),
        )
        .where(F.col("_n") > 1)
    )
    dups = silver.with_business_unit(dup_keys, plants, "_plant").select(
        F.lit(DUPLICATE_ITEM).alias("reason"), "business_unit", (F.col("_n") - 1).alias("_rows")
    )
    return per_item.unionByName(dups).groupBy("reason", "business_unit").agg(
        F.sum("_rows").cast("bigint").alias("exception_rows"),
        F.count(F.lit(1)).alias("distinct_items"),
    )


def orphan_delivery_items(lips: DataFrame, vbap: DataFrame) -> DataFrame:
    """Deduplicated items whose referenced order line does not exist, and
    whether at least the order number exists."""
    items = silver.dedup_delivery_items(lips)
    lines = vbap.select(F.col("VBELN").alias("_o"), F.col("POSNR").alias("_p"))
    orphans = items.join(lines, (items["VGBEL"] == lines["_o"]) & (items["VGPOS"] == lines["_p"]), "left_anti")
    orders = vbap.select(F.col("VBELN").alias("_o")).distinct().withColumn("_known", F.lit(True))
    return orphans.join(orders, orphans["VGBEL"] == orders["_o"], "left").select(
        F.col("VBELN").alias("delivery_id"),
        F.col("POSNR").alias("delivery_item_id"),
        F.col("VGBEL").alias("referenced_order_id"),
        F.col("VGPOS").alias("referenced_order_item_id"),
        F.coalesce("_known", F.lit(False)).alias("order_exists"),
    )


class Reference(NamedTuple):
    """A check that ``columns`` of a table have an exact match in ``target``."""

    table: str
    check: str
    columns: tuple[str, ...]
    target: str
    target_columns: tuple[str, ...]


def _with_match(df: DataFrame, ref: Reference, target: DataFrame, found: str) -> DataFrame:
    """``df`` with the column ``found``, which is NULL where ``ref`` has no match.

    The target keys are made distinct, so a repeated key never multiplies rows.
    """
    names = [f"{found}_{c}" for c in ref.target_columns]
    keys = target.select(*[F.col(c).alias(n) for c, n in zip(ref.target_columns, names, strict=True)]).distinct()
    same = reduce(Column.__and__, [df[c] == keys[n] for c, n in zip(ref.columns, names, strict=True)])
    return df.join(keys.withColumn(found, F.lit(True)), same, "left").drop(*names)


def _table_checks(
    df: DataFrame, table: str, keys: tuple[str, ...], not_null: tuple[str, ...], references: Mapping[Reference, DataFrame]
) -> DataFrame:
    """One row per check of a table, all from a single pass over it.

    Key uniqueness counts rows minus distinct keys, a NULL key part counting as a
    value; without ``keys`` it isn't checked.  The targets of ``references`` must
    be small: they are broadcast, so the checked rows never cross the network.
    """
    failed = {}
    if keys:
        failed["key_unique"] = [F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))]
    failed["not_null"] = [F.count_if(F.col(c).isNull()) for c in not_null]
    for i, (ref, target) in enumerate(references.items()):
        df = _with_match(df, ref, F.broadcast(target), f"_found_{i}")
        failed[ref.check] = [F.count_if(F.col(f"_found_{i}").isNull())]
    counts = [F.struct(F.lit(check).alias("check_name"), n.alias("rows_failed")) for check, found in failed.items() for n in found]
    return df.agg(F.count(F.lit(1)).alias("rows_checked"), F.array(*counts).alias("_checks")).select(
        F.lit(table).alias("table_name"), "rows_checked", F.inline("_checks")
    ).select("table_name", "check_name", "rows_checked", "rows_failed")


def _large_reference(df: DataFrame, ref: Reference, target: DataFrame) -> DataFrame:
    """The row of one check whose target is too large to broadcast.

    The checked rows are first counted per reference value, which combines
    map-side, so a value on a huge share of the rows is shuffled once per task
    rather than landing whole in one join task.
    """
    values = df.groupBy(*ref.columns).agg(F.count(F.lit(1)).alias("_n"))
    total = lambda n: F.coalesce(F.sum(n), F.lit(0).cast("bigint"))
    return _with_match(values, ref, target, "_found").agg(
        F.lit(ref.table).alias("table_name"),
        F.lit(ref.check).alias("check_name"),
        total(F.col("_n")).alias("rows_checked"),
        total(F.when(F.col("_found").isNull(), F.col("_n"))).alias("rows_failed"),
    )


# Reference targets with at most this many rows are shipped to every
# executor as distinct keys; larger ones are joined by a shuffle.
REFERENCE_BROADCAST_MAX_ROWS = 500_000


REFERENCE_CHECKS = (
    Reference("vbap", "fk_order", ("VBELN",), "vbak", ("VBELN",)),
    Reference("vbap", "fk_material", ("MATNR",), "mara", ("MATNR",)),
    Reference("lips", "fk_material", ("MATNR",), "mara", ("MATNR",)),
    Reference("mard", "fk_material", ("MATNR",), "mara", ("MATNR",)),
    Reference("lips", "fk_delivery", ("VBELN",), "likp", ("VBELN",)),
    Reference("lips", "fk_order_line", ("VGBEL", "VGPOS"), "vbap", ("VBELN", "POSNR")),
    Reference("lips", "fk_plant", ("WERKS",), "plant_business_unit", ("WERKS",)),
    Reference("mard", "fk_plant", ("WERKS",), "plant_business_unit", ("WERKS",)),
    Reference("likp", "fk_delivery_type", ("LFART",), "delivery_type_decode", ("LFART",)),
)

#: Key and columns that may not be NULL, by source table.
COLUMN_CHECKS = {
    "vbak": (("VBELN",), ("ERDAT", "KUNNR")),
    "vbap": (("VBELN", "POSNR"), ("KWMENG",)),
    "likp": (("VBELN",), ("LFDAT",)),
    "lips": (("VBELN", "POSNR"), ("LFIMG",)),
    "mara": (("MATNR",), ("MAKTX",)),
    "mard": (("MATNR", "WERKS", "LGORT"), ()),
    "plant_business_unit": ((), ("BUSINESS_UNIT",)),
}


def source_quality_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per not-null, unique-key and reference check of the sources.

    The sizes of all reference targets are bounded in one small job.  Each table
    is then read once for all of its checks with small targets, and once more for
    each check with a large one.
    """
    small = session.within_rows(
        {r.target: (sources[r.target].select(*r.target_columns), REFERENCE_BROADCAST_MAX_ROWS) for r in REFERENCE_CHECKS}
    )
    checks = [
        _table_checks(
            sources[table], table, keys, not_null,
            {r: sources[r.target] for r in REFERENCE_CHECKS if r.table == table and small[r.target]},
        )
        for table, (keys, not_null) in COLUMN_CHECKS.items()
    ]
    checks += [_large_reference(sources[r.table], r, sources[r.target]) for r in REFERENCE_CHECKS if not small[r.target]]
    return reduce(DataFrame.unionByName, checks)


def unit_of_measure_mismatch(lips: DataFrame, vbap: DataFrame) -> DataFrame:
    """Deduplicated items whose unit differs from their order line's unit
    (exact strings; a NULL on one side only is a difference).

    Large extracts are dealt by order line into parts that a task can sort in little
    memory, unless one order holds a large share of the items."""
    items = silver.dedup_delivery_items(lips)
    lines = silver.order_lines(vbap)
    count, even = silver.count_spread(lips, "VGBEL")
    if even and count > silver.GROUPED_PART_ROWS:
        items = silver.deal(items, count, "VGBEL", "VGPOS")
        lines = silver.deal(lines, count, "sales_order_id", "sales_order_item_id")
    j = items.join(
        lines, (items["VGBEL"] == lines["sales_order_id"]) & (items["VGPOS"] == lines["sales_order_item_id"]), "inner"
    )
    return j.where(~F.col("MEINS").eqNullSafe(F.col("order_unit"))).select(
        F.col("VBELN").alias("delivery_id"),
        F.col("POSNR").alias("delivery_item_id"),
        F.col("MEINS").alias("item_unit"),
        F.col("order_unit"),
    )


def stock_without_material(mard: DataFrame, mara: DataFrame) -> DataFrame:
    """Stock rows whose material is missing from the material master."""
    m = mara.select(F.col("MATNR").alias("_m"))
    return mard.join(m, mard["MATNR"] == m["_m"], "left_anti").select(
        F.col("MATNR").alias("material_id"),
        F.col("WERKS").alias("plant"),
        F.col("LGORT").alias("storage_location"),
        F.col("LABST").alias("stock_on_hand"),
    )


def material_description_issues(mara: DataFrame, max_chars: int = 200) -> DataFrame:
    """Material descriptions that are missing, padded with spaces, or longer
    than ``max_chars`` code points; one row per material and issue."""
    d = F.col("MAKTX")
    missing = d.isNull() | (F.trim(d) == "")
    issues = F.array(
        F.when(missing, F.lit("missing")),
        F.when(~missing & (F.trim(d) != d), F.lit("untrimmed")),
        F.when(F.char_length(d) > max_chars, F.lit("too_long")),
    )
    return mara.select(F.col("MATNR").alias("material_id"), F.explode(F.array_compact(issues)).alias("issue"))


def delivery_before_order(fact: DataFrame) -> DataFrame:
    """Items whose goods issue precedes their order date."""
    return fact.where(F.col("lead_time_days") < 0).select(
        "delivery_id", "delivery_item_id", "sales_order_id", "order_date", "actual_delivery_date", "lead_time_days"
    )


def empty_deliveries(likp: DataFrame, lips: DataFrame) -> DataFrame:
    """Delivery headers without any delivery item.

    The items are reduced to their distinct delivery numbers first: the
    aggregate combines map-side, so a delivery with a huge share of all
    items crosses the network once per task instead of landing whole in
    the one join task that holds its key.
    """
    items = lips.select(F.col("VBELN").alias("_v")).distinct()
    return likp.join(items, likp["VBELN"] == items["_v"], "left_anti").select(
        F.col("VBELN").alias("delivery_id"),
        F.col("LFART").alias("delivery_type_code"),
        F.col("LFDAT").alias("planned_delivery_date"),
        F.col("WADAT_IST").alias("actual_delivery_date"),
    )


def shipments_without_stock_record(lips: DataFrame, mard: DataFrame) -> DataFrame:
    """Deduplicated items shipped from a location with no stock record for
    their material.  A report only: such items stay in the fact."""
    items = silver.dedup_delivery_items(lips).where(
        F.col("MATNR").isNotNull() & F.col("WERKS").isNotNull() & F.col("LGORT").isNotNull()
    )
    s = mard.select(F.col("MATNR").alias("_m"), F.col("WERKS").alias("_w"), F.col("LGORT").alias("_l"))
    cond = (items["MATNR"] == s["_m"]) & (items["WERKS"] == s["_w"]) & (items["LGORT"] == s["_l"])
    return items.join(s, cond, "left_anti").select(
        F.col("VBELN").alias("delivery_id"),
        F.col("POSNR").alias("delivery_item_id"),
        F.col("MATNR").alias("material_id"),
        F.col("WERKS").alias("plant"),
        F.col("LGORT").alias("storage_location"),
    )


#: Documented codes of order types and material groups.
CODE_LISTS = {("vbak", "AUART"): ("TA", "RE"), ("mara", "MATKL"): ("RAW", "PACK", "FIN")}


def code_list_check(vbak: DataFrame, mara: DataFrame) -> DataFrame:
    """Values outside their code list, how often they occur and the code meant.

    A value means the code that it equals without outer spaces and in capitals.
    """
    tables = {"vbak": vbak, "mara": mara}
    found = []
    for (table, column), codes in CODE_LISTS.items():
        plain = F.translate(F.trim("value"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        found.append(
            tables[table]
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("value").isNull() | ~F.col("value").isin(*codes))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                "row_count",
                F.when(plain.isin(*codes), plain).alias("suggested_code"),
            )
        )
    return found[0].unionByName(found[1])
