"""The cleaned layer: deduplicated delivery items joined to their header,
order line and order header, plus the lookups shared with the gold layer.

Every join is a left join from the delivery items, so no item is ever
dropped for a failed match; a missing partner leaves NULL columns and is
reported by the quality checks instead.  ``VBELN`` means an order number in
vbak/vbap and a delivery number in likp/lips, so columns are renamed before
any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfilment.schemas import FIXED_LOOKUP_MAX_ROWS
from fulfilment.session import broadcast_each_if_small, broadcast_if_small

LIPS_COLUMNS = ("VBELN", "POSNR", "VGBEL", "VGPOS", "MATNR", "WERKS", "LGORT", "LFIMG", "MEINS")

# Largest material master that is still shipped to every executor; beyond it
# the material lookup is a shuffle join (AQE splits the hot material).
MATERIAL_BROADCAST_MAX_ROWS = 200_000

# Items are dealt by delivery number alone while none of so many parts has far
# more rows than the others.
COUNTED_PARTS = 4096
EVEN_PART_ROWS = 100_000
# About so many rows are grouped in one task, whatever the size of the files.
GROUPED_PART_ROWS = 500_000


def survivor_order() -> list[Column]:
    """Order in which duplicate delivery items compete; the first row wins.

    Highest delivered quantity first (NULL lowest), then the smallest
    reference, material, plant, location and unit, NULL after any value.
    Spark compares strings by their UTF-8 bytes, which is code point order.
    """
    return [F.col("LFIMG").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("VGBEL", "VGPOS", "MATNR", "WERKS", "LGORT", "MEINS")
    ]


def survivor_rank_key() -> Column:
    """The survivor order as one struct whose *minimum* is the survivor.

    Used where a ranking window is not available (streaming aggregation).
    Each field pair puts NULLs last: ``(is null, value)``.  The quantity is
    negated as a bigint so the highest comes first without overflow.
    """
    fields = [F.col("LFIMG").isNull(), -F.col("LFIMG").cast("bigint")]
    for c in ("VGBEL", "VGPOS", "MATNR", "WERKS", "LGORT", "MEINS"):
        fields += [F.col(c).isNull(), F.col(c)]
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])


def count_spread(rows: DataFrame, *keys: str) -> tuple[int, set[str]]:
    """The number of rows, and by which of ``keys`` they can be dealt into parts of similar size.

    Counts rows per part of each key's hash values in one pass, so each task sends a
    bounded number of counts.
    """
    parts = [F.struct(F.lit(k).alias("key"), F.pmod(F.xxhash64(k), F.lit(COUNTED_PARTS)).alias("part")) for k in keys]
    counts = rows.select(F.inline(F.array(*parts))).groupBy("key", "part").count()
    found = counts.groupBy("key").agg(F.max("count").alias("most"), F.sum("count").alias("all")).collect()
    even = {r["key"] for r in found if r["most"] <= EVEN_PART_ROWS + 2 * r["all"] // COUNTED_PARTS}
    return (found[0]["all"], even) if found else (0, set(keys))


def spread_evenly(rows: DataFrame, key: str) -> bool:
    """Whether rows dealt by ``key`` make parts of similar size."""
    return key in count_spread(rows, key)[1]


def deal(rows: DataFrame, count: int, *key: str) -> DataFrame:
    """Rows dealt by ``key`` for a table of ``count`` rows.

    Takes the session's number of parts, or more when those would get so many rows that
    a task needs a lot of memory to sort them.
    """
    parts = count // GROUPED_PART_ROWS + 1
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *key) if parts > usual else rows.repartition(*key)


def grouping_parts(rows: DataFrame, key: str) -> int | None:
    """In how many parts to deal rows by ``key`` before grouping by it and other columns.

    When hardly any rows share a group, combining them before they are dealt saves
    nothing and makes a task remember its whole part of a file.  None if many rows share
    one ``key``: combining shrinks those, and dealing would send them all to one task.
    """
    return rows.count() // GROUPED_PART_ROWS + 1 if spread_evenly(rows, key) else None


def dealt(rows: DataFrame, key: str) -> DataFrame:
    """Rows in the :func:`grouping_parts` of ``key``, or as they are."""
    parts = grouping_parts(rows, key)
    return rows.repartition(parts, key) if parts else rows


def survivors(items: DataFrame) -> DataFrame:
    """One row per delivery number and item number, chosen deterministically.

    A ``row_number() == 1`` filter over the item key.  Unless the items are already
    dealt by delivery number, Spark plans it as a partial ``WindowGroupLimit`` before
    the shuffle, so even a key repeated millions of times sends at most one row per
    map task across the network.
    """
    w = Window.partitionBy("VBELN", "POSNR").orderBy(*survivor_order())
    return (
        items.select(*LIPS_COLUMNS)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def dedup_delivery_items(lips: DataFrame) -> DataFrame:
    """The :func:`survivors` of a stored extract.

    The items are dealt by delivery number first, so no task sorts a whole part of a
    file, however many rows that holds, and a join on the delivery number needs no
    other shuffle.  An extract in which one delivery holds a large share is left as
    it is, because that delivery would land in one task.
    """
    count, even = count_spread(lips, "VBELN")
    return survivors(deal(lips, count, "VBELN") if even else lips)


def _headers(likp: DataFrame) -> DataFrame:
    return likp.select(
        F.col("VBELN").alias("_hdr_vbeln"),
        F.lit(True).alias("_has_header"),
        "LFART",
        "LFDAT",
        "WADAT_IST",
    )


def join_delivery_header(items: DataFrame, likp: DataFrame, with_flag: bool = False) -> DataFrame:
    """Attach LFART, LFDAT and WADAT_IST of the item's delivery header.

    likp's delivery number is unique, so items are never repeated.  With
    ``with_flag`` a boolean ``_has_header`` tells a missing header from a
    header whose columns are NULL.
    """
    h = _headers(likp)
    joined = items.join(h, items["VBELN"] == h["_hdr_vbeln"], "left").drop("_hdr_vbeln")
    if with_flag:
        return joined.withColumn("_has_header", F.coalesce(F.col("_has_header"), F.lit(False)))
    return joined.drop("_has_header")


def order_lines(vbap: DataFrame) -> DataFrame:
    """Order lines keyed by ``sales_order_id`` / ``sales_order_item_id``."""
    return vbap.select(
        F.col("VBELN").alias("sales_order_id"),
        F.col("POSNR").alias("sales_order_item_id"),
        F.col("KWMENG").alias("order_quantity"),
        F.col("MEINS").alias("order_unit"),
    )


def join_order_line(items: DataFrame, vbap: DataFrame) -> DataFrame:
    """Delivery item keys with the order line they ship, matched on both key
    parts exactly, and its ordered quantity; NULLs without a match."""
    lines = order_lines(vbap).drop("order_unit")
    joined = items.join(
        lines,
        (items["VGBEL"] == lines["sales_order_id"]) & (items["VGPOS"] == lines["sales_order_item_id"]),
        "left",
    )
    return joined.select(
        F.col("VBELN").alias("delivery_id"),
        F.col("POSNR").alias("delivery_item_id"),
        "sales_order_id",
        "sales_order_item_id",
        "order_quantity",
    )


def order_headers(vbak: DataFrame) -> DataFrame:
    return vbak.select(
        F.col("VBELN").alias("_ord_vbeln"),
        F.col("KUNNR").alias("customer_id"),
        F.col("ERDAT").alias("order_date"),
        F.col("AUART").alias("order_type"),
    )


def join_order_header(lines: DataFrame, vbak: DataFrame) -> DataFrame:
    """Attach customer and order date through the matched order number."""
    h = order_headers(vbak)
    return (
        lines.join(h, lines["sales_order_id"] == h["_ord_vbeln"], "left")
        .select("delivery_id", "delivery_item_id", "sales_order_id", "customer_id", "order_date")
    )


def material_descriptions(mara: DataFrame) -> DataFrame:
    """``(material_id, material_description)`` ready to be joined; broadcast
    only when a bounded row count proves the master is small."""
    return broadcast_if_small(_material_frame(mara), MATERIAL_BROADCAST_MAX_ROWS)


def _material_frame(mara: DataFrame) -> DataFrame:
    return mara.select(
        F.col("MATNR").alias("_mat_id"),
        F.col("MAKTX").alias("material_description"),
        F.col("MATKL").alias("material_group"),
    )


def lookup_material(items: DataFrame, mara: DataFrame) -> DataFrame:
    """Delivery item keys with their material and its description."""
    m = material_descriptions(mara)
    return items.join(m, items["MATNR"] == m["_mat_id"], "left").select(
        F.col("VBELN").alias("delivery_id"),
        F.col("POSNR").alias("delivery_item_id"),
        F.col("MATNR").alias("material_id"),
        "material_description",
    )


def delivery_type_labels(decode: DataFrame) -> DataFrame:
    return broadcast_if_small(_label_frame(decode), FIXED_LOOKUP_MAX_ROWS)


def _label_frame(decode: DataFrame) -> DataFrame:
    return decode.select(F.col("LFART").alias("_type_code"), F.col("DESCRIPTION").alias("_type_label"))


def decode_delivery_type(likp: DataFrame, decode: DataFrame) -> DataFrame:
    """Each delivery's type code with its label, or the code when no label exists."""
    labels = delivery_type_labels(decode)
    return likp.join(labels, likp["LFART"] == labels["_type_code"], "left").select(
        F.col("VBELN").alias("delivery_id"),
        F.col("LFART").alias("delivery_type_code"),
        F.coalesce("_type_label", "LFART").alias("delivery_type"),
    )


def plant_units(plants: DataFrame) -> DataFrame:
    """``(_unit_plant, business_unit)``, broadcast after a row count check.

    The fact and the warehouse dimension both take the business unit from
    here, so the two can never disagree.
    """
    return broadcast_if_small(_unit_frame(plants), FIXED_LOOKUP_MAX_ROWS)


def _unit_frame(plants: DataFrame) -> DataFrame:
    return plants.select(F.col("WERKS").alias("_unit_plant"), F.col("BUSINESS_UNIT").alias("business_unit"))


def fact_lookups(mara: DataFrame, decode: DataFrame, plants: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Material descriptions, delivery type labels and plant units for the
    fact, each broadcast when its bounded row count allows; the three
    counts run as one Spark job."""
    out = broadcast_each_if_small(
        {
            "materials": (_material_frame(mara), MATERIAL_BROADCAST_MAX_ROWS),
            "labels": (_label_frame(decode), FIXED_LOOKUP_MAX_ROWS),
            "units": (_unit_frame(plants), FIXED_LOOKUP_MAX_ROWS),
        }
    )
    return out["materials"], out["labels"], out["units"]


def with_business_unit(df: DataFrame, plants: DataFrame, plant_col: str = "plant") -> DataFrame:
    """Add ``business_unit`` for ``plant_col``; NULL when the plant is unlisted."""
    u = plant_units(plants)
    return df.join(u, df[plant_col] == u["_unit_plant"], "left").drop("_unit_plant")


def lookup_business_unit(items: DataFrame, plants: DataFrame) -> DataFrame:
    """Delivery item keys with their plant and the plant's business unit."""
    keyed = items.select(
        F.col("VBELN").alias("delivery_id"),
        F.col("POSNR").alias("delivery_item_id"),
        F.col("WERKS").alias("plant"),
    )
    return with_business_unit(keyed, plants)


def silver_with_header_flag(
    lips: DataFrame, likp: DataFrame, vbap: DataFrame, vbak: DataFrame, deduplicated: bool = False
) -> DataFrame:
    """The silver columns plus the order type, ``_has_header`` (likp has the
    delivery) and ``_has_order_header`` (the matched order line's order is
    in vbak).

    Items are dealt by delivery number once, for choosing survivors and for the
    header join, so they cross the network only once more, to their order lines.  If
    one delivery holds a large share of all items, they are dealt by both parts of
    their key first, which takes another shuffle but spreads them.

    Large extracts are joined to their orders by order number alone.  Order lines are
    dealt that way for their headers already, so they needn't be dealt again.  An extract
    in which one order holds a large share is joined by both parts of the line's key.

    With ``deduplicated`` the items are taken as already unique on their key
    (the streaming jobs pass survivors they have chosen themselves).
    """
    count, even = (0, set()) if deduplicated else count_spread(lips, "VBELN", "VGBEL")
    items = lips.select(*LIPS_COLUMNS)
    if not deduplicated:
        items = survivors(deal(items, count, "VBELN") if "VBELN" in even else items)
    h = _headers(likp)
    with_header = items.join(h, items["VBELN"] == h["_hdr_vbeln"], "left").drop("_hdr_vbeln")
    lines = order_lines(vbap).drop("order_unit")
    by_order = "VGBEL" in even and count > GROUPED_PART_ROWS
    if by_order:
        with_header, lines = deal(with_header, count, "VGBEL"), deal(lines, count, "sales_order_id")
    heads = order_headers(vbak)
    orders = lines.join(heads, lines["sales_order_id"] == heads["_ord_vbeln"], "left")
    line = orders["sales_order_item_id"]
    # Two bounds mean the same as ``==``, but don't make the line number a key that both sides are dealt by again.
    same_line = with_header["VGPOS"].between(line, line) if by_order else with_header["VGPOS"] == line
    full = with_header.join(orders, (with_header["VGBEL"] == orders["sales_order_id"]) & same_line, "left")
    return full.select(
        F.col("VBELN").alias("delivery_id"),
        F.col("POSNR").alias("delivery_item_id"),
        "sales_order_id",
        "sales_order_item_id",
        F.col("MATNR").alias("material_id"),
        F.col("WERKS").alias("plant"),
        F.col("LGORT").alias("storage_location"),
        F.col("LFIMG").alias("delivered_quantity"),
        F.col("LFART").alias("delivery_type_code"),
        F.col("LFDAT").alias("planned_delivery_date"),
        F.col("WADAT_IST").alias("actual_delivery_date"),
        "order_quantity",
        "customer_id",
        "order_date",
        "order_type",
        F.coalesce(F.col("_has_header"), F.lit(False)).alias("_has_header"),
        F.col("_ord_vbeln").isNotNull().alias("_has_order_header"),
    )


def silver_delivery_items(lips: DataFrame, likp: DataFrame, vbap: DataFrame, vbak: DataFrame) -> DataFrame:
    """Deduplicated delivery items with their header, order line and order header."""
    return silver_with_header_flag(lips, likp, vbap, vbak).select(*SILVER_COLUMNS)


SILVER_COLUMNS = (
    "delivery_id",
    "delivery_item_id",
    "sales_order_id",
    "sales_order_item_id",
    "material_id",
    "plant",
    "storage_location",
    "delivered_quantity",
    "delivery_type_code",
    "planned_delivery_date",
    "actual_delivery_date",
    "order_quantity",
    "customer_id",
    "order_date",
)
