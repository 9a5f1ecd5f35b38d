"""The gold star: the delivery-item fact and the material and warehouse
dimensions, built from the source tables with the shared KPI rules.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment import session
from fulfilment.functions import rules
from fulfilment.operators import silver
from fulfilment.schemas import LOOKUP_KEYS

QTY = "decimal(13,3)"

FACT_COLUMNS = (
    "delivery_id",
    "delivery_item_id",
    "sales_order_id",
    "sales_order_item_id",
    "customer_id",
    "material_id",
    "material_description",
    "plant",
    "storage_location",
    "delivery_type",
    "order_date",
    "planned_delivery_date",
    "actual_delivery_date",
    "order_quantity",
    "delivered_quantity",
    "lead_time_days",
    "is_on_time",
    "is_in_full",
    "is_otif",
    "business_unit",
    "delivery_status",
)


def fact_with_checks(
    sources: Mapping[str, DataFrame], tolerance_hours: int = 24, deduplicated: bool = False
) -> DataFrame:
    """The fact columns plus the join outcomes the exception rules need
    (``_has_header``, ``_has_order_header``, ``_type_known``,
    ``_material_known`` and ``_unit_known``) and two grouping attributes
    the joins already reach, ``order_type`` and ``material_group``; Spark
    drops whichever of them a query does not use.

    Building both from one frame means one pass over the joins when the
    fact and the exception table are refreshed together.

    ``sources`` maps table names (lips, likp, vbap, vbak, mara,
    delivery_type_decode, plant_business_unit) to DataFrames.  The three
    lookups are joined last; the two fixed ones are broadcast after a row
    count check, the material master only while it is provably small.
    With ``deduplicated`` the lips rows are taken as already unique on their
    key.
    """
    base = silver.silver_with_header_flag(
        sources["lips"], sources["likp"], sources["vbap"], sources["vbak"], deduplicated
    )
    mats, labels, units = silver.fact_lookups(
        sources["mara"], sources["delivery_type_decode"], sources["plant_business_unit"]
    )
    df = (
        base.join(mats, base["material_id"] == mats["_mat_id"], "left")
        .join(labels, base["delivery_type_code"] == labels["_type_code"], "left")
        .join(units, base["plant"] == units["_unit_plant"], "left")
    )
    order_qty = F.col("order_quantity").cast(QTY)
    delivered_qty = F.col("delivered_quantity").cast(QTY)
    on_time = rules.is_on_time("planned_delivery_date", "actual_delivery_date", tolerance_hours)
    in_full = rules.is_in_full(order_qty, delivered_qty)
    return df.select(
        "delivery_id",
        "delivery_item_id",
        "sales_order_id",
        "sales_order_item_id",
        "customer_id",
        "material_id",
        "material_description",
        "plant",
        "storage_location",
        F.coalesce("_type_label", "delivery_type_code").alias("delivery_type"),
        "order_date",
        "planned_delivery_date",
        "actual_delivery_date",
        order_qty.alias("order_quantity"),
        delivered_qty.alias("delivered_quantity"),
        rules.lead_time_days("order_date", "actual_delivery_date").alias("lead_time_days"),
        on_time.alias("is_on_time"),
        in_full.alias("is_in_full"),
        rules.is_otif(on_time, in_full).alias("is_otif"),
        "business_unit",
        rules.delivery_status("_has_header", "actual_delivery_date").alias("delivery_status"),
        "_has_header",
        "_has_order_header",
        F.col("_type_code").isNotNull().alias("_type_known"),
        F.col("_mat_id").isNotNull().alias("_material_known"),
        F.col("business_unit").isNotNull().alias("_unit_known"),
        "order_type",
        "material_group",
    )


#: Columns of the checked fact that come from a lookup and nothing else.
LOOKUP_COLUMNS = {
    "vbak": {"customer_id", "order_date", "lead_time_days", "order_type"},
    "mara": {"material_description", "material_group"},
    "delivery_type_decode": {"delivery_type"},
    "plant_business_unit": {"business_unit"},
}


def fact_delivery_item(
    sources: Mapping[str, DataFrame],
    tolerance_hours: int = 24,
    columns: Sequence[str] = FACT_COLUMNS,
    deduplicated: bool = False,
) -> DataFrame:
    """The gold fact: one row per distinct delivery item key.

    ``sources`` and ``deduplicated`` are as in :func:`fact_with_checks`.  Of ``columns`` only those are
    returned.  A lookup that none of them needs is replaced by no rows, and Spark
    then leaves its join out; keys are unique, so that changes no other column.
    """
    needed = {
        name: df if LOOKUP_COLUMNS.get(name, set(columns)) & set(columns) else df.where(F.lit(False))
        for name, df in sources.items()
    }
    return fact_with_checks(needed, tolerance_hours, deduplicated).select(*columns)


def dim_material(mara: DataFrame) -> DataFrame:
    """One row per material: id, description and group, copied unchanged."""
    return mara.select(
        F.col("MATNR").alias("material_id"),
        F.col("MAKTX").alias("material_description"),
        F.col("MATKL").alias("material_group"),
    )


def dim_warehouse(mard: DataFrame, plants: DataFrame) -> DataFrame:
    """Distinct plant and storage location pairs holding stock, with the unit.

    The distinct is a hash aggregate with a map-side combine, so the many
    stock rows per location collapse before the shuffle.
    """
    pairs = mard.select(F.col("WERKS").alias("plant"), F.col("LGORT").alias("storage_location")).distinct()
    return silver.with_business_unit(pairs, plants).select("plant", "storage_location", "business_unit")


class SourceKeyError(ValueError):
    """A lookup input of the fact has a repeated or NULL key."""


def source_key_violations(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per lookup input of the fact with its repeated and NULL keys.

    The fact's left joins would multiply item rows on a repeated key, so a
    refresh stops when any count here is not zero.
    """
    parts = []
    for table, keys in LOOKUP_KEYS.items():
        df = sources[table]
        any_null = None
        for k in keys:
            any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
        parts.append(
            df.agg(
                (F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).alias("repeated_keys"),
                F.count_if(any_null).alias("null_keys"),
            ).select(F.lit(table).alias("table_name"), "repeated_keys", "null_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_source_keys(sources: Mapping[str, DataFrame]) -> None:
    """Raise :class:`SourceKeyError` when a lookup input's key is repeated or NULL."""
    bad = source_key_violations(sources).where((F.col("repeated_keys") > 0) | (F.col("null_keys") > 0)).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}: {r.repeated_keys} repeated, {r.null_keys} NULL" for r in bad)
        raise SourceKeyError(f"source keys are not unique and non-NULL: {detail}")


def _write(df: DataFrame, location: str) -> int:
    """Write ``df`` as Parquet into the new folder ``location``; return the
    rows written, counted during the write (``DataFrame.observe``)."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(location)
    return int(obs.get["rows"])


#: Folder of a warehouse that lists each complete refresh and where its tables are.
COMPLETE = "_complete"
GOLD_TABLES = ("fact_delivery_item", "dim_material", "dim_warehouse", "dq_exceptions")


def gold_tables(sources: Mapping[str, DataFrame], checked: DataFrame) -> dict[str, DataFrame]:
    """The four gold tables; ``checked`` is the stored :func:`fact_with_checks`."""
    from fulfilment.operators import quality

    return {
        "fact_delivery_item": checked.select(*FACT_COLUMNS),
        "dim_material": dim_material(sources["mara"]),
        "dim_warehouse": dim_warehouse(sources["mard"], sources["plant_business_unit"]),
        "dq_exceptions": quality.dq_exceptions(sources["lips"], checked),
    }


def gold_refresh(spark: SparkSession, sources: Mapping[str, DataFrame], warehouse: str) -> DataFrame:
    """Rebuild the gold tables under ``warehouse`` and register them as views.

    Checks the lookup keys first and stops before writing anything if they
    are broken.  Each refresh writes a new version of every table into its
    own folder, ``<warehouse>/<table>/v=<refresh id>``; only when all four
    are complete are the views switched to the new versions.  Readers
    therefore never see a half-written table, and an interrupted refresh
    leaves the previous version in place, so a rerun gives the same tables
    as one clean run.  Nothing is deleted: old versions stay until a
    retention job removes them.

    The fact is joined and written once.  Its files also hold the join outcomes
    that the exception rules need, so the exceptions are read from them and a
    lost executor never repeats the joins; the view of the fact leaves those
    columns out.  Returns ``(table_name, row_count)`` per table.
    """
    check_source_keys(sources)
    version = f"v={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    locations = {name: os.path.join(warehouse, name, version) for name in GOLD_TABLES}
    fact = locations["fact_delivery_item"]
    counts = [("fact_delivery_item", _write(fact_with_checks(sources), fact))]
    for name, df in gold_tables(sources, spark.read.parquet(fact)).items():
        if name != "fact_delivery_item":
            counts.append((name, _write(df, locations[name])))
    listed = spark.createDataFrame([(n, locations[n]) for n in GOLD_TABLES], "table_name string, location string")
    listed.coalesce(1).write.mode("errorifexists").parquet(os.path.join(warehouse, COMPLETE, version))
    register_current(spark, warehouse)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


def register_current(spark: SparkSession, warehouse: str) -> None:
    """Register the tables of the newest complete refresh as views.

    Any session that reaches ``warehouse`` can do so.  The list of a refresh is
    written last, so one that stopped halfway is never found.
    """
    versions = session.complete_folders(spark, os.path.join(warehouse, COMPLETE))
    if not versions:
        raise FileNotFoundError(f"no complete gold refresh in {warehouse}")
    for row in spark.read.parquet(max(versions)).collect():
        table = spark.read.parquet(row["location"])
        if row["table_name"] == "fact_delivery_item":
            table = table.select(*FACT_COLUMNS)
        table.createOrReplaceTempView(row["table_name"])


def current_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """Register the current gold tables; return their rows and columns."""
    register_current(spark, warehouse)
    counts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count", F.lit(len(spark.table(n).columns)).alias("column_count")
        )
        for n in GOLD_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)
