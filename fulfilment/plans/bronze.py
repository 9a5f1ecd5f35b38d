"""Bronze load: the eight CSV extracts into typed tables with audit columns,
plus row counts and source-to-bronze reconciliation.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment.schemas import SOURCE_FILES, SOURCE_SCHEMAS
from fulfilment.sources import files


def bronze_table_name(name: str) -> str:
    return f"bronze_{name.lower()}"


def bronze_ingest(
    spark: SparkSession,
    raw_path: str,
    namespace: str,
    warehouse: str,
    sources: Mapping[str, T.StructType] = SOURCE_SCHEMAS,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Load each extract ``<raw_path>/<FILE>.csv`` into ``namespace.bronze_<name>``.

    Each table is read against its fixed schema, gets ``_source_file`` and
    one ``_ingested_at`` for the whole load, and replaces the earlier table
    (rows and schema) with a new version under ``<warehouse>/bronze_<name>``.  Rows written are
    counted while writing (``DataFrame.observe``), so no extract is read
    twice.  Returns one row per table: ``(table_name, row_count)``.

    Every table is a full overwrite of a pure function of its extract, so
    rerunning after an interrupted load leaves all tables complete and equal
    to a clean run.
    """
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    files.create_namespace(spark, namespace, warehouse)
    counts: list[tuple[str, int]] = []
    for name, schema in sources.items():
        file_name = SOURCE_FILES.get(name, f"{name}.csv")
        df = files.audit_columns(files.csv_typed_scan(spark, os.path.join(raw_path, file_name), schema), file_name, at)
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        files.table_overwrite_sink(
            observed, namespace, bronze_table_name(name), os.path.join(warehouse, bronze_table_name(name))
        )
        counts.append((name, int(obs.get["rows"])))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``(table_name, row_count)``, repeated rows included.

    Each count is a separate aggregate over its own table; the one-row
    results are stacked with ``unionByName``.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_reconciliation(source_counts: DataFrame, bronze_counts: DataFrame) -> DataFrame:
    """Compare source and bronze row counts per table.

    A full outer join on the table name keeps tables missing on either side
    (their count is NULL); ``matches`` is true only when both counts exist
    and are equal.
    """
    s = source_counts.select(F.col("table_name").alias("_s"), F.col("row_count").alias("source_rows"))
    b = bronze_counts.select(F.col("table_name").alias("_b"), F.col("row_count").alias("bronze_rows"))
    j = s.join(b, s["_s"] == b["_b"], "full")
    return j.select(
        F.coalesce("_s", "_b").alias("table_name"),
        "source_rows",
        "bronze_rows",
        F.coalesce(F.col("source_rows") == F.col("bronze_rows"), F.lit(False)).alias("matches"),
    )
