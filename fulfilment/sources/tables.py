"""Load the source extracts of one data folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fulfilment.schemas import ALL_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table ``<folder>/<name>.parquet``.

    Source tables are read with their fixed schema, so no file footer is
    opened while the plan is built and a file whose columns drift from the
    schema fails instead of silently changing types.  Other tables are read
    with the schema stored in their files.
    """
    path = os.path.join(folder, f"{name}.parquet")
    schema = ALL_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)
