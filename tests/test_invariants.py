"""Results that must not depend on how Spark runs them: the number of
shuffle partitions, how the input is split, and the session time zone."""

import os

import pytest

from fulfilment import jobs
from tests.helpers import _key

QUERIES = ("otif_by_business_unit", "kpi_scorecard", "kpi_fill_rate", "dq_exceptions", "rolling_28d_otif", "delayed_deliveries")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "odd")


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_for_any_partition_count_and_time_zone(spark, folder, name):
    job = getattr(jobs, name)
    base = rows(job(spark, folder))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert rows(job(spark, folder)) == base
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert rows(job(spark, folder)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.files.maxPartitionBytes", old_bytes)
        spark.conf.set("spark.sql.session.timeZone", old_tz)
