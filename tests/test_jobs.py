"""Jobs over folders of tables: resumed streams, lasting gold tables, size checks."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from fulfilment import jobs, session
from fulfilment.operators import quality
from fulfilment.plans import gold
from tests import frames


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark):
    """The hand-made tables, each a folder of part files as a cluster writes them."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, df in frames.sources(spark).items():
        df.repartition(2).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize("job", [jobs.stream_delivery_item_dedup, jobs.stream_otif_by_unit_day])
def test_streams_read_a_folder_of_part_files_and_resume(spark, folder, job):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(folder):
        shutil.copytree(os.path.join(folder, name), os.path.join(landing, name))
    parts = sorted(f for f in os.listdir(os.path.join(landing, "lips.parquet")) if f.startswith("part-"))
    late = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), parts[-1])
    shutil.move(os.path.join(landing, "lips.parquet", parts[-1]), late)
    job(spark, landing, work)
    shutil.copy(late, os.path.join(landing, "lips.parquet", parts[-1]))
    got = rows(job(spark, landing, work))
    assert got and got == rows(job(spark, folder))


def test_gold_tables_are_found_by_another_session(spark, folder):
    warehouse = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "gold")
    with pytest.raises(FileNotFoundError):
        gold.current_tables(spark.newSession(), warehouse)
    counts = {r.table_name: r.row_count for r in jobs.gold_refresh(spark, folder, warehouse).collect()}
    spark.range(1).write.parquet(os.path.join(warehouse, "fact_delivery_item", "v=99999999T000000-stopped"))
    other = spark.newSession()
    found = {r.table_name: r.row_count for r in gold.current_tables(other, warehouse).collect()}
    assert found == counts
    assert other.table("fact_delivery_item").columns == list(gold.FACT_COLUMNS)


def test_size_check_counts_rows_and_bytes(spark, monkeypatch):
    df = spark.range(1000, numPartitions=6).select("id", F.repeat(F.lit("x"), 100).alias("t"))
    assert session.within_rows({"a": (df, 1000), "b": (df, 999)}) == {"a": True, "b": False}
    monkeypatch.setattr(session, "BROADCAST_MAX_BYTES", 50_000)
    assert session.within_rows({"a": (df, 1000)}) == {"a": False}


def test_code_list_check_suggests_the_code_meant(spark):
    vbak = spark.createDataFrame([("TA",), ("ta",), ("KB",), (None,), ("ta",)], "AUART string")
    mara = spark.createDataFrame([("FIN",), ("fin ",)], "MATKL string")
    got = {(r.table_name, r.value): (r.row_count, r.suggested_code) for r in quality.code_list_check(vbak, mara).collect()}
    assert got == {("vbak", "ta"): (2, "TA"), ("vbak", "KB"): (1, None), ("vbak", None): (1, None), ("mara", "fin "): (1, "FIN")}


def test_secured_scorecard_holds_only_visible_items(spark, folder):
    whole = {r.grouping_level: r.eligible_items for r in jobs.kpi_scorecard(spark, folder).collect()}
    seen = jobs.secured_kpi_scorecard(spark, folder).collect()
    assert all(r.eligible_items <= whole[r.grouping_level] for r in seen if r.grouping_level == 3)
    assert not jobs.secured_kpi_scorecard(spark, folder, ["nobody"]).collect()
    daily = [r for r in jobs.kpi_scorecard_daily(spark, folder).collect() if r.grouping_level == 3]
    assert [r.eligible_items for r in daily] == [whole[3]]
