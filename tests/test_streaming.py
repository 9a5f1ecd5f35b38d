"""The streaming jobs against their batch twins: files arrive in several
micro-batches, in an order that puts worse copies of an item first, and the
job is stopped and restarted between arrivals."""

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest

from fulfilment.operators import kpis, silver
from fulfilment.plans import gold
from fulfilment.streaming import items as streams
from fulfilment.streaming import order_lines
from tests import frames


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def land(spark, df, folder, name):
    """Write ``df`` as one Parquet file ``<folder>/<name>.parquet``, the way
    an extract arrives in a landing folder."""
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.parquet(os.path.join(staging, "out"))
    (part,) = glob.glob(os.path.join(staging, "out", "part-*.parquet"))
    shutil.copy(part, os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def split_lips(spark, src):
    """The lips rows in three arrivals: the lowest copy of the repeated key
    first, then the rest of the regular rows, then the exact copy."""
    lips = src["lips"]
    low = lips.where("LFIMG = 99")
    rest = lips.where("LFIMG IS NULL OR LFIMG <> 99").dropDuplicates()
    copy = lips.where("VBELN = '8000000001' AND POSNR = '000001' AND LFIMG = 100").limit(1)
    return [low, rest, copy]


def test_stream_dedup_matches_batch_across_restarts(spark, landing):
    src = frames.sources(spark)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = split_lips(spark, src)
    land(spark, parts[0], landing, "part-0")
    streams.run_item_dedup(spark, landing, work, max_files_per_trigger=1)
    land(spark, parts[1], landing, "part-1")
    land(spark, parts[2], landing, "part-2")
    got = streams.run_item_dedup(spark, landing, work, max_files_per_trigger=1)
    assert rows(got) == rows(silver.dedup_delivery_items(src["lips"]))
    again = streams.run_item_dedup(spark, landing, work, max_files_per_trigger=1)
    assert rows(again) == rows(got)


def test_stream_daily_otif_matches_batch_across_restarts(spark, landing):
    src = frames.sources(spark)
    static = {k: v for k, v in src.items() if k not in ("lips", "mard", "access_grants")}
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = split_lips(spark, src)
    land(spark, parts[0], landing, "part-0")
    first = streams.run_daily_otif(spark, landing, static, work, max_files_per_trigger=1)
    assert first.count() == 1
    land(spark, parts[1], landing, "part-1")
    land(spark, parts[2], landing, "part-2")
    got = streams.run_daily_otif(spark, landing, static, work, max_files_per_trigger=1)
    fact = gold.fact_delivery_item(src)
    want = streams.daily_otif(streams.daily_otif_counts(fact))
    assert rows(got) == rows(want)
    again = streams.run_daily_otif(spark, landing, static, work, max_files_per_trigger=1)
    assert rows(again) == rows(got)
    total = kpis.kpi_otif(fact).first()
    assert sum(r.otif_items for r in got.collect()) == total.otif_items


def test_overdue_lines_once_whatever_arrives_first(spark, tmp_path):
    """Files come one by one, the job stops in between, and the last file comes twice."""
    found = frames.sources(spark)
    lines, items = found["vbap"].repartition(3), found["lips"].repartition(4)
    as_of = dt.date(2025, 2, 1)
    want = sorted(map(tuple, order_lines.overdue(order_lines.lines_and_issues(lines, items, found["likp"]), found["vbak"], 6, as_of).collect()), key=str)
    assert len(want) == 2

    def run():
        sources = ((str(tmp_path / name), "*.parquet") for name in ("lines", "items"))
        return order_lines.run_overdue_lines(spark, *sources, found["vbak"], found["likp"], str(tmp_path / "work"), 6, as_of, max_files_per_trigger=1)

    items.limit(0).write.parquet(str(tmp_path / "items"))
    lines.write.parquet(str(tmp_path / "lines"))
    assert len(run().collect()) == 5
    items.write.mode("append").parquet(str(tmp_path / "items"))
    assert sorted(map(tuple, run().collect()), key=str) == want
    items.write.mode("append").parquet(str(tmp_path / "items"))
    lines.write.mode("append").parquet(str(tmp_path / "lines"))
    assert sorted(map(tuple, run().collect()), key=str) == want
