"""Structured Streaming jobs over delivery items that arrive as files.

Delivery item extracts land in a folder, in any order and split over any
number of files.  Two jobs keep their results current as files arrive:

* :func:`run_item_dedup` keeps one surviving row per item key with the same
  survivor rule as the batch deduplication.  The survivor is a streaming
  ``min`` aggregate over a struct that sorts like the survivor order, so the
  state holds one row per key and Spark's state store keeps it fault
  tolerant.
* :func:`run_daily_otif` keeps daily OTIF counts per business unit.  The
  same state-store aggregate also counts the rows of each key.  A later,
  better copy of an item must replace the earlier survivor's contribution:
  each micro-batch looks up the earlier survivors of its repeated keys (the
  only keys that can have one) in the survivor changelog, turns old
  survivors into negative and new ones into positive fact rows by joining
  the static tables, aggregates them per (unit, day) and adds them to the
  previous counts.  The counts table is bounded by units x days, not by the
  data volume, so each batch writes it as a new version.

Both jobs keep their progress in a checkpoint folder on shared storage; a
restart resumes from the last committed batch.  Batch outputs are written
so that replaying a batch after a failure changes nothing: the dedup
changelog is reduced by key when read, and a counts version whose batch is
already committed is not written again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment import session
from fulfilment.functions import rules
from fulfilment.operators import silver
from fulfilment.plans import gold
from fulfilment.schemas import LIPS

# State of one row per item key outgrows executor memory on large streams,
# so the keyed state lives in RocksDB on local disk, with its changes
# checkpointed to shared storage.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HEAP_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def disk_state_store(spark: SparkSession) -> Iterator[None]:
    """Keep the state of queries started inside in RocksDB, unless another store
    than the in-memory default is configured.  The session's own setting comes
    back afterwards.  A query restarted from an existing checkpoint keeps the
    store recorded there."""
    before = spark.conf.get(PROVIDER_CONF, HEAP_PROVIDER)
    if before == HEAP_PROVIDER:
        spark.conf.set(PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER_CONF, before)


def lips_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery item files matching ``pattern`` in ``folder``, as a stream."""
    reader = spark.readStream.schema(LIPS).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


# ---- one survivor per item key ------------------------------------------------


def survivor_aggregate(items: DataFrame) -> DataFrame:
    """Per item key, the survivor so far as a struct column ``row``.

    ``min`` over (rank key, row) picks the row that comes first in the
    survivor order; rows with equal rank keys are identical, so the choice
    does not depend on arrival order.
    """
    best = F.min(F.struct(silver.survivor_rank_key().alias("k"), F.struct(*silver.LIPS_COLUMNS).alias("row")))
    return items.groupBy("VBELN", "POSNR").agg(best.alias("_best")).select("_best.row")


def run_item_dedup(
    spark: SparkSession,
    source: str,
    work_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream delivery item files from ``source`` until none are left and
    return the deduplicated items.

    ``work_dir`` (shared storage) holds the checkpoint and the changelog of
    survivors; running again with the same ``work_dir`` picks up only files
    that arrived since.  Each micro-batch appends the keys whose survivor
    changed.  The current table is the changelog reduced with the survivor
    rule, so a batch replayed after a failure cannot repeat a key.
    """
    changes = os.path.join(work_dir, "survivors")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("row.*").write.mode("append").parquet(changes)

    with disk_state_store(spark):
        query = (
            survivor_aggregate(lips_stream(spark, source, pattern, max_files_per_trigger))
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return current_items(spark, work_dir)


def current_items(spark: SparkSession, work_dir: str) -> DataFrame:
    """The deduplicated items as of the last batch of :func:`run_item_dedup`."""
    changes = os.path.join(work_dir, "survivors")
    if not _exists(spark, changes):
        return spark.createDataFrame([], LIPS)
    return silver.survivors(spark.read.schema(LIPS).parquet(changes))


# ---- daily OTIF counts per business unit ---------------------------------------


def survivor_with_count(items: DataFrame) -> DataFrame:
    """Per item key, the survivor so far and how many rows the key has had.

    Both are kept in Spark's state store (JVM side).  A key seen for the
    first time has ``_rows`` equal to its rows in this batch, so only keys
    with ``_rows > 1`` can have had an earlier survivor to retract.
    """
    best = F.min(F.struct(silver.survivor_rank_key().alias("k"), F.struct(*silver.LIPS_COLUMNS).alias("row")))
    agg = items.groupBy("VBELN", "POSNR").agg(best.alias("_best"), F.count(F.lit(1)).alias("_rows"))
    return agg.select(*[F.col(f"_best.row.{c}").alias(c) for c in silver.LIPS_COLUMNS], "_rows")


# Repeated keys of one batch are shipped to every executor for the lookup of
# their earlier survivors while there are at most this many.
REPEATED_KEYS_BROADCAST_MAX_ROWS = 1_000_000


def earlier_survivors(spark: SparkSession, survivors_dir: str, batch_id: int, keys: DataFrame) -> DataFrame:
    """The survivor of each of ``keys`` as of the end of the batches before
    ``batch_id``, or no row when the key had none.

    A survivor only ever improves, so the best row over all earlier
    changelog entries of a key is its latest survivor.
    """
    folders = [v for b, v in _committed_versions(spark, survivors_dir).items() if b < batch_id]
    if not folders or keys.isEmpty():
        return spark.createDataFrame([], LIPS)
    logged = spark.read.schema(LIPS).parquet(*folders)
    k = session.broadcast_if_small(keys, REPEATED_KEYS_BROADCAST_MAX_ROWS)
    hits = logged.join(k, ["VBELN", "POSNR"], "left_semi")
    return silver.survivors(hits)

DAILY_KEYS = ("business_unit", "actual_delivery_date")


def daily_otif_counts(fact: DataFrame) -> DataFrame:
    """Items, eligible items and OTIF items per unit and actual date."""
    e = F.col("is_on_time").isNotNull() & F.col("is_in_full").isNotNull()
    return (
        fact.where(F.col("actual_delivery_date").isNotNull())
        .groupBy(*DAILY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(e).alias("eligible_items"),
            F.count_if(e & F.col("is_otif")).alias("otif_items"),
        )
    )


def _signed_counts(items: DataFrame, static: Mapping[str, DataFrame], sign: int) -> DataFrame:
    columns = (*DAILY_KEYS, "is_on_time", "is_in_full", "is_otif")
    fact = gold.fact_delivery_item({**static, "lips": items}, columns=columns, deduplicated=True)
    counts = daily_otif_counts(fact)
    return counts.select(
        *DAILY_KEYS, *[(F.col(c) * F.lit(sign)).alias(c) for c in ("items", "eligible_items", "otif_items")]
    )


def add_counts(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Previous counts plus signed changes; groups left with no item vanish."""
    both = previous.unionByName(delta)
    summed = both.groupBy(*DAILY_KEYS).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("items", "eligible_items", "otif_items")]
    )
    return summed.where(F.col("items") > 0)


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("business_unit", T.StringType()),
        T.StructField("actual_delivery_date", T.DateType()),
        T.StructField("items", T.LongType()),
        T.StructField("eligible_items", T.LongType()),
        T.StructField("otif_items", T.LongType()),
    ]
)


def run_daily_otif(
    spark: SparkSession,
    source: str,
    static: Mapping[str, DataFrame],
    work_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream delivery item files from ``source`` until none are left and
    return the daily OTIF counts per business unit.

    ``static`` holds the other fact inputs (likp, vbap, vbak, mara,
    delivery_type_decode, plant_business_unit).  ``work_dir`` (shared
    storage) holds the checkpoint and one counts version per committed
    batch; running again with the same ``work_dir`` continues from there.
    """
    counts_dir = os.path.join(work_dir, "counts")
    survivors_dir = os.path.join(work_dir, "survivors")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if _committed_version(spark, counts_dir, batch_id) is not None:
            return
        batch = batch.persist()
        try:
            new = batch.select(*silver.LIPS_COLUMNS)
            repeated = batch.where(F.col("_rows") > 1).select("VBELN", "POSNR")
            old = earlier_survivors(spark, survivors_dir, batch_id, repeated)
            if _committed_version(spark, survivors_dir, batch_id) is None:
                target = os.path.join(survivors_dir, f"batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")
                new.write.mode("errorifexists").parquet(target)
            previous = latest_counts(spark, work_dir, before=batch_id)
            delta = _signed_counts(new, static, 1).unionByName(_signed_counts(old, static, -1))
            target = os.path.join(counts_dir, f"batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")
            add_counts(previous, delta).write.mode("errorifexists").parquet(target)
        finally:
            batch.unpersist()

    with disk_state_store(spark):
        query = (
            survivor_with_count(lips_stream(spark, source, pattern, max_files_per_trigger))
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return daily_otif(latest_counts(spark, work_dir))


def daily_otif(counts: DataFrame) -> DataFrame:
    """The reported columns: counts and OTIF percentage per unit and day."""
    return counts.select(
        *DAILY_KEYS,
        "eligible_items",
        "otif_items",
        rules.pct("otif_items", "eligible_items").alias("otif_pct"),
    )


def latest_counts(spark: SparkSession, work_dir: str, before: int | None = None) -> DataFrame:
    """The counts of the newest committed batch (older than ``before`` when
    given), or no rows before the first."""
    counts_dir = os.path.join(work_dir, "counts")
    versions = _committed_versions(spark, counts_dir)
    if before is not None:
        versions = {b: v for b, v in versions.items() if b < before}
    if not versions:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(versions[max(versions)])


# ---- folder listing through the Hadoop file system (works on any store) ---------


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def _committed_versions(spark: SparkSession, counts_dir: str) -> dict[int, str]:
    """Batch id -> folder of each counts version whose write completed."""
    fs, p = _fs_path(spark, counts_dir)
    if not fs.exists(p):
        return {}
    jvm = spark.sparkContext._jvm
    out: dict[int, str] = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith("batch="):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out[int(name[len("batch="):].split("-")[0])] = status.getPath().toString()
    return out


def _committed_version(spark: SparkSession, counts_dir: str, batch_id: int) -> str | None:
    return _committed_versions(spark, counts_dir).get(batch_id)
