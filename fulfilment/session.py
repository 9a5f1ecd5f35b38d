"""Session helpers: the shared working folder and small-side broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints there, because
    executors may be lost at any time and a machine-local folder would not
    survive that.  When the setting is unset on a local session (tests,
    laptops), a private temporary folder is created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fulfilment-"))
        configured = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


#: Largest total size of the values of a frame that is sent to every executor.
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when its counted rows and bytes stay within bounds.

    Beyond them the frame is returned as is, so the planner falls back to a
    shuffle join (with adaptive skew handling) instead of shipping an
    unbounded table to every executor.
    """
    return broadcast_each_if_small({"_": (df, max_rows)})["_"]


def _size(df: DataFrame) -> DataFrame:
    """One row: the rows of ``df`` and the bytes of their values."""
    width = F.lit(0)
    for field in df.schema:
        text = field.dataType.typeName() in ("string", "binary")
        width = width + (F.coalesce(F.octet_length(field.name), F.lit(0)) + 4 if text else F.lit(8))
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).cast("long").alias("bytes"))


def within_rows(frames: Mapping[str, tuple[DataFrame, int]]) -> dict[str, bool]:
    """Whether each frame has at most its bound of rows, and of bytes.

    ``frames`` maps a name to ``(frame, max_rows)``.  The frames are counted
    where they are, in one Spark job; each task sends a single row.
    """
    names = list(frames)
    if not names:
        return {}
    parts = [_size(frames[k][0]).withColumn("_frame", F.lit(i)) for i, k in enumerate(names)]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    sizes = {r["_frame"]: r for r in stacked.collect()}
    return {
        name: sizes[i]["rows"] <= frames[name][1] and sizes[i]["bytes"] <= BROADCAST_MAX_BYTES
        for i, name in enumerate(names)
    }


def broadcast_each_if_small(frames: Mapping[str, tuple[DataFrame, int]]) -> dict[str, DataFrame]:
    """:func:`broadcast_if_small` for several frames with one Spark job."""
    small = within_rows(frames)
    return {name: F.broadcast(df) if small[name] else df for name, (df, _) in frames.items()}


def _file_system(spark: SparkSession, path: str) -> tuple:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return fs.exists(where) and fs.getFileStatus(where).isDirectory()


def move_aside(spark: SparkSession, path: str) -> str | None:
    """Rename whatever is at ``path`` to a new name beside it, if anything is."""
    fs, where = _file_system(spark, path)
    if not fs.exists(where):
        return None
    aside = f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex[:12]}"
    move(spark, path, aside)
    return aside


def move(spark: SparkSession, path: str, target: str) -> None:
    fs, where = _file_system(spark, path)
    if not fs.rename(where, _file_system(spark, target)[1]):
        raise OSError(f"{path} can't be renamed to {target}")


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders in ``path`` that a finished Spark job wrote."""
    if not is_folder(spark, path):
        return []
    fs, where = _file_system(spark, path)
    found = [status.getPath().toString() for status in fs.listStatus(where)]
    return [f for f in found if fs.exists(_file_system(spark, f"{f}/_SUCCESS")[1])]


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of everything in ``path``."""
    fs, where = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(where)]
