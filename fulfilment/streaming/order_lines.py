"""Alerts for order lines without goods issue, while lines and items stream in.

Order lines and delivery items arrive as files, in any order and at any time.  Both
streams are reduced to one state per order line: the line itself and the earliest goods
issue of an item that ships it.  The state never expires, because an item may arrive
long before or after its line.  Each micro-batch logs the lines whose state changed, and
the alerts are worked out from the newest state of each line.  A batch that is replayed
after a stop repeats log entries but no alert.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfilment import session
from fulfilment.schemas import LIPS, VBAP
from fulfilment.streaming.items import disk_state_store

LINE = "struct<material_id: string, plant: string, order_quantity: int>"
STATE = f"sales_order_id string, sales_order_item_id string, issued date, line {LINE}"


def lines_and_issues(lines: DataFrame, items: DataFrame, likp: DataFrame) -> DataFrame:
    """Per order line, what is known of it and its earliest goods issue."""
    issued = likp.where(F.col("WADAT_IST").isNotNull()).select(F.col("VBELN").alias("_delivery"), F.col("WADAT_IST").alias("issued"))
    shipped = items.join(issued, items["VBELN"] == F.col("_delivery")).select(
        F.col("VGBEL").alias("sales_order_id"), F.col("VGPOS").alias("sales_order_item_id"), "issued", F.lit(None).cast(LINE).alias("line")
    )
    ordered = lines.select(
        F.col("VBELN").alias("sales_order_id"), F.col("POSNR").alias("sales_order_item_id"), F.lit(None).cast("date").alias("issued"),
        F.struct(F.col("MATNR").alias("material_id"), F.col("WERKS").alias("plant"), F.col("KWMENG").alias("order_quantity")).alias("line"),
    )
    return _newest(shipped.unionByName(ordered))


def _newest(states: DataFrame) -> DataFrame:
    return states.groupBy("sales_order_id", "sales_order_item_id").agg(F.min("issued").alias("issued"), F.min("line").alias("line"))


def overdue(states: DataFrame, vbak: DataFrame, days: int, as_of: dt.date) -> DataFrame:
    """Lines that had no goods issue ``days`` after their order, seen on ``as_of``."""
    orders = vbak.where(F.col("ERDAT").isNotNull()).select(F.col("VBELN").alias("sales_order_id"), F.col("ERDAT").alias("order_date"))
    late = F.coalesce(F.col("issued") > F.col("due_date"), F.lit(True))
    return (
        states.where(F.col("line").isNotNull())
        .join(orders, "sales_order_id")
        .withColumn("due_date", F.date_add("order_date", days))
        .where((F.col("due_date") < F.lit(as_of)) & late)
        .select("sales_order_id", "sales_order_item_id", "order_date", "due_date", "line.*")
    )


def run_overdue_lines(
    spark: SparkSession,
    lines: tuple[str, str],
    items: tuple[str, str],
    vbak: DataFrame,
    likp: DataFrame,
    work_dir: str,
    days: int = 10,
    as_of: dt.date | None = None,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read all new files of both streams and return one alert per overdue line.

    ``lines`` and ``items`` are each a folder and a file pattern.  Running again with
    the same ``work_dir`` on shared storage reads only what arrived since.
    """
    log = os.path.join(work_dir, "states")
    source = lambda schema, where: spark.readStream.schema(schema).option("pathGlobFilter", where[1]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(where[0])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(log)

    with disk_state_store(spark):
        query = (
            lines_and_issues(source(VBAP, lines), source(LIPS, items), likp)
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    states = spark.read.schema(STATE).parquet(log) if session.is_folder(spark, log) else spark.createDataFrame([], STATE)
    return overdue(_newest(states), vbak, days, as_of or dt.date.today())
