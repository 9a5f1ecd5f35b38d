"""Exact deduplication against a persistent index of text digests.

The index is a table of one row per known text, bucketed and sorted by the
text's SHA-256.  A batch is reduced to one row per digest, merged against the
index without moving the index, and only unseen digests are appended.  The next
batch then finds them there, so the corpus is never compared with itself again.

Defined cases: a NULL text counts as the empty text.  Rows without an id are
kept only when no row with an id has the same text.  Of repeated rows, one is
marked as kept.  An empty batch appends nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulfilment.llm.common import free_name, id_and_text, read_table, stored
from fulfilment.session import folder_names, is_folder, run_dir

SPACES = r"[\x20\x09-\x0D]+"
#: Digests in a bucket of a new index, about 50 MB.
PER_BUCKET = 1_000_000
LEAST_BUCKETS = 16
COLUMNS = "digest BINARY, keep_id BIGINT, batch STRING"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text after every run of white space became one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ").cast("binary"), 256))


@dataclass
class DigestIndex:
    """An index stored in ``path``, registered as ``table`` while it is in use.

    The name of its folder tells how many buckets it has.
    """

    spark: SparkSession
    table: str
    path: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, path: str, expected: int) -> DigestIndex:
        """The index in ``path``; a new one gets buckets for ``expected`` digests."""
        names = folder_names(spark, path) if is_folder(spark, path) else []
        sizes = [int(n.removeprefix("buckets-")) for n in names if n.startswith("buckets-")]
        buckets = sizes[0] if sizes else max(LEAST_BUCKETS, -(-expected // PER_BUCKET))
        table, where = f"digest_index_{uuid.uuid4().hex[:12]}", f"{path}/buckets-{buckets}"
        spark.sql(
            f"CREATE TABLE {table} ({COLUMNS}) USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{where}'"
        )
        return cls(spark, table, where, buckets)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, fresh: DataFrame) -> None:
        """Add digests by a sort-merge anti-join with those that are there."""
        unseen = fresh.select("digest", "keep_id", "batch").join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        (
            unseen.repartition(self.buckets, "digest")
            .write.mode("append")
            .format("parquet")
            .option("path", self.path)
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .saveAsTable(self.table)
        )

    def close(self) -> None:
        """Take the table out of the catalog; its files stay."""
        self.spark.sql(f"DROP TABLE {self.table}")


def deduplicate(docs: DataFrame, path: str, batch: str | None = None) -> DataFrame:
    """Decide for each row of ``docs`` whether its text is new; extend the index in ``path``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``: the document
    that stands for the text, the rows of this batch with that text, and whether
    this row is the one that stays.  A text that an earlier batch brought keeps
    the id it was indexed under, and no row of this batch is kept.

    ``batch`` names the rows.  When a job failed after it had extended the index, run
    it again with the same rows and name: texts that this batch brought itself are
    still new to it.
    """
    spark = docs.sparkSession
    batch = batch or uuid.uuid4().hex
    rows = stored(
        id_and_text(docs).select(
            "doc_id", text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row")
        ),
        "text-digests",
    )
    index = DigestIndex.open(spark, path, rows.count())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    known = index.rows().where(F.col("batch") != batch).select("digest", F.col("keep_id").alias("known_id"), F.lit(True).alias("known"))
    groups = stored(
        rows.groupBy("digest")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"), F.lit(batch).alias("batch"))
        .join(known.hint("merge"), "digest", "left"),
        "digest-groups",
    )
    index.append(groups.where("known IS NULL"))
    index.close()
    standing = groups.select(
        "digest",
        "group_size",
        F.when(F.col("known"), F.col("known_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(F.col("known").isNull(), F.col("keep_row")).alias("keep_row"),
    )
    return rows.join(standing, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_fresh(docs: DataFrame) -> DataFrame:
    """:func:`deduplicate` against a new index on shared storage."""
    return deduplicate(docs, run_dir(docs.sparkSession, "digest-index"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text an earlier document has.

    Texts are dealt once: rows that share id and text, of which one stays, are told
    apart where they meet the row that is kept.
    """
    digest, number, no_id, copy = (free_name(docs, n) for n in ("digest", "number", "no_id", "copy"))
    key = [digest, number, no_id]

    def keyed(rows: DataFrame, value: Column) -> DataFrame:
        own = F.col("doc_id").cast("long")
        return rows.withColumns({digest: value, number: F.coalesce(own, F.lit(0)), no_id: own.isNull()})

    kept = keyed(deduplicate_fresh(docs).where("kept"), F.unhex("text_sha256")).select(*key)
    copies = Window.partitionBy(*key).orderBy("doc_id")
    first = keyed(docs, text_digest(F.col("text"))).join(kept, key, "left_semi").withColumn(copy, F.row_number().over(copies))
    return first.where(F.col(copy) == 1).select(*docs.columns)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text of ``documents``."""
    return deduplicate_fresh(read_table(spark, folder, "documents"))
