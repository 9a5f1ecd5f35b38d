"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order.  Each takes the session, the documents that
the stage before it kept and the folder of source tables.  All but the last return
documents with the columns they came with: those in no language go, then exact
copies, then all but one of each group of near duplicates, then passages that
repeat across what is left.  The last stage tokenises and packs.

Defined cases: NULL and blank texts go in the first stage, because they are in no
language.  Columns that no stage needs are handed on untouched.  An empty table
gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fulfilment.llm import exact_dedup, language_id, packing, repeated_passages, similar_sets
from fulfilment.llm.common import read_table, stored


#: Bytes of words that a packing worker remembers; its executor still holds what earlier stages left.
REMEMBERED = 48 << 20


def in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return language_id.keep_identified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return similar_sets.drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return repeated_passages.remove_repeats(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    return packing.pack_documents(docs, path, remembered=REMEMBERED)


STAGES = [
    ("language identification", in_a_language),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_duplicates),
    ("repeated-passage removal", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one keeps."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
