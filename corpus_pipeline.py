"""A corpus pipeline: from raw documents to packed token ids.

Each stage is a function of the session, the documents kept so far and the folder
of input tables, and works on all of those documents.  ``run`` stores what a stage
returns and reads it again for the next, so a lost executor never sends the job
back further than one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import byte_bpe, exact_dedup, mixing, quality_rules, simhash
from tripyard.llm.queries import MIXTURE, domain_of_source
from tripyard.session import scratch_path
from tripyard.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    rules = quality_rules.learn_rules(docs, read_table(spark, tables_dir, "labels"))
    return quality_rules.judge(docs, rules).where("quality_kept").select(*docs.columns)


def _first_of_each_group(docs: DataFrame, groups_of: Callable[[DataFrame], DataFrame], *preferred: Column) -> DataFrame:
    """Of each group keep the row that comes first by ``preferred``, then by ``doc_id``, null ids last.

    ``groups_of`` gives ``(doc_id, group_id)`` for documents whose ids are the
    numbers of their rows.  The numbers are stored with the rows, so rows without
    an id stay in the corpus and rows that share one are told apart.
    """
    path = scratch_path(docs.sparkSession, "numbered_rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    groups = groups_of(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "group_id")
    order = F.struct(*preferred, F.col("doc_id").isNull(), "doc_id", "_row")
    first = (rows.select("_row", order.alias("_order")).join(groups, "_row")
             .groupBy("group_id").agg(F.min("_order").alias("_order")).select("_order._row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each text, the longest original; ``doc_id`` may be null or repeated."""
    return _first_of_each_group(
        docs, lambda rows: exact_dedup.exact_duplicates(rows).withColumnRenamed("keep_id", "group_id"),
        -F.coalesce(F.char_length("text"), F.lit(0)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies; ``doc_id`` may be null or repeated."""
    return _first_of_each_group(docs, lambda rows: simhash.near_duplicates(rows).withColumnRenamed("component_id", "group_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the training mixture, each document at most once."""
    return mixing.mix(docs, domain_of_source(), MIXTURE, target_share=0.95, seed=17).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids of each text, and whether they decode to it."""
    vocabulary = byte_bpe.ship_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = docs.withColumn("token_ids", byte_bpe.encode(F.col("text"), vocabulary))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), "token_ids",
                          (byte_bpe.decode(F.col("token_ids"), vocabulary) == text).alias("decodes_to_text"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
