"""Jobs over a folder of tables: each applies one operator to its whole table and reports per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import (byte_bpe, exact_dedup, fill_in_middle, line_alignment, mixing, page_text, quality_rules, recompression,
                          sharding, simhash, suffix_dedup)
from tripyard.sources.tables import read_table


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its statistics and whether the learned quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(docs, read_table(spark, tables_dir, "labels"))
    judged = quality_rules.judge(docs, rules)
    stats = judged["quality_stats"]
    return judged.select(
        "doc_id", *(stats[name].alias(name) for name in quality_rules.STATS[:5]),
        quality_rules.base_failed(stats).alias("base_failed"), F.col("quality_kept").alias("kept"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document which copy of its text stays and how many copies there are."""
    found = exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Per document the number and digest of its BPE tokens, and the digest of what they decode to.

    ``vocabulary_dir`` holds the rank file; it defaults to the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = byte_bpe.ship_vocabulary(spark, path)
    encoded = read_table(spark, tables_dir, "documents").select(
        "doc_id", byte_bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


#: The crawl is one domain, hand-picked sources the other.
CRAWLED_SOURCES = ("src0",)
MIXTURE = {"crawl": 1.0, "curated": 2.0, "crawl/en": 4.0, "crawl/de": 2.0, "crawl/fr": 2.0, "crawl/es": 2.0,
           "curated/en": 3.0}


def domain_of_source():
    return F.when(F.col("source").isin(*CRAWLED_SOURCES), "crawl").otherwise("curated")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for a training mixture, one row per document and epoch."""
    docs = read_table(spark, tables_dir, "documents")
    drawn = mixing.mix(docs, domain_of_source(), MIXTURE, target_share=0.8, max_epochs=4, seed=17)
    return drawn.select("doc_id", "domain", "lang", "source", "epoch")


def lines_without_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many lines earlier documents already hold, and the digest of the text that is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_alignment.without_aligned_lines(docs).select(
        "doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every fetched page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many bytes long repeated strings cover, and the digest of the rest."""
    found = suffix_dedup.without_repeated_strings(read_table(spark, tables_dir, "documents"))
    kept = F.octet_length("kept").cast("long")
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - kept).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def words_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many words lie in sequences that earlier documents have, and the digest of the rest."""
    found = recompression.without_repeated_words(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its place in one of eight shards of nearly equal bytes, copies of a text side by side."""
    placed = sharding.pack_shards(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def rearranged_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how it is rearranged for fill-in-the-middle training, and proof that its text comes back."""
    found = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("n_lines", "n")
