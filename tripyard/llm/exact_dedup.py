"""Exact deduplication as a stream with keyed state that never expires.

Documents arrive as a narrow log of digests.  A streaming aggregation keeps one
state entry per digest in RocksDB, on disk and in the checkpoint: the best row's
id, the file its content lies in, and how many rows had the digest.  Later runs
over the same checkpoint add arrivals to the same state.  Where a digest was hit
more than once, the full texts are compared, so a digest collision never merges
different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.texts import without_white_space
from tripyard.operators.lookups import broadcast_if_small
from tripyard.session import scratch_path

BROADCAST_DIGESTS = 200_000  # rows of under 200 bytes each
#: Keyed state in RocksDB.  Checkpoints hold what changed, and files take only the space they fill.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _best_and_size() -> tuple[Column, Column]:
    """The row that stays is the longest; among equals, ``~doc_id`` puts the smallest id first."""
    return (F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("id"), "content_file")).alias("best"),
            F.count("*").alias("group_size"))


def _kept(groups: DataFrame, *keys: str) -> DataFrame:
    return groups.select(*keys, F.bitwise_not("best.id").alias("keep_id"),
                         F.col("best.content_file").alias("content_file"), "group_size")


def log_arrivals(docs: DataFrame, path: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Append one narrow row per document to the arrival log."""
    (docs.select("doc_id", "text")
     .select("doc_id", digest(without_white_space(F.col("text"))).alias("digest"),
             F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
             F.input_file_name().alias("content_file"))
     .write.mode("append").parquet(path))


def update_index(spark: SparkSession, arrivals: str, checkpoint: str, index: str) -> None:
    """Run the stream over arrivals it has not seen and publish the whole keyed state to ``index``."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    for key, value in STATE_STORE.items():
        session.conf.set(key, value)
    stream = session.readStream.schema(session.read.parquet(arrivals).schema).parquet(arrivals)

    def publish(state: DataFrame, batch_id: int) -> None:
        _kept(state, "digest").write.mode("overwrite").parquet(index)

    (stream.groupBy("digest").agg(*_best_and_size()).writeStream.outputMode("complete").foreachBatch(publish)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``(doc_id, digest, keep_id, group_size)`` for every document.

    Texts are equal when they are identical without their white space; null
    counts as empty.  Of equal texts the longest original stays, then the one
    with the smallest ``doc_id``.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    arrivals, index = scratch_path(spark, "arrivals"), scratch_path(spark, "digest_index")
    log_arrivals(docs, arrivals, digest)
    rows = spark.read.parquet(arrivals)
    if rows.isEmpty():
        return rows.select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"))
    update_index(spark, arrivals, scratch_path(spark, "digest_checkpoint"), index)
    kept = spark.read.parquet(index)

    hits = broadcast_if_small(kept.where("group_size > 1").select("digest"), BROADCAST_DIGESTS)
    normal = without_white_space(F.col("text"))
    texts = (docs.select("doc_id", "text", normal.alias("normal")).withColumn("digest", digest(F.col("normal")))
             .join(hits, "digest").groupBy("digest", "normal").count())
    collided = texts.groupBy("digest").count().where("count > 1").select("digest")
    path = scratch_path(spark, "collided_digests")
    collided.write.parquet(path)
    collided = spark.read.parquet(path)
    decided = rows.join(kept, "digest").select("doc_id", "digest", "keep_id", "group_size")
    if collided.isEmpty():
        return decided
    apart = (docs.select("doc_id", "text", normal.alias("normal"), F.lit("").alias("content_file"),
                         F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"))
             .withColumn("digest", digest(F.col("normal"))).join(broadcast_if_small(collided, BROADCAST_DIGESTS), "digest"))
    by_text = _kept(apart.groupBy("digest", "normal").agg(*_best_and_size()), "digest", "normal")
    return decided.join(collided, "digest", "left_anti").select("doc_id", "digest", "keep_id", "group_size").unionByName(
        apart.select("doc_id", "digest", "normal").join(by_text, ["digest", "normal"])
        .select("doc_id", "digest", "keep_id", "group_size"))
