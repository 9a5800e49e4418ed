"""Key-based merge into a partitioned Parquet table.

Plain Parquet has neither UPDATE nor MERGE, so a merge rewrites only the
partitions it touches: those receiving an incoming row and those holding a
row whose key is being replaced.  The merged rows are written once and
replace exactly those partitions (dynamic partition overwrite).
A touched partition left with no rows is overwritten with an empty file.
One writer at a time; the rewrite is not atomic across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.lookups import BROADCAST_MAX_KEYS
from tripyard.session import scratch_path
from tripyard.sinks.tables import materialize


class MergeError(ValueError):
    """The incoming batch cannot be merged; nothing was written."""


def _existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def _stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    from pyspark.errors import AnalysisException
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER" in str(err):
            return None
        raise


def reject_repeated_keys(incoming: DataFrame, key: str) -> None:
    """Fail when any key occurs twice in the batch (a shuffle of the key column only)."""
    repeated = incoming.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").limit(1).collect()
    if repeated:
        raise MergeError(f"incoming batch repeats {key} {repeated[0][key]}")


def check_schema(spark: SparkSession, path: str, incoming: DataFrame, partition_col: str) -> None:
    """The stored table's columns and types must equal the batch's."""
    stored = _stored_schema(spark, path)
    if stored is None:
        return
    have = [(f.name, f.dataType.simpleString()) for f in stored.fields if f.name != partition_col]
    want = [(f.name, f.dataType.simpleString()) for f in incoming.schema.fields]
    if have != want:
        raise MergeError(f"stored schema {have} differs from incoming {want}")


def _rows_per_partition(rows: DataFrame, partition_col: str) -> dict[str, int]:
    counts = rows.groupBy(partition_col).agg(F.count(F.lit(1)).alias("n"))
    return {str(r[partition_col]): r["n"] for r in counts.collect()}  # one row per partition


def upsert_by_key(spark: SparkSession, incoming: DataFrame, table_path: str, key: str,
                  partition_col: str, partition_value: Column, removed: DataFrame | None = None) -> DataFrame:
    """Replace rows whose key is in ``incoming`` and insert the rest.

    ``partition_value`` computes each row's partition from its columns.
    ``removed``, when given, holds further keys whose stored rows go; without
    it none are deleted.  Both inputs may read the stored table itself.
    Returns the stored table after the merge (without the partition column).
    """
    check_schema(spark, table_path, incoming, partition_col)
    columns = incoming.columns
    schema = T.StructType(incoming.schema.fields + [T.StructField(partition_col, T.StringType())])
    batch = incoming.withColumn(partition_col, partition_value.cast("string"))
    target = _existing(spark, table_path, schema)
    if target is None:
        reject_repeated_keys(incoming, key)
        batch.write.mode("overwrite").partitionBy(partition_col).parquet(table_path)
        return spark.read.schema(schema).parquet(table_path).select(*columns)

    # Stored once: the steps below read the batch several times.
    batch = materialize(spark, batch, scratch_path(spark, "merge_batch"))
    reject_repeated_keys(batch, key)
    keys = batch.select(key)
    if removed is not None:
        keys = materialize(spark, keys.union(removed.select(key)), scratch_path(spark, "merge_keys"))
    # Partitions touched: those receiving rows and those holding replaced keys.
    # Only the key and partition columns of the stored table are scanned, and
    # only within the keys' range: ids are handed out in increasing
    # ranges per file, so Parquet row-group statistics skip most of the table.
    low, high, count = keys.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    # Sent to all tasks while they are few enough, so that the stored rows need no shuffle.
    keys = F.broadcast(keys) if count <= BROADCAST_MAX_KEYS else keys
    stored_keys = target.select(key, partition_col).filter(F.col(key).between(low, high))
    replaced = _rows_per_partition(stored_keys.join(keys, key, "left_semi"), partition_col)
    filled = _rows_per_partition(batch, partition_col)
    touched = sorted(replaced.keys() | filled.keys())
    if not touched:
        return target.select(*columns)
    stored = target.filter(F.col(partition_col).isin(*touched))  # reads only the touched partitions
    before = _rows_per_partition(stored, partition_col)
    # A dynamic overwrite puts the new files in place after all tasks are done, so it may read the same partitions.
    (stored.join(keys, key, "left_anti").unionByName(batch).select(*columns, partition_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(table_path))
    empty = spark.createDataFrame([], incoming.schema)
    for value in replaced.keys() - filled.keys():
        if replaced[value] == before.get(value):
            empty.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{partition_col}={value}")
    return spark.read.schema(schema).parquet(table_path).select(*columns)
