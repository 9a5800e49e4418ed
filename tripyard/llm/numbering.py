"""Numbering the rows of a group in order, without one task ever holding a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.lookups import broadcast_if_small
from tripyard.session import scratch_path


def number_rows(rows: DataFrame, groups: list[str], order: list[str], number: str) -> DataFrame:
    """``rows`` with a gapless ``number`` from 0 within each group and ``group_rows``, the group's size.

    Rows are sorted into ranges and stored, so a group of any size spreads over many
    files.  A row's number is its place in its file plus the group's rows in
    earlier files; only those counts, one per file and group, are summed up.
    Nulls come first; rows equal in ``groups`` and ``order`` are numbered in any order.
    """
    spark = rows.sparkSession
    unsorted, placed = scratch_path(spark, "rows_to_number"), scratch_path(spark, "rows_in_order")
    # The salt parts rows that are equal in everything else.  It is stored, so sampling and sorting see the same one.
    rows.withColumn("_salt", F.monotonically_increasing_id()).write.parquet(unsorted)
    keys = [*groups, *order, "_salt"]
    (spark.read.parquet(unsorted).repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
     .sortWithinPartitions(*keys).drop("_salt").withColumn("_place", F.monotonically_increasing_id()).write.parquet(placed))
    held = spark.read.parquet(placed).withColumn("_file", F.shiftright("_place", 33))
    runs = held.groupBy("_file", *groups).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    so_far = Window.partitionBy(*groups).orderBy("_file")
    runs = runs.select(F.col("_file").alias("_run"), *(F.col(g).alias(f"_of_{g}") for g in groups),
                       (F.sum("_rows").over(so_far) - F.col("_rows") - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(Window.partitionBy(*groups)).alias("group_rows"))
    same_run = F.col("_file") == F.col("_run")
    for g in groups:
        same_run &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return (held.join(broadcast_if_small(runs), same_run)
            .select(*rows.columns, (F.col("_place") + F.col("_shift")).alias(number), "group_rows"))
