"""Keeping the published marts right while monthly files arrive, are corrected or are withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import mart_sums
from tripyard.sinks.tables import write_table


def take_delivery(spark: SparkSession, warehouse: str, files: list[str], raw: DataFrame, locations: DataFrame) -> dict[str, DataFrame]:
    """Take in a delivery of monthly files and rewrite the eleven marts; returns them as stored.

    ``files`` names what the delivery adds, replaces or withdraws; ``raw`` holds the
    trips those files have now, none for a withdrawn one.  Only these trips are
    read: each file's sums lie in a partition of their own under ``mart_sums``, and
    the delivery replaces exactly its files' partitions.  Taking in a delivery
    again, also after a run that stopped midway, changes nothing.
    """
    path = f"{warehouse}/mart_sums"
    sums = mart_sums.sums_by_file(raw.filter(F.col("filename").isin(*files)))
    # One row per file without a grain, so a file without valid trips replaces its partition too.
    named = spark.createDataFrame([(name,) for name in files], "filename string")
    (sums.unionByName(named, allowMissingColumns=True).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("filename").parquet(path))
    stored = spark.read.schema(sums.schema).parquet(path)
    published = {}
    for name, mart in mart_sums.marts_from_sums(stored, locations).items():
        write_table(mart, f"{warehouse}/marts/{name}")
        published[name] = spark.read.schema(mart.schema).parquet(f"{warehouse}/marts/{name}")
    return published
