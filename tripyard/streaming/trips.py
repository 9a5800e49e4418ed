"""Streaming counterparts of staging and the daily summary.

Raw trips are read as a file stream; every row is cleaned exactly as the
batch path cleans it.  There is no watermark: a trip that arrives years
after its pickup date still counts toward that date, as the batch marts
count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import marts, metrics, staging
from tripyard.schemas import CLEAN_TRIPS, RAW_TRIPS
from tripyard.session import scratch_path
from tripyard.sinks.tables import read_or_empty

CLEAN_COLUMNS = [f.name for f in CLEAN_TRIPS.fields]


def _raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_TRIPS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def pickup_month_key(ts: str = "tpep_pickup_datetime"):
    """'yyyy-MM' of a wall-clock timestamp, the clean table's partition value."""
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def clean_trips_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Clean raw trips as they arrive into a table partitioned by pickup month.

    Spark's file sink commits each micro-batch in its own log, and readers of
    the table see only committed batches, so a replayed or restarted batch
    never makes a trip appear twice.
    """
    clean = staging.clean_trips(_raw_stream(spark, source, max_files_per_trigger))
    query = (clean.withColumn("pickup_month", pickup_month_key())
             .writeStream.format("parquet").partitionBy("pickup_month")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table_path))
    query.awaitTermination()


def read_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, CLEAN_TRIPS).select(*CLEAN_COLUMNS)


def daily_summary_stream(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, state_partitions: int = 16) -> None:
    """Keep the daily summary current as raw trips arrive.

    The aggregation state holds one entry per pickup date, spread over
    ``state_partitions`` state-store partitions (fixed in the checkpoint at
    the first start; streaming does not coalesce them adaptively).  The
    stream is built in a child session so the caller's shuffle width is
    left alone.  Each batch rewrites the result table whole from the
    complete output, so a replayed batch rewrites the same rows.
    """
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    m = metrics.trip_metrics(staging.clean_trips(_raw_stream(spark, source, max_files_per_trigger)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (marts.daily_summary(m).writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def trip_source(tables_dir: str) -> str:
    """The raw trip table of a folder, as a file-stream path.

    A stream takes a single file only through a pattern; this one matches
    the table's own name and no other.
    """
    return f"{tables_dir.rstrip('/')}/trip_records.parque[t]"


def streaming_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = scratch_path(spark, "stream_clean_trips")
    clean_trips_stream(spark, trip_source(tables_dir), table, scratch_path(spark, "stream_clean_checkpoint"))
    return read_stream_table(spark, table)


def streaming_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = scratch_path(spark, "stream_daily_summary")
    daily_summary_stream(spark, trip_source(tables_dir), result, scratch_path(spark, "stream_daily_checkpoint"))
    return read_or_empty(spark, result, marts.daily_summary(
        metrics.trip_metrics(staging.clean_trips(spark.createDataFrame([], RAW_TRIPS)))).schema).orderBy("pickup_date")
