"""Loading landed files as a file stream: each file once, restartable.

The stream is the arrival log of the landing folder: a binary-file source
that selects only each new file's path, so the stream itself never reads
file contents.  Each micro-batch hands its file names to the batch loader,
which reads them under the raw schema (files grouped by physical schema, so
drifting types and spellings load), reserves id ranges before writing and
replaces raw partitions per file, which makes a replayed batch harmless.  A
file that cannot be read is recorded as failed and the stream goes on.  The
file source's checkpoint is the only state; the stream runs with an
available-now trigger and stops when caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.plans.raw_load import archive_files, load_landed_files
from tripyard.schemas import RAW_TRIPS, SUCCESS
from tripyard.session import scratch_path
from tripyard.sinks.tables import read_or_empty, replace_table

# The binary-file source's fixed columns; only ``path`` is selected.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

STREAM_LEDGER = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("load_status", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def _load_batch(spark: SparkSession, landing_dir: str, raw_path: str, ranges_path: str, ledger_path: str,
                id_floor: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        names = [r["file_name"] for r in batch.select(F.substring_index("path", "/", -1).alias("file_name"))
                 .distinct().collect()]  # one row per new file
        if not names:
            return
        outcomes = load_landed_files(spark, landing_dir, names, raw_path, ranges_path, id_floor)
        done = outcomes.select("file_name", "rows_loaded", "load_status",
                               F.lit(batch_id).cast("long").alias("batch_id"))
        seen = read_or_empty(spark, ledger_path, STREAM_LEDGER)
        merged = seen.join(done.select("file_name"), "file_name", "left_anti").unionByName(done)
        replace_table(spark, merged, ledger_path, scratch_path(spark, "stream_ledger"))
    return run


def ingest_new_files(spark: SparkSession, landing_dir: str, raw_path: str, ranges_path: str,
                     ledger_path: str, checkpoint: str, id_floor: int = 0,
                     archive_dir: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Run the ingest stream until every landed file is loaded, then stop.

    With ``archive_dir`` every file the stream's ledger lists as loaded is moved
    there once the stream has caught up, files of an interrupted run included;
    otherwise landed files are left in place.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.load(landing_dir).select("path")
    query = (arrivals.writeStream
             .foreachBatch(_load_batch(spark, landing_dir, raw_path, ranges_path, ledger_path, id_floor))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if archive_dir:
        loaded = read_or_empty(spark, ledger_path, STREAM_LEDGER).filter(F.col("load_status") == SUCCESS)
        archive_files(spark, landing_dir, [r["file_name"] for r in loaded.select("file_name").collect()], archive_dir)


def loaded_rows_per_file(spark: SparkSession, raw_path: str) -> DataFrame:
    """filename and rows_loaded as the raw table holds them."""
    raw = read_or_empty(spark, raw_path, RAW_TRIPS)
    return raw.groupBy("filename").agg(F.count(F.lit(1)).alias("rows_loaded"))
