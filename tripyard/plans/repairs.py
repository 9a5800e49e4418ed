"""Corrections to a stored warehouse that reach from the raw table to the fact.

All work on the tables of one warehouse folder: ``raw_trips`` (one partition
per landed file), ``clean_trips`` and ``fact_trips``.
"""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import ledger as led
from tripyard.operators import marts, staging, star
from tripyard.operators.lookups import BROADCAST_MAX_KEYS, broadcast_if_small
from tripyard.plans import builds, checks
from tripyard.plans.raw_load import archive_files, load_landed_files, raw_id_floor, read_widened, write_raw
from tripyard.schemas import CLEAN_TRIPS, RAW_TRIPS, STAGED, SUCCESS
from tripyard.session import scratch_path
from tripyard.sinks.tables import materialize, read_or_empty, replace_table, write_table
from tripyard.sinks.upsert import upsert_by_key
from tripyard.sources.landing import list_landed_files
from tripyard.streaming.trips import pickup_month_key

log = logging.getLogger(__name__)


def read_raw(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_or_empty(spark, f"{warehouse}/raw_trips", RAW_TRIPS)


def replace_trips(spark: SparkSession, warehouse: str, removed: DataFrame,
                  clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take trips out of the clean and fact tables by id and put ``clean`` rows in; returns both tables.

    The tables don't depend on each other, so both are merged at the same time.
    """
    with ThreadPoolExecutor(2) as pool:
        merges = [pool.submit(upsert_by_key, spark, rows, f"{warehouse}/{table}", "trip_id", "pickup_month", month,
                              removed)
                  for table, rows, month in [("clean_trips", clean, pickup_month_key()),
                                             ("fact_trips", star.fact_trips(clean), builds.fact_month_key())]]
    return merges[0].result(), merges[1].result()


def remove_double_loads(spark: SparkSession, warehouse: str, quarantine: str) -> DataFrame:
    """Take trips that were loaded twice out of the raw, clean and fact tables; returns the fact.

    Raw rows equal in everything but their id are one trip, and the smallest
    id stays.  The others are written to ``quarantine`` first.  The raw table
    changes last, so a run that stopped midway finds the same copies again.
    """
    raw = read_raw(spark, warehouse)
    candidates = materialize(spark, staging.duplicate_candidates(raw), scratch_path(spark, "duplicate_candidates"))
    suspects = materialize(spark, staging.suspected_copies(raw, candidates), scratch_path(spark, "suspected_copies"))
    removed = materialize(spark, staging.double_loaded_trips(suspects), quarantine)
    _, fact = replace_trips(spark, warehouse, removed, spark.createDataFrame([], CLEAN_TRIPS))
    files = [r["filename"] for r in removed.select("filename").distinct().collect()]
    if files:
        left = read_widened(spark, f"{warehouse}/raw_trips").filter(F.col("filename").isin(*files))
        ids = broadcast_if_small(removed.select("trip_id"), BROADCAST_MAX_KEYS)
        write_raw(left.join(ids, "trip_id", "left_anti"), f"{warehouse}/raw_trips")
    return fact


def reload_files(spark: SparkSession, warehouse: str, landing_dir: str, names: list[str], ledger: DataFrame,
                 ledger_out: str, archive_dir: str | None = None) -> DataFrame:
    """Take in files published again: their rows replace all that was loaded under their names.

    Trips that a new version no longer holds leave the clean and fact tables
    too; a file that cannot be read keeps its rows everywhere.  The ids being
    replaced are noted in the warehouse until the end, so a run that stopped
    midway can be repeated.  The ledger with the new row counts goes to
    ``ledger_out``.  Returns the clean table.
    """
    raw_path, noted = f"{warehouse}/raw_trips", f"{warehouse}/replaced_trips"
    ids = read_raw(spark, warehouse).filter(F.col("filename").isin(*names)).select("trip_id")
    unfinished = read_or_empty(spark, noted, ids.schema)
    replaced = replace_table(spark, ids.union(unfinished).distinct(), noted, scratch_path(spark, "replaced_trips"))
    outcomes = load_landed_files(spark, landing_dir, names, raw_path, f"{warehouse}/id_ranges",
                                 raw_id_floor(spark, raw_path))
    now = read_raw(spark, warehouse).filter(F.col("filename").isin(*names))
    clean, _ = replace_trips(spark, warehouse, replaced, staging.clean_trips(now))
    pending = ledger.withColumn("load_status", F.when(F.col("file_name").isin(*names), F.lit(STAGED))
                                .otherwise(F.col("load_status")))
    materialize(spark, led.record_load_outcomes(pending, outcomes), ledger_out)
    write_table(spark.createDataFrame([], ids.schema), noted)
    if archive_dir:
        loaded = outcomes.filter(F.col("load_status") == SUCCESS).select("file_name").collect()
        archive_files(spark, landing_dir, [r["file_name"] for r in loaded], archive_dir)
    return clean


def newest_usable_copy(spark: SparkSession, snapshots: str, table: str, as_of: _dt.date) -> DataFrame | None:
    """The latest dated copy that has not expired, can be read and holds as many rows as its manifest says."""
    manifest = spark.read.schema(builds.MANIFEST).parquet(f"{snapshots}/_manifest")
    copies = (manifest.filter((F.col("table_name") == table) & (F.col("expires_on") >= F.lit(as_of)))
              .select("snapshot_date", "rows_copied").distinct().orderBy(F.desc("snapshot_date")))
    for copy in copies.collect():
        try:
            rows = spark.read.parquet(f"{snapshots}/{table}/snapshot_date={copy['snapshot_date']}")
            # A plain count reads only the files' footers; the hash reads every column, so damaged data shows.
            if rows.agg(F.count("*"), F.bit_xor(F.xxhash64(*rows.columns))).first()[0] == copy["rows_copied"]:
                return rows
            log.warning("the copy of %s from %s does not match its manifest", table, copy["snapshot_date"])
        except Exception as err:
            log.warning("cannot read the copy of %s from %s: %s", table, copy["snapshot_date"], err)
    return None


def restore_warehouse(spark: SparkSession, warehouse: str, snapshots: str, landing_dir: str, zones: DataFrame,
                      as_of: _dt.date) -> DataFrame:
    """Rebuild a lost warehouse from its newest usable raw copy and the landed files that copy lacks.

    Restored trips keep their ids.  All later tables are rebuilt and the
    declared data tests are stored as ``test_results``.  Returns, per file, where its rows
    came from and how many raw and clean rows it has.
    """
    raw_path = f"{warehouse}/raw_trips"
    copy = newest_usable_copy(spark, snapshots, "raw_trips", as_of)
    if copy is not None:
        write_raw(copy, raw_path)
    restored = [r["filename"] for r in read_raw(spark, warehouse).select("filename").distinct().collect()]
    landed = [r["file_name"] for r in list_landed_files(spark, landing_dir).select("file_name").collect()]
    load_landed_files(spark, landing_dir, sorted(set(landed) - set(restored)), raw_path, f"{warehouse}/id_ranges",
                      raw_id_floor(spark, raw_path))
    raw = read_raw(spark, warehouse)
    clean = builds.build_clean_trips(spark, raw, f"{warehouse}/clean_trips")
    fact = builds.build_star_schema(spark, clean, zones, warehouse)
    dates, times, locations = (spark.read.parquet(f"{warehouse}/{d}") for d in ("dim_date", "dim_time", "dim_locations"))
    builds.build_marts(spark, clean, locations, kind="table", warehouse=f"{warehouse}/marts")
    report = checks.warehouse_report(raw, zones, clean, spark.table("int_trip_metrics"), dates, times, locations, fact,
                                     {name: spark.table(name) for name in marts.PUBLISHED_MARTS})
    materialize(spark, report, f"{warehouse}/test_results")
    # Staging only drops rows, so the ids left in the clean table tell each file's share.
    counts = (raw.select("filename", "trip_id").join(clean.select("trip_id", F.lit(1).alias("kept")), "trip_id", "left")
              .groupBy("filename").agg(F.count(F.lit(1)).alias("raw_rows"), F.count("kept").alias("clean_rows")))
    source = F.when(F.col("filename").isin(*restored), "copy").otherwise("landing")
    return counts.select("filename", source.alias("restored_from"), "raw_rows", "clean_rows")
