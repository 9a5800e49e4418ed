"""The monthly run end to end.

discover → land → load → clean → star schema → marts → tests → snapshots.
Steps share nothing in memory: each reads what the previous one stored.
The run returns one row per step with what it produced.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators import ledger as led
from tripyard.operators import links, marts, staging
from tripyard.plans import builds, loading
from tripyard.plans.checks import warehouse_report
from tripyard.plans.raw_load import RAW_COLUMNS
from tripyard.schemas import CLEAN_TRIPS, RAW_TRIPS
from tripyard.sinks.tables import materialize, read_or_empty

RUN_DATE = _dt.date(2026, 3, 1)
RUN_TIMESTAMP = _dt.datetime(2026, 3, 1, 10, 0, 0, tzinfo=_dt.timezone.utc)

STEPS = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("relation", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("detail", T.StringType()),
])


def monthly_refresh(spark: SparkSession, pages: DataFrame, ledger: DataFrame, landing_dir: str, raw: DataFrame,
                    zones: DataFrame, warehouse: str, as_of: _dt.date = RUN_DATE,
                    run_at: _dt.datetime = RUN_TIMESTAMP, start_year: int = 2023) -> DataFrame:
    """Run every step of the month.

    The warehouse keeps its own raw table, partitioned by file, and each run adds the files
    it loads.  ``raw`` fills that table when there is none yet and is not read later.
    """
    report: list[tuple] = []
    found = links.extract_links(pages, links.YELLOW_TITLE, links.wanted_years(start_year, as_of))
    discovered = materialize(spark, led.register_new_files(ledger, found, run_at), f"{warehouse}/ledger_discovered")
    backlog = led.ledger_backlog(discovered).first()["new_files"]
    report.append(("discover", "file_ledger", discovered.count(), f"{backlog} files waiting to be landed"))

    landed = loading.land_files(spark, discovered, landing_dir, f"{warehouse}/ledger_landed")
    staged = landed.filter(F.col("load_status") == "STAGED").count()
    report.append(("land", "file_ledger", landed.count(), f"{staged} files staged"))

    raw_path = f"{warehouse}/raw_trips"
    if read_or_empty(spark, raw_path, RAW_TRIPS).isEmpty():
        materialize(spark, raw.select(*RAW_COLUMNS), raw_path, ["filename"])
    floor = spark.read.schema(RAW_TRIPS).parquet(raw_path).agg(F.max("trip_id")).first()[0] or 0
    outcomes = loading.load_pending_files(spark, landed, landing_dir, raw_path, f"{warehouse}/id_ranges",
                                          f"{warehouse}/ledger_loaded", id_floor=floor,
                                          archive_dir=f"{warehouse}/loaded_files")
    ok = outcomes.filter(F.col("load_status") == "SUCCESS").count()
    report.append(("load", "raw_trips", outcomes.agg(F.sum("rows_loaded")).first()[0] or 0,
                   f"{ok} of {outcomes.count()} pending files loaded"))

    raw_now = spark.read.schema(RAW_TRIPS).parquet(raw_path)
    clean_path = f"{warehouse}/clean_trips"
    # Stage only the files loaded in this run once a clean table exists; the
    # first run stages all history.
    loaded = [r["file_name"] for r in outcomes.filter(F.col("load_status") == "SUCCESS").collect()]
    first_run = read_or_empty(spark, clean_path, CLEAN_TRIPS).limit(1).count() == 0
    clean = builds.build_clean_trips(spark, raw_now, clean_path, None if first_run else loaded)
    changed = None if first_run else staging.clean_trips(raw_now.filter(F.col("filename").isin(*loaded)))
    report.append(("clean", "clean_trips", clean.count(),
                   "all files staged" if first_run else f"{len(loaded)} loaded files staged"))

    builds.build_zone_dimension(spark, zones, f"{warehouse}/zone_build")
    fact = builds.build_star_schema(spark, clean, zones, warehouse, changed)
    locations = spark.read.parquet(f"{warehouse}/dim_locations")
    report.append(("star", "fact_trips", fact.count(), "dimensions rebuilt, fact merged"))

    mart_counts = builds.build_marts(spark, clean, locations, kind="table", warehouse=f"{warehouse}/marts")
    report.append(("marts", "marts", mart_counts.count(), "published as tables"))

    dates, times = (spark.read.parquet(f"{warehouse}/{name}") for name in ("dim_date", "dim_time"))
    suite = warehouse_report(raw_now, zones, clean, spark.table("int_trip_metrics"), dates, times, locations, fact,
                             {name: spark.table(name) for name in marts.PUBLISHED_MARTS})
    suite = materialize(spark, suite, f"{warehouse}/test_results")
    failing = suite.filter(~F.col("passed")).count()
    report.append(("test", "test_results", suite.count(), f"{failing} checks failing"))

    snapshot = builds.snapshot_tables(spark, {
        "raw_trips": raw_now, "file_ledger": spark.read.parquet(f"{warehouse}/ledger_loaded"), "zone_seed": zones,
        "clean_trips": clean, "dim_date": dates, "dim_time": times, "dim_locations": locations, "fact_trips": fact,
    }, as_of, f"{warehouse}/snapshots")
    report.append(("snapshot", "snapshots", snapshot.count(), "dated copies written"))
    return spark.createDataFrame(report, STEPS)

