"""Build steps of the warehouse: staging, star schema, marts and snapshots.

Each step reads stored inputs, writes its tables under a warehouse folder
and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators import lookups, marts, metrics, quality as q, staging, star
from tripyard.plans import data_tests as dt
from tripyard.schemas import FACT_TRIPS
from tripyard.sinks.tables import materialize, publish, read_or_empty, write_table
from tripyard.sinks.upsert import MergeError, upsert_by_key
from tripyard.streaming.trips import pickup_month_key

log = logging.getLogger(__name__)


def fact_month_key(date_key: str = "pickup_date_key"):
    """yyyymm of a fact row's pickup, its partition value."""
    return (F.col(date_key) / 100).cast("int")


def build_clean_trips(spark: SparkSession, raw: DataFrame, clean_path: str,
                      files: list[str] | None = None) -> DataFrame:
    """Validate and type raw trips and merge them into the stored clean table by trip_id.

    With ``files``, only those raw files are staged: the raw table is
    partitioned by file name, so the scan reads just their partitions, and
    the merge rewrites just the pickup months they touch.
    """
    if files is not None:
        raw = raw.filter(F.col("filename").isin(*files))
    return upsert_by_key(spark, staging.clean_trips(raw), clean_path, "trip_id", "pickup_month",
                         pickup_month_key())


def build_zone_dimension(spark: SparkSession, seed: DataFrame, warehouse: str) -> DataFrame:
    """Write the zone seed, stage it unchanged, publish the location dimension.

    The staging tests (row count, unique positive ids, accepted boroughs and
    service zones, no nulls) run on the staged table; a failure raises and
    the dimension is not replaced.  A rerun rewrites the same rows.
    """
    stored_seed = materialize(spark, seed, f"{warehouse}/taxi_zone_lookup")
    staged = materialize(spark, stored_seed, f"{warehouse}/taxi_zone_stg")
    report = q.quality_report("taxi_zone_stg", staged, dt.zone_staging_rules())
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        raise MergeError(f"zone staging tests failed: {[(r['column_name'], r['check']) for r in failed]}")
    return materialize(spark, lookups.dim_locations(staged), f"{warehouse}/dim_locations")


def build_star_schema(spark: SparkSession, clean: DataFrame, zones: DataFrame, warehouse: str,
                      changed: DataFrame | None = None) -> DataFrame:
    """Rebuild the three dimensions, merge the fact and test its keys.

    ``clean`` is the whole clean table, from which the dimensions are
    rebuilt; ``changed``, when given, holds only the clean rows that changed
    in this run, and only their fact rows are merged.  Raises when a date or
    time key of the fact has no dimension row.  Trips also come from zones that
    the zone list lacks, so unknown location ids are only logged.
    """
    dates = materialize(spark, star.dim_date(clean), f"{warehouse}/dim_date")
    times = materialize(spark, star.dim_time(clean), f"{warehouse}/dim_time")
    locations = materialize(spark, lookups.dim_locations(zones), f"{warehouse}/dim_locations")
    fact_path = f"{warehouse}/fact_trips"
    no_fact_yet = read_or_empty(spark, fact_path, FACT_TRIPS).limit(1).count() == 0
    source = clean if changed is None or no_fact_yet else changed
    fact = upsert_by_key(spark, star.fact_trips(source), fact_path, "trip_id",
                         "pickup_month", fact_month_key())
    for column, parent, field in [("pickup_date_key", dates, "date_key"), ("dropoff_date_key", dates, "date_key"),
                                  ("pickup_time_key", times, "time_key"), ("dropoff_time_key", times, "time_key")]:
        if q.check_foreign_key(fact, column, parent, field).limit(1).count():
            raise MergeError(f"fact column {column} has keys missing from its dimension")
    location_keys = [(column, locations, "location_id") for column in ("pickup_location_id", "dropoff_location_id")]
    for r in q.check_foreign_keys(fact, location_keys).groupBy("column_name").agg(F.sum("rows").alias("rows")).collect():
        log.warning("%d fact rows have a %s that the location dimension lacks", r["rows"], r["column_name"])
    return fact


def build_marts(spark: SparkSession, clean: DataFrame, locations: DataFrame,
                kind: str = "view", warehouse: str | None = None) -> DataFrame:
    """Publish the eleven marts over trip metrics; one row per mart with its row count.

    Marts read the trip metrics (a view over the stored clean trips, or a
    stored table when ``kind='table'``), never the fact table.
    """
    m = publish(spark, metrics.trip_metrics(clean), "int_trip_metrics", kind,
                f"{warehouse}/int_trip_metrics" if warehouse else None)
    counts = []
    for name, build in marts.PUBLISHED_MARTS.items():
        path = f"{warehouse}/{name}" if warehouse else None
        df = publish(spark, build(m, locations), name, kind, path)
        counts.append(df.agg(F.lit(name).alias("mart_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


SNAPSHOT_SCOPES = {"full": 180, "raw": 730, "final": 90}
SCOPE_TABLES = {
    "full": ["raw_trips", "file_ledger", "zone_seed", "clean_trips", "dim_date", "dim_time", "dim_locations",
             "fact_trips"],
    "raw": ["raw_trips"],
    "final": ["dim_date", "dim_time", "dim_locations", "fact_trips"],
}

MANIFEST = T.StructType([
    T.StructField("scope", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("expires_on", T.DateType()),
    T.StructField("rows_copied", T.LongType()),
    T.StructField("expired", T.BooleanType()),
])


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], as_of: _dt.date, snapshot_root: str,
                    scopes: dict[str, int] | None = None,
                    scope_tables: dict[str, list[str]] | None = None) -> DataFrame:
    """Dated copies under retention scopes, and a manifest of them.

    A table named by several scopes is copied once per date and shared; the
    scopes differ only in how long the copy is kept.  Row counts are read
    from the written copies.
    """
    scopes = scopes or SNAPSHOT_SCOPES
    scope_tables = scope_tables or SCOPE_TABLES
    copied: dict[str, int] = {}
    for name in sorted({t for ts in scope_tables.values() for t in ts}):
        path = f"{snapshot_root}/{name}/snapshot_date={as_of.isoformat()}"
        write_table(tables[name], path)
        copied[name] = spark.read.parquet(path).count()
    rows = [(scope, name, as_of, as_of + _dt.timedelta(days=days), copied[name], as_of + _dt.timedelta(days=days) < as_of)
            for scope, days in scopes.items() for name in scope_tables[scope]]
    manifest = spark.createDataFrame(rows, MANIFEST)
    return materialize(spark, manifest, f"{snapshot_root}/_manifest/snapshot_date={as_of.isoformat()}")


def expired_snapshots(manifest: DataFrame, today: _dt.date) -> DataFrame:
    """Manifest rows whose copy no scope keeps any longer: scopes share it, so the latest expiry counts."""
    copy = Window.partitionBy("table_name", "snapshot_date")
    return manifest.withColumn("expired", F.max("expires_on").over(copy) < F.lit(today)).filter("expired")

