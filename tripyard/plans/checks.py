"""Data-quality jobs: single checks and the full declared test suite."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import lookups, marts, metrics, quality as q, staging, star
from tripyard.plans import data_tests as dt
from tripyard.session import scratch_path
from tripyard.sinks.tables import materialize
from tripyard.sources.tables import read_raw_trips, read_zones

RAW_REQUIRED = ["trip_id", "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid",
                "dolocationid"]


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.clean_trips(read_raw_trips(spark, tables_dir))


def check_raw_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the six required raw columns, one row each, in one scan."""
    report = q.row_rule_report("trip_records", read_raw_trips(spark, tables_dir),
                               [q.not_null(c) for c in RAW_REQUIRED])
    return report.select("column_name", "failures", "passed")


def check_trip_id_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.check_unique(read_raw_trips(spark, tables_dir), "trip_id")


def check_zone_accepted_values(spark: SparkSession, tables_dir: str,
                               boroughs: list[str] = dt.ZONE_BOROUGHS,
                               service_zones: list[str] = dt.ZONE_SERVICE_ZONES) -> DataFrame:
    """Distinct violating values of borough, service_zone and locationid >= 1."""
    zones = read_zones(spark, tables_dir)
    entries = F.array(
        F.struct(F.lit("borough").alias("column_name"), F.col("borough").alias("value"),
                 q.values_violation("borough", boroughs).alias("bad")),
        F.struct(F.lit("service_zone").alias("column_name"), F.col("service_zone").alias("value"),
                 q.values_violation("service_zone", service_zones).alias("bad")),
        F.struct(F.lit("locationid").alias("column_name"), F.col("locationid").cast("string").alias("value"),
                 q.range_violation("locationid", low=1).alias("bad")),
    )
    return (zones.select(F.inline(entries)).filter("bad")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def check_zone_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.check_row_count(read_zones(spark, tables_dir), dt.ZONE_ROW_COUNT)


def check_fact_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys with no dimension row, per key column, in one pass; nulls pass.

    Times and zones of the clean trips are stored once; the fact's keys and
    both calendar dimensions come from them.
    """
    clean = _clean(spark, tables_dir).select(star.PICKUP, star.DROPOFF, "pulocationid", "dolocationid")
    clean = materialize(spark, clean, scratch_path(spark, "trip_keys"))
    fact = clean.select(*star.fact_keys())
    dates, times = star.dim_date(clean), star.dim_time(clean)
    locations = lookups.dim_locations(read_zones(spark, tables_dir))
    return q.check_foreign_keys(fact, [
        ("pickup_date_key", dates, "date_key"), ("dropoff_date_key", dates, "date_key"),
        ("pickup_time_key", times, "time_key"), ("dropoff_time_key", times, "time_key"),
        ("pickup_location_id", locations, "location_id"), ("dropoff_location_id", locations, "location_id")])


def check_pickup_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with a timestamp at or before 2000-01-01 00:00:00, reported, not removed."""
    clean = _clean(spark, tables_dir)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), q.datetime_violation(c).alias("bad"))
        for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")])
    return (clean.select("trip_id", F.inline(entries)).filter("bad")
            .select("trip_id", "column_name", "value"))


def check_dropoff_after_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return (q.check_greater(clean, "tpep_dropoff_datetime", "tpep_pickup_datetime")
            .select("trip_id", F.col("tpep_pickup_datetime").alias("pickup"),
                    F.col("tpep_dropoff_datetime").alias("dropoff")))


def check_metric_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = metrics.trip_metrics(_clean(spark, tables_dir))
    rules = [q.not_null("tpep_pickup_datetime"), q.not_null("tpep_dropoff_datetime"),
             q.not_null("trip_duration_minutes"), q.in_range("trip_duration_minutes", low=0),
             q.in_range("avg_speed_mph", low=0)]
    report = q.row_rule_report("trip_metrics", m, rules)
    label = F.concat(F.when(F.col("check") == "range", F.lit("min0")).otherwise(F.col("check")),
                     F.lit(":"), F.col("column_name"))
    return report.select(label.alias("check"), "failures", "passed")


def quality_report_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve clean-trips tests in one scan, written as a report table."""
    report = q.quality_report("clean_trips", _clean(spark, tables_dir), dt.clean_trip_rules())
    return materialize(spark, report, scratch_path(spark, "quality_report_staging"))


def warehouse_report(raw: DataFrame, zones: DataFrame, clean: DataFrame, m: DataFrame, dates: DataFrame,
                   times: DataFrame, locations: DataFrame, fact: DataFrame, built: dict[str, DataFrame]) -> DataFrame:
    """The declared tests over the twenty relations of a warehouse, ``built`` being its marts by name.

    Uniqueness and key rules read their relation again, so pass stored tables.
    """
    reports = [
        q.quality_report("raw_trips", raw, dt.raw_rules()),
        q.quality_report("zone_seed", zones, dt.zone_seed_rules()),
        q.quality_report("zone_staging", zones, dt.zone_staging_rules()),
        q.quality_report("clean_trips", clean, dt.clean_trip_rules()),
        q.quality_report("trip_metrics", m, dt.metric_rules()),
        q.quality_report("dim_date", dates, dt.dim_date_rules()),
        q.quality_report("dim_time", times, dt.dim_time_rules()),
        q.quality_report("dim_locations", locations, dt.dim_locations_rules()),
        q.quality_report("fact_trips", fact, dt.fact_rules(dates, times, locations)),
    ]
    reports += [q.quality_report(name, df, dt.MART_RULES[name]()) for name, df in built.items()]
    return reduce(DataFrame.unionByName, reports)


def run_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return the report of all declared tests over the twenty built relations, one row per check.

    Trips are cleaned and measured once, into one stored table that clean
    trips, the fact, the dimensions and the marts all read by column.  The
    dimensions and marts are small and stored as well, side by side.
    """
    raw = read_raw_trips(spark, tables_dir)
    zones = read_zones(spark, tables_dir)
    folder = scratch_path(spark, "data_tests")
    m = materialize(spark, metrics.trip_metrics(staging.clean_trips(raw)), f"{folder}/int_trip_metrics")
    clean = m.drop(*metrics.METRIC_COLUMNS)
    locations = lookups.dim_locations(zones)
    small = {"dim_date": star.dim_date(clean), "dim_time": star.dim_time(clean), "dim_locations": locations}
    small |= {name: build(m, locations) for name, build in marts.PUBLISHED_MARTS.items()}
    with ThreadPoolExecutor(len(small)) as pool:
        stored = dict(zip(small, pool.map(lambda name: materialize(spark, small[name], f"{folder}/{name}"), small)))
    dates, times, locations = (stored.pop(name) for name in ("dim_date", "dim_time", "dim_locations"))
    report = warehouse_report(raw, zones, clean, m, dates, times, locations, star.fact_trips(clean), stored)
    return materialize(spark, report, f"{folder}/test_results")
