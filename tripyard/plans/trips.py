"""Jobs over the trip tables: each takes a session and the folder holding the
input tables and returns the DataFrame it computes.

These are the entry points a scheduler calls.  They only read and compose;
the logic lives in ``tripyard.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import column_rules, file_drift, fleet, level_shifts, lookups, marts, metrics, staging, star, zone_activity
from tripyard.session import scratch_path
from tripyard.sinks.tables import materialize
from tripyard.sources.tables import read_raw_trips, read_zones


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.clean_trips(read_raw_trips(spark, tables_dir))


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.trip_metrics(_clean(spark, tables_dir))


def _locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.dim_locations(read_zones(spark, tables_dir))


def valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.valid_trips(read_raw_trips(spark, tables_dir))


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def trip_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir)


def rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of dropped raw rows and return it."""
    quarantine = staging.rejected_trips(read_raw_trips(spark, tables_dir))
    return materialize(spark, quarantine, scratch_path(spark, "rejected_trips"))


def rejection_summary_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.rejection_summary_by_file(read_raw_trips(spark, tables_dir))


def duplicate_trip_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of raw rows, found in two steps.

    First only a 64-bit content hash per row is shuffled, to find hashes seen
    more than once; these candidates are stored.  When they are few enough
    to broadcast, the exact grouping runs only over rows with a candidate
    hash; otherwise it runs over all rows.
    """
    raw = read_raw_trips(spark, tables_dir)
    candidates = materialize(spark, staging.duplicate_candidates(raw), scratch_path(spark, "duplicate_candidates"))
    if candidates.limit(lookups.BROADCAST_MAX_ROWS + 1).count() <= lookups.BROADCAST_MAX_ROWS:
        return staging.duplicate_trip_content(raw, candidates)
    return staging.duplicate_trip_content(raw)


def out_of_month_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.out_of_month_trips(read_raw_trips(spark, tables_dir))


def dim_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _locations(spark, tables_dir)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_date(_clean(spark, tables_dir))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_time(_clean(spark, tables_dir))


def fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_trips(_clean(spark, tables_dir))


def with_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _metrics(spark, tables_dir)
    return (lookups.with_pickup_zone(m, _locations(spark, tables_dir))
            .select("trip_id", "pulocationid", "pickup_zone", "pickup_borough"))


def with_route_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _metrics(spark, tables_dir)
    return (lookups.with_route_boroughs(m, _locations(spark, tables_dir))
            .select("trip_id", "pickup_borough", "dropoff_borough"))


def unknown_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.unknown_zone_trips(_clean(spark, tables_dir), read_zones(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.daily_summary(_metrics(spark, tables_dir))


def hourly_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.hourly_patterns(_metrics(spark, tables_dir))


def weekly_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.weekly_analysis(_metrics(spark, tables_dir))


def monthly_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.monthly_analysis(_metrics(spark, tables_dir))


def yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.yearly_totals(_metrics(spark, tables_dir))


def yearly_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.yearly_analysis(_metrics(spark, tables_dir))


def day_of_week_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.day_of_week_analysis(_metrics(spark, tables_dir))


def time_period_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.time_period_analysis(_metrics(spark, tables_dir))


def time_of_day_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.time_of_day_analysis(_metrics(spark, tables_dir))


def borough_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.borough_analysis(_metrics(spark, tables_dir), _locations(spark, tables_dir))


def zone_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.zone_analysis(_metrics(spark, tables_dir), _locations(spark, tables_dir))


def revenue_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.revenue_analysis(_metrics(spark, tables_dir), _locations(spark, tables_dir))


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.zone_pair_flows(_metrics(spark, tables_dir))


def borough_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.borough_hourly_demand(_metrics(spark, tables_dir), _locations(spark, tables_dir))


def monthly_borough_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.monthly_borough_revenue(_metrics(spark, tables_dir), _locations(spark, tables_dir))


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve relations over the same trips: the metrics are stored once so
    each mart reads stored columns instead of re-cleaning the raw table."""
    m = _metrics(spark, tables_dir).select(*marts.MART_INPUTS)
    m = materialize(spark, m, scratch_path(spark, "reconciliation_metrics"))
    loc = _locations(spark, tables_dir)
    built = {name: build(m, loc) for name, build in marts.PUBLISHED_MARTS.items()}
    return marts.mart_reconciliation(m, built)


def payment_mix_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.payment_mix_by_borough(_metrics(spark, tables_dir), _locations(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.late_arrival_report(staging.valid_trips(read_raw_trips(spark, tables_dir)))


def fare_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.fare_consistency_audit(_metrics(spark, tables_dir))


def zone_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar spans the months that the landed files are named after."""
    first, last = zone_activity.covered_days(read_raw_trips(spark, tables_dir))
    return zone_activity.zone_daily_demand(_clean(spark, tables_dir), read_zones(spark, tables_dir), first, last)


def zone_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The few columns needed are stored once, as trips are read for the medians and again for the comparison."""
    m = _metrics(spark, tables_dir).select("trip_id", "pulocationid", "dolocationid", "trip_distance",
                                           "trip_duration_minutes", "avg_speed_mph")
    m = materialize(spark, m, scratch_path(spark, "trip_speeds"))
    typical = materialize(spark, zone_activity.typical_speeds(m), scratch_path(spark, "typical_speeds"))
    return zone_activity.zone_speed_outliers(m, typical)


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar spans the months that the landed files are named after."""
    first, last = zone_activity.covered_days(read_raw_trips(spark, tables_dir))
    return fleet.trips_under_way(_clean(spark, tables_dir), first, last)


def cab_waiting_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns needed are stored once, as the trips are worked through twice."""
    trips = _clean(spark, tables_dir).select("trip_id", "pulocationid", "dolocationid", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    return fleet.cab_waiting_times(materialize(spark, trips, scratch_path(spark, "trip_ends")))


def file_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries are stored per file first, as a monthly run keeps them."""
    summaries = file_drift.store_summaries(spark, read_raw_trips(spark, tables_dir), scratch_path(spark, "file_summaries"))
    return file_drift.drift_report(summaries)


def demand_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_shifts.demand_level_shifts(zone_daily_demand(spark, tables_dir))


#: Codes, zones and file names, from which rules on other columns may follow.
RULE_GIVENS = ["vendorid", "passenger_count", "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type", "filename"]


def discover_column_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_rules.discover_rules(spark, read_raw_trips(spark, tables_dir).drop("trip_id"), RULE_GIVENS)
