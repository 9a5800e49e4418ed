"""The declared data tests of every built relation.

Each relation lists its rules as data; ``rules_for`` turns a declaration
into rule objects bound to the relation's parents.  Evaluated together they
form the warehouse's test suite: 214 checks over twenty relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripyard.operators import quality as q

# Accepted values of the zone seed in this deployment.
ZONE_BOROUGHS = ["Midborough", "Eastshore", "Kingsbank", "Northvale", "Harbor Isle", "Airfield", "Unknown", "N/A"]
ZONE_SERVICE_ZONES = ["Airfield", "Boro Zone", "Core Zone", "Airports", "N/A"]
ZONE_ROW_COUNT = 265

# Calendar labels of the date dimension and the weekday marts.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
DAY_TYPES = ["Weekday", "Weekend"]
TIMES_OF_DAY = ["Morning", "Afternoon", "Evening", "Night"]


def _nn(*cols: str) -> list:
    return [q.not_null(c) for c in cols]


def _nn_min0(*cols: str) -> list:
    return [r for c in cols for r in (q.not_null(c), q.in_range(c, low=0))]


def _min0(*cols: str) -> list:
    return [q.in_range(c, low=0) for c in cols]


def raw_rules() -> list:
    return [q.not_null("trip_id"), q.UniqueRule("trip_id"),
            *_nn("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid", "dolocationid")]


def zone_seed_rules(service_zones: list[str] = ZONE_SERVICE_ZONES) -> list:
    return [q.not_null("locationid"), q.UniqueRule("locationid"), *_nn("borough", "zone", "service_zone"),
            q.accepted_values("service_zone", service_zones)]


def zone_staging_rules(boroughs: list[str] = ZONE_BOROUGHS, service_zones: list[str] = ZONE_SERVICE_ZONES,
                       expected_rows: int = ZONE_ROW_COUNT) -> list:
    return [q.RowCountRule(expected_rows),
            q.not_null("locationid"), q.UniqueRule("locationid"), q.in_range("locationid", low=1),
            q.not_null("borough"), q.accepted_values("borough", boroughs),
            q.not_null("zone"),
            q.not_null("service_zone"), q.accepted_values("service_zone", service_zones)]


def clean_trip_rules() -> list:
    """The twelve tests of the clean-trips relation."""
    return [q.greater_than("tpep_dropoff_datetime", "tpep_pickup_datetime"),
            q.not_null("vendorid"),
            q.not_null("tpep_pickup_datetime"), q.valid_datetime("tpep_pickup_datetime"),
            q.not_null("tpep_dropoff_datetime"), q.valid_datetime("tpep_dropoff_datetime"),
            *_min0("passenger_count", "trip_distance", "fare_amount", "total_amount"),
            *_nn("pulocationid", "dolocationid")]


def metric_rules() -> list:
    return [*_nn("tpep_pickup_datetime", "tpep_dropoff_datetime"),
            q.not_null("trip_duration_minutes"), q.in_range("trip_duration_minutes", low=0),
            q.in_range("avg_speed_mph", low=0)]


def dim_date_rules() -> list:
    return [q.UniqueRule("date_key"), q.not_null("date_key"), q.UniqueRule("trip_date"), q.not_null("trip_date"),
            q.not_null("year"), q.in_range("year", 2000, 2100),
            q.not_null("month"), q.in_range("month", 1, 12),
            q.not_null("day"), q.in_range("day", 1, 31),
            q.not_null("quarter"), q.in_range("quarter", 1, 4),
            q.not_null("day_of_week"), q.in_range("day_of_week", 0, 6),
            q.not_null("day_type"), q.accepted_values("day_type", DAY_TYPES),
            q.not_null("month_name"), q.accepted_values("month_name", MONTH_NAMES),
            q.not_null("day_name"), q.accepted_values("day_name", DAY_NAMES)]


def dim_time_rules() -> list:
    return [q.UniqueRule("time_key"), q.not_null("time_key"), q.UniqueRule("trip_time"), q.not_null("trip_time"),
            q.not_null("hour"), q.in_range("hour", 0, 23),
            q.not_null("minute"), q.in_range("minute", 0, 59),
            q.not_null("second"), q.in_range("second", 0, 59)]


def dim_locations_rules() -> list:
    return [q.not_null("location_id"), q.UniqueRule("location_id"), *_nn("borough", "zone_name", "service_zone")]


def fact_rules(dim_date: DataFrame, dim_time: DataFrame, dim_locations: DataFrame) -> list:
    return [q.ForeignKeyRule("pickup_date_key", dim_date, "date_key"),
            q.ForeignKeyRule("dropoff_date_key", dim_date, "date_key"),
            q.ForeignKeyRule("pickup_time_key", dim_time, "time_key"),
            q.ForeignKeyRule("dropoff_time_key", dim_time, "time_key"),
            q.ForeignKeyRule("pickup_location_id", dim_locations, "location_id"),
            q.ForeignKeyRule("dropoff_location_id", dim_locations, "location_id"),
            *_nn("trip_distance", "fare_amount", "tip_amount", "total_amount")]


MART_RULES = {
    "daily_summary": lambda: [q.not_null("pickup_date"), q.UniqueRule("pickup_date"),
                              *_nn_min0("trip_count", "avg_distance", "total_revenue", "avg_revenue_per_trip"),
                              *_min0("avg_tip_amount"), *_nn_min0("total_passengers")],
    "hourly_patterns": lambda: [q.not_null("pickup_hour"), q.UniqueRule("pickup_hour"),
                                q.in_range("pickup_hour", 0, 23), *_nn_min0("trip_count", "total_revenue"),
                                *_min0("avg_speed", "avg_duration_minutes", "avg_fare")],
    "weekly_analysis": lambda: [q.not_null("week_start"), q.UniqueRule("week_start"),
                                *_nn_min0("trip_count", "total_revenue", "avg_revenue"),
                                *_min0("avg_distance", "avg_duration", "avg_tip", "avg_tip_pct")],
    "monthly_analysis": lambda: [q.not_null("month"), q.UniqueRule("month"),
                                 *_nn_min0("trip_count", "avg_distance", "total_revenue", "avg_revenue_per_trip"),
                                 *_min0("avg_tip_amount"), *_nn_min0("total_passengers"), *_min0("avg_duration"),
                                 *_nn_min0("unique_pickup_locations"), *_min0("avg_tip_percentage")],
    "yearly_analysis": lambda: [q.not_null("year"), q.UniqueRule("year"), q.in_range("year", low=2000),
                                *_nn_min0("trip_count", "total_revenue")],
    "day_of_week_analysis": lambda: [q.not_null("day_name"), q.accepted_values("day_name", DAY_NAMES),
                                     q.not_null("day_of_week"), q.in_range("day_of_week", 1, 7),
                                     q.not_null("is_weekend"), q.accepted_values("is_weekend", [True, False]),
                                     *_nn_min0("trip_count", "total_revenue", "avg_revenue"),
                                     *_min0("avg_duration", "avg_distance", "avg_speed", "avg_tip_amount",
                                            "avg_tip_pct")],
    "time_period_analysis": lambda: [q.not_null("day_of_week"), q.in_range("day_of_week", 1, 7),
                                     q.not_null("is_weekend"), q.accepted_values("is_weekend", [True, False]),
                                     *_nn_min0("trip_count", "total_revenue", "avg_revenue"),
                                     *_min0("avg_duration", "avg_distance", "avg_speed", "avg_tip_amount",
                                            "avg_tip_pct")],
    "time_of_day_analysis": lambda: [q.not_null("time_of_day"), q.UniqueRule("time_of_day"),
                                     q.accepted_values("time_of_day", TIMES_OF_DAY),
                                     *_nn_min0("trip_count", "avg_revenue"), *_min0("avg_duration", "avg_tip")],
    "borough_analysis": lambda: [q.not_null("borough"), *_nn_min0("trip_count", "avg_revenue", "total_revenue"),
                                 *_min0("avg_duration", "avg_distance", "avg_tip_amount", "avg_tip_percentage")],
    "zone_analysis": lambda: [*_nn("zone_name", "borough"), *_nn_min0("trip_count", "avg_revenue", "total_revenue"),
                              *_min0("avg_duration", "avg_distance")],
    "revenue_analysis": lambda: [*_nn("pickup_borough", "dropoff_borough"),
                                 *_nn_min0("trip_count", "total_revenue", "avg_revenue"),
                                 *_min0("avg_tip_percentage")],
}
