"""The eleven marts from stored sums per file, so that a file can come, change or go without the others' trips.

A file's trips are added up once at the four grains the marts are built on: by
day, by hour, by month and pickup zone, and by zone pair.  Every mart is a sum
over these rows.  Leaving a file's rows out takes exactly its share out of each
mart, also of the distinct pickup zones: a zone counts for a month while any file
has trips from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.numeric import finish_mean
from tripyard.functions.timestamps import month_start, week_start
from tripyard.operators import marts, staging
from tripyard.operators.metrics import trip_metrics

#: Added up and counted per grain; whole numbers are marked, as their means are divided with more places.
WHOLE = {"passenger_count", "trip_duration_minutes"}
MEASURES = ["total_amount", "trip_distance", "tip_amount", "fare_amount", "avg_speed_mph", "tip_pct", *sorted(WHOLE)]

GRAINS = {"day": ["pickup_date"], "hour": ["pickup_hour"], "zone": ["pickup_month", "pulocationid"],
          "pair": ["pulocationid", "dolocationid"]}
KEYS = ["pickup_date", "pickup_hour", "pickup_month", "pulocationid", "dolocationid"]


def sums_by_file(raw: DataFrame) -> DataFrame:
    """Per file and grain the number of trips and each measure's sum and count, one scan for all grains."""
    typed = staging.valid_trips(raw).select(*staging.typed_trip_columns(), "filename")
    m = trip_metrics(typed).withColumn("pickup_month", month_start("pickup_date"))
    found = m.groupingSets([["filename", *keys] for keys in GRAINS.values()], "filename", *KEYS).agg(
        F.count("*").alias("trips"),
        *(F.sum(c).alias(f"{c}_sum") for c in MEASURES), *(F.count(c).alias(f"{c}_count") for c in MEASURES))
    grain = (F.when(F.col("pickup_date").isNotNull(), "day").when(F.col("pickup_hour").isNotNull(), "hour")
             .when(F.col("dolocationid").isNotNull(), "pair").otherwise("zone"))
    return found.withColumn("grain", grain)


def _trips() -> Column:
    return F.sum("trips").alias("trip_count")


def _total(column: str, name: str) -> Column:
    return F.sum(f"{column}_sum").cast("long" if column in WHOLE else T.DecimalType(38, 2)).alias(name)


def _mean(column: str, name: str, places: int = 2) -> Column:
    total = F.sum(f"{column}_sum").cast(T.DecimalType(20, 0 if column in WHOLE else 2))
    return finish_mean(total, F.sum(f"{column}_count"), places).alias(name)


def _revenue() -> Column:
    return _total("total_amount", "total_revenue")


def marts_from_sums(sums: DataFrame, locations: DataFrame) -> dict[str, DataFrame]:
    """Each published mart, equal to the one built from the trips themselves."""
    day, hour, zone, pair = (sums.filter(F.col("grain") == grain) for grain in GRAINS)
    weekday = F.dayofweek("pickup_date")
    by_weekday = [weekday.alias("day_of_week"), weekday.isin(*marts.WEEKEND_DAY_NUMBERS).alias("is_weekend")]
    weekday_measures = [
        _trips(), _revenue(), _mean("total_amount", "avg_revenue"), _mean("trip_duration_minutes", "avg_duration"),
        _mean("trip_distance", "avg_distance"), _mean("avg_speed_mph", "avg_speed"), _mean("tip_amount", "avg_tip_amount"),
        _mean("tip_pct", "avg_tip_pct", 4)]
    from_borough = marts.pickup_side(zone, locations, zone_name="zone_name", borough="borough")
    between = marts.dropoff_side(marts.pickup_side(pair, locations, pickup_borough="borough"), locations, dropoff_borough="borough")
    years = day.groupBy(F.year("pickup_date").alias("year")).agg(_trips(), _revenue())
    return {
        "daily_summary": day.groupBy("pickup_date").agg(
            _trips(), _mean("trip_distance", "avg_distance"), _revenue(), _mean("total_amount", "avg_revenue_per_trip"),
            _mean("tip_amount", "avg_tip_amount"), _total("passenger_count", "total_passengers")),
        "hourly_patterns": hour.groupBy("pickup_hour").agg(
            _trips(), _revenue(), _mean("avg_speed_mph", "avg_speed"), _mean("trip_duration_minutes", "avg_duration_minutes"),
            _mean("fare_amount", "avg_fare")),
        "weekly_analysis": day.groupBy(week_start("pickup_date").alias("week_start")).agg(
            _trips(), _revenue(), _mean("total_amount", "avg_revenue"), _mean("trip_distance", "avg_distance"),
            _mean("trip_duration_minutes", "avg_duration"), _mean("tip_amount", "avg_tip"), _mean("tip_pct", "avg_tip_pct", 4)),
        "monthly_analysis": zone.groupBy(F.col("pickup_month").alias("month")).agg(
            _trips(), _mean("trip_distance", "avg_distance"), _revenue(), _mean("total_amount", "avg_revenue_per_trip"),
            _mean("tip_amount", "avg_tip_amount"), _total("passenger_count", "total_passengers"),
            _mean("trip_duration_minutes", "avg_duration"), F.count_distinct("pulocationid").alias("unique_pickup_locations"),
            _mean("tip_pct", "avg_tip_percentage", 4)),
        "yearly_analysis": marts.with_yearly_growth(years),
        "day_of_week_analysis": day.groupBy(F.dayname("pickup_date").alias("day_name"), *by_weekday).agg(*weekday_measures),
        "time_period_analysis": day.groupBy(*by_weekday).agg(*weekday_measures),
        "time_of_day_analysis": hour.groupBy(marts.part_of_day(F.col("pickup_hour")).alias("time_of_day")).agg(
            _trips(), _mean("total_amount", "avg_revenue"), _mean("trip_duration_minutes", "avg_duration"),
            _mean("tip_amount", "avg_tip")),
        "borough_analysis": from_borough.groupBy("borough").agg(
            _trips(), _mean("total_amount", "avg_revenue"), _revenue(), _mean("trip_duration_minutes", "avg_duration"),
            _mean("trip_distance", "avg_distance"), _mean("tip_amount", "avg_tip_amount"), _mean("tip_pct", "avg_tip_percentage", 4)),
        "zone_analysis": from_borough.groupBy("zone_name", "borough").agg(
            _trips(), _mean("total_amount", "avg_revenue"), _revenue(), _mean("trip_duration_minutes", "avg_duration"),
            _mean("trip_distance", "avg_distance")),
        "revenue_analysis": between.groupBy("pickup_borough", "dropoff_borough").agg(
            _trips(), _revenue(), _mean("total_amount", "avg_revenue"), _mean("tip_pct", "avg_tip_percentage", 4)),
    }
