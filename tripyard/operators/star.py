"""The star schema: date and time dimensions and the trip fact.

Dimensions hold only observed values.  The fact's keys are computed from the
timestamps by the same field arithmetic the dimensions use, so every key has
its dimension row without a join back to the dimensions; the location
dimension contributes no column and is not joined, so a repeated location id
can never multiply fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.timestamps import date_key, time_key

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"

# Weekend days in Spark's dayofweek numbering (1 = Sunday … 7 = Saturday).
SATURDAY_AND_SUNDAY = (1, 7)


def _both_timestamps(clean: DataFrame) -> DataFrame:
    """One row per pickup and per dropoff timestamp, nulls removed."""
    return (clean.select(F.explode(F.array(F.col(PICKUP), F.col(DROPOFF))).alias("ts"))
            .filter(F.col("ts").isNotNull()))


def dim_date(clean: DataFrame, weekend_days: tuple[int, ...] = SATURDAY_AND_SUNDAY) -> DataFrame:
    """Distinct pickup and dropoff dates with their calendar attributes.

    day_of_week runs 0 = Sunday … 6 = Saturday.  ``weekend_days`` is given
    in 1 = Sunday … 7 = Saturday numbering.
    """
    dates = _both_timestamps(clean).select(F.to_date("ts").alias("trip_date")).distinct()
    d = F.col("trip_date")
    return dates.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.when(F.dayofweek(d).isin(*weekend_days), "Weekend").otherwise("Weekday").alias("day_type"),
        F.monthname(d).alias("month_name"),
        F.dayname(d).alias("day_name"),
    )


def dim_time(clean: DataFrame) -> DataFrame:
    """Distinct pickup and dropoff clock times; at most 86,400 rows."""
    keys = _both_timestamps(clean).select(time_key("ts").alias("time_key")).distinct()
    k = F.col("time_key")
    hour, minute, second = (k / 10_000).cast("int"), (k / 100 % 100).cast("int"), (k % 100).cast("int")
    return keys.select(
        k,
        F.format_string("%02d:%02d:%02d", hour, minute, second).alias("trip_time"),
        hour.alias("hour"), minute.alias("minute"), second.alias("second"),
    )


def fact_keys() -> list[Column]:
    """The fact's six dimension keys, computed from a clean trip's times and zones."""
    return [
        date_key(PICKUP).alias("pickup_date_key"),
        time_key(PICKUP).alias("pickup_time_key"),
        date_key(DROPOFF).alias("dropoff_date_key"),
        time_key(DROPOFF).alias("dropoff_time_key"),
        F.col("pulocationid").alias("pickup_location_id"),
        F.col("dolocationid").alias("dropoff_location_id"),
    ]


def fact_trips(clean: DataFrame) -> DataFrame:
    """One row per clean trip with date, time and zone keys and its measures."""
    return clean.select(
        "trip_id", *fact_keys(),
        "trip_distance", "fare_amount", "tip_amount", "total_amount", "passenger_count",
    )

