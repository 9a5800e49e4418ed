"""How busy and how fast zones are, day by day and pair by pair."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.lookups import broadcast_if_small

PAIR = ["pulocationid", "dolocationid"]


def file_month() -> Column:
    """First day of the month (YYYY-MM) a trip file is named after; null when it names none."""
    return F.try_to_date(F.concat(F.regexp_extract("filename", r"(\d{4})-(\d{2})", 0), F.lit("-01")), "yyyy-MM-dd")


def covered_days(raw: DataFrame) -> tuple[_dt.date | None, _dt.date | None]:
    """First day of the earliest and last day of the latest month that the files name."""
    months = raw.select("filename").distinct().select(file_month().alias("month"))
    return tuple(months.agg(F.min("month"), F.last_day(F.max("month"))).first())


def zone_daily_demand(clean: DataFrame, zones: DataFrame, first: _dt.date | None, last: _dt.date | None) -> DataFrame:
    """Pickups and dropoffs of every zone on every day, zero on quiet days, beside the zone's recent level.

    Trips are counted per zone and day before they move, so the windows only
    see one row per zone and day.  Pickups a week before and the mean of the
    28 days before are null where the calendar does not reach back that far.
    Without a calendar there are no rows.
    """
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    calendar = zones.select(F.col("locationid").cast("long").alias("location_id"), F.explode(days).alias("day"))

    def visit(zone: str, time: str, pickups: int) -> Column:
        return F.struct(F.col(zone).alias("location_id"), F.to_date(time).alias("day"),
                        F.lit(pickups).cast("long").alias("pickups"), F.lit(1 - pickups).cast("long").alias("dropoffs"))

    visits = clean.select(F.inline(F.array(visit("pulocationid", "tpep_pickup_datetime", 1),
                                           visit("dolocationid", "tpep_dropoff_datetime", 0))))
    counts = visits.groupBy("location_id", "day").agg(F.sum("pickups").alias("pickups"),
                                                      F.sum("dropoffs").alias("dropoffs"))
    by_day = Window.partitionBy("location_id").orderBy("day")
    before = by_day.rowsBetween(-28, -1)
    return (calendar.join(counts, ["location_id", "day"], "left").na.fill(0, ["pickups", "dropoffs"])
            .withColumn("pickups_week_before", F.lag("pickups", 7).over(by_day))
            .withColumn("mean_pickups_28d", F.when(F.count("pickups").over(before) == 28,
                                                   F.avg("pickups").over(before))))


def typical_speeds(m: DataFrame) -> DataFrame:
    """Exact median speed of each directed zone pair.

    The median keeps one count per distinct speed, combined before the
    shuffle, so a busy pair costs no more than its range of speeds.
    """
    return (m.filter(F.col("avg_speed_mph").isNotNull()).groupBy(*PAIR)
            .agg(F.percentile("avg_speed_mph", F.lit(0.5)).cast("decimal(11,3)").alias("typical_speed_mph")))


def zone_speed_outliers(m: DataFrame, typical: DataFrame, factor: int = 3) -> DataFrame:
    """Trips more than ``factor`` times as fast as their zone pair's typical speed."""
    return (m.join(broadcast_if_small(typical), PAIR)
            .filter(F.col("avg_speed_mph") > F.col("typical_speed_mph") * F.lit(factor))
            .select("trip_id", *PAIR, "trip_distance", "trip_duration_minutes", "avg_speed_mph", "typical_speed_mph"))
