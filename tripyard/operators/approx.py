"""Small-memory approximate aggregates over trip metrics.

Distinct counts use HyperLogLog++ and quantiles use Spark's
Greenwald-Khanna summaries; both merge map-side partial states, so a busy
group is summarised in parallel and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.timestamps import month_start
from tripyard.operators.marts import pickup_side

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_monthly_unique_pickups(m: DataFrame) -> DataFrame:
    return m.groupBy(month_start("pickup_date").alias("month")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.approx_count_distinct("pulocationid", DISTINCT_RSD).cast("double").alias("approx_unique_pickups"))


def approx_fare_quantiles_by_hour(m: DataFrame) -> DataFrame:
    q = F.percentile_approx("fare_amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return (m.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trip_count"), q.alias("q"))
            .select("pickup_hour", "trip_count", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p90")))


def approx_duration_percentiles_by_borough(m: DataFrame, locations: DataFrame) -> DataFrame:
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.95], QUANTILE_ACCURACY)
    return (pickup_side(m, locations, borough="borough").groupBy("borough")
            .agg(F.count(F.lit(1)).alias("trip_count"), q.alias("q"))
            .select("borough", "trip_count", F.col("q")[0].cast("long").alias("duration_p50"),
                    F.col("q")[1].cast("long").alias("duration_p95")))


def top_zone_pairs(m: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest directed zone pairs.

    Pair counts combine map-side, so the shuffle carries one row per pair
    per task; the ordered limit keeps a k-row heap per partition.  The
    counts are exact, which meets any approximate-count bound.
    """
    counts = m.groupBy("pulocationid", "dolocationid").agg(F.count(F.lit(1)).alias("approx_trips"))
    top = counts.orderBy(F.desc("approx_trips"), "pulocationid", "dolocationid").limit(k)
    # The window runs over the k kept rows only.
    rank = F.row_number().over(Window.orderBy(F.desc("approx_trips"), "pulocationid", "dolocationid"))
    return top.select(rank.cast("int").alias("rank"), "pulocationid", "dolocationid", "approx_trips")
