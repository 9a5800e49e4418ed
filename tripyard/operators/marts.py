"""Temporal and geographic marts over trip metrics.

Every mart is one grouped aggregate: Spark plans it as a partial aggregate
next to the scan and a final aggregate after a small shuffle, so a busy key
(an airport zone holding a tenth of all trips) is combined map-side before
it moves.  Means are exact: one division of a wide sum by a count, rounded
once half away from zero.  Periods without trips have no row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.numeric import exact_mean, revenue_sum
from tripyard.functions.timestamps import month_start, week_start
from tripyard.operators.lookups import broadcast_if_small
from tripyard.operators.metrics import METRIC_COLUMNS

WEEKEND_DAY_NUMBERS = (1, 7)  # Sunday and Saturday in 1 = Sunday … 7 = Saturday


def trip_count() -> Column:
    return F.count(F.lit(1)).alias("trip_count")


def total_revenue() -> Column:
    return revenue_sum("total_amount").alias("total_revenue")


def a2(name: str, alias: str, integral: bool = False) -> Column:
    return exact_mean(name, 2, integral).alias(alias)


def a4(name: str, alias: str) -> Column:
    return exact_mean(name, 4).alias(alias)


def _sorted(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.orderBy(*keys)


def daily_summary(m: DataFrame) -> DataFrame:
    """Trips, distance, revenue, tips and passengers per pickup date."""
    out = m.groupBy("pickup_date").agg(
        trip_count(),
        a2("trip_distance", "avg_distance"),
        total_revenue(),
        a2("total_amount", "avg_revenue_per_trip"),
        a2("tip_amount", "avg_tip_amount"),
        F.sum("passenger_count").cast("long").alias("total_passengers"),
    )
    return _sorted(out, "pickup_date")


def hourly_patterns(m: DataFrame) -> DataFrame:
    """Demand, revenue, speed, duration and fare by pickup hour over all days."""
    out = m.groupBy("pickup_hour").agg(
        trip_count(),
        total_revenue(),
        a2("avg_speed_mph", "avg_speed"),
        a2("trip_duration_minutes", "avg_duration_minutes", integral=True),
        a2("fare_amount", "avg_fare"),
    )
    return _sorted(out, "pickup_hour")


def weekly_analysis(m: DataFrame) -> DataFrame:
    """Weekly measures; a week starts on Monday and may span two months."""
    out = m.groupBy(week_start("pickup_date").alias("week_start")).agg(
        trip_count(),
        total_revenue(),
        a2("total_amount", "avg_revenue"),
        a2("trip_distance", "avg_distance"),
        a2("trip_duration_minutes", "avg_duration", integral=True),
        a2("tip_amount", "avg_tip"),
        a4("tip_pct", "avg_tip_pct"),
    )
    return _sorted(out, "week_start")


def monthly_analysis(m: DataFrame) -> DataFrame:
    """Monthly measures, including the exact count of distinct pickup zones."""
    out = m.groupBy(month_start("pickup_date").alias("month")).agg(
        trip_count(),
        a2("trip_distance", "avg_distance"),
        total_revenue(),
        a2("total_amount", "avg_revenue_per_trip"),
        a2("tip_amount", "avg_tip_amount"),
        F.sum("passenger_count").cast("long").alias("total_passengers"),
        a2("trip_duration_minutes", "avg_duration", integral=True),
        F.count_distinct("pulocationid").alias("unique_pickup_locations"),
        a4("tip_pct", "avg_tip_percentage"),
    )
    return _sorted(out, "month")


def yearly_totals(m: DataFrame) -> DataFrame:
    """Trips and revenue per pickup year."""
    out = m.groupBy(F.year("pickup_date").alias("year")).agg(trip_count(), total_revenue())
    return _sorted(out, "year")


def yearly_analysis(m: DataFrame) -> DataFrame:
    """Yearly totals with revenue growth over the previous row's year."""
    return with_yearly_growth(yearly_totals(m))


def with_yearly_growth(totals: DataFrame) -> DataFrame:
    """Add yoy_growth to yearly totals.

    The growth window has no partition key, which is safe: it runs over one
    row per year after the aggregate.
    """
    # Narrow decimals keep 18 exact places in the quotient before the one rounding.
    money = T.DecimalType(20, 2)
    prev = F.lag(F.col("total_revenue").cast(money)).over(Window.orderBy("year"))
    current = F.col("total_revenue").cast(money)
    growth = F.when(prev.isNotNull() & (prev != 0), F.round((current - prev) / prev, 4))
    return _sorted(totals.withColumn("yoy_growth", growth.cast(T.DecimalType(38, 4))), "year")


def _weekday_measures() -> list[Column]:
    return [
        trip_count(),
        total_revenue(),
        a2("total_amount", "avg_revenue"),
        a2("trip_duration_minutes", "avg_duration", integral=True),
        a2("trip_distance", "avg_distance"),
        a2("avg_speed_mph", "avg_speed"),
        a2("tip_amount", "avg_tip_amount"),
        a4("tip_pct", "avg_tip_pct"),
    ]


def day_of_week_analysis(m: DataFrame) -> DataFrame:
    """Measures per weekday, 1 = Sunday … 7 = Saturday, with a weekend flag."""
    dow = F.dayofweek("pickup_date")
    out = m.groupBy(
        F.dayname("pickup_date").alias("day_name"),
        dow.alias("day_of_week"),
        dow.isin(*WEEKEND_DAY_NUMBERS).alias("is_weekend"),
    ).agg(*_weekday_measures())
    return _sorted(out, "day_of_week")


def time_period_analysis(m: DataFrame) -> DataFrame:
    """The weekday mart without day names: one row per weekday, not per flag."""
    dow = F.dayofweek("pickup_date")
    out = m.groupBy(
        dow.alias("day_of_week"),
        dow.isin(*WEEKEND_DAY_NUMBERS).alias("is_weekend"),
    ).agg(*_weekday_measures())
    return _sorted(out, "day_of_week")


def part_of_day(hour: Column) -> Column:
    """Hours 6–11 Morning, 12–17 Afternoon, 18–23 Evening, else Night."""
    return (F.when(hour.between(6, 11), "Morning")
            .when(hour.between(12, 17), "Afternoon")
            .when(hour.between(18, 23), "Evening")
            .otherwise("Night"))


def time_of_day_analysis(m: DataFrame) -> DataFrame:
    """Trips, revenue, duration and tips by part of day, busiest first."""
    out = m.groupBy(part_of_day(F.col("pickup_hour")).alias("time_of_day")).agg(
        trip_count(),
        a2("total_amount", "avg_revenue"),
        a2("trip_duration_minutes", "avg_duration", integral=True),
        a2("tip_amount", "avg_tip"),
    )
    return _sorted(out, F.desc("trip_count"), "time_of_day")


def pickup_side(m: DataFrame, locations: DataFrame, **names: str) -> DataFrame:
    """Left-join pickup zone attributes, renamed as ``new=old`` keyword pairs."""
    cols = [F.col("location_id").alias("pulocationid")] + [F.col(src).alias(dst) for dst, src in names.items()]
    return m.join(broadcast_if_small(locations.select(*cols)), "pulocationid", "left")


def dropoff_side(m: DataFrame, locations: DataFrame, **names: str) -> DataFrame:
    """Left-join dropoff zone attributes, renamed as ``new=old`` keyword pairs."""
    cols = [F.col("location_id").alias("dolocationid")] + [F.col(src).alias(dst) for dst, src in names.items()]
    return m.join(broadcast_if_small(locations.select(*cols)), "dolocationid", "left")


def borough_analysis(m: DataFrame, locations: DataFrame) -> DataFrame:
    """Measures by pickup borough; trips from unknown zones form the null row."""
    out = pickup_side(m, locations, borough="borough").groupBy("borough").agg(
        trip_count(),
        a2("total_amount", "avg_revenue"),
        total_revenue(),
        a2("trip_duration_minutes", "avg_duration", integral=True),
        a2("trip_distance", "avg_distance"),
        a2("tip_amount", "avg_tip_amount"),
        a4("tip_pct", "avg_tip_percentage"),
    )
    return _sorted(out, F.desc("trip_count"), "borough")


def zone_analysis(m: DataFrame, locations: DataFrame) -> DataFrame:
    """Measures by pickup zone name and borough; ids sharing both merge."""
    out = (pickup_side(m, locations, zone_name="zone_name", borough="borough")
           .groupBy("zone_name", "borough").agg(
               trip_count(),
               a2("total_amount", "avg_revenue"),
               total_revenue(),
               a2("trip_duration_minutes", "avg_duration", integral=True),
               a2("trip_distance", "avg_distance"),
           ))
    return _sorted(out, F.desc("trip_count"), "zone_name", "borough")


def revenue_analysis(m: DataFrame, locations: DataFrame) -> DataFrame:
    """Measures per directed pair of pickup and dropoff boroughs."""
    routed = dropoff_side(pickup_side(m, locations, pickup_borough="borough"),
                           locations, dropoff_borough="borough")
    out = routed.groupBy("pickup_borough", "dropoff_borough").agg(
        trip_count(),
        total_revenue(),
        a2("total_amount", "avg_revenue"),
        a4("tip_pct", "avg_tip_percentage"),
    )
    return _sorted(out, F.desc("total_revenue"), "pickup_borough", "dropoff_borough")


def zone_pair_flows(m: DataFrame) -> DataFrame:
    """Origin-destination flows between zone ids, unknown ids included."""
    return m.groupBy("pulocationid", "dolocationid").agg(
        trip_count(),
        total_revenue(),
        a2("trip_duration_minutes", "avg_duration", integral=True),
        a2("trip_distance", "avg_distance"),
    )


def borough_hourly_demand(m: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips, revenue, speed and duration per pickup borough and hour."""
    return pickup_side(m, locations, borough="borough").groupBy("borough", "pickup_hour").agg(
        trip_count(),
        total_revenue(),
        a2("avg_speed_mph", "avg_speed"),
        a2("trip_duration_minutes", "avg_duration", integral=True),
    )


def monthly_borough_revenue(m: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue trend per month and pickup borough."""
    return (pickup_side(m, locations, borough="borough")
            .groupBy(month_start("pickup_date").alias("month"), "borough").agg(
                trip_count(),
                total_revenue(),
                a2("total_amount", "avg_revenue"),
                a4("tip_pct", "avg_tip_percentage"),
            ))


# The eleven published marts, in publishing order; each takes the trip
# metrics and the location dimension.
PUBLISHED_MARTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "daily_summary": lambda m, loc: daily_summary(m),
    "hourly_patterns": lambda m, loc: hourly_patterns(m),
    "weekly_analysis": lambda m, loc: weekly_analysis(m),
    "monthly_analysis": lambda m, loc: monthly_analysis(m),
    "yearly_analysis": lambda m, loc: yearly_analysis(m),
    "day_of_week_analysis": lambda m, loc: day_of_week_analysis(m),
    "time_period_analysis": lambda m, loc: time_period_analysis(m),
    "time_of_day_analysis": lambda m, loc: time_of_day_analysis(m),
    "borough_analysis": borough_analysis,
    "zone_analysis": zone_analysis,
    "revenue_analysis": revenue_analysis,
}

# Columns of the trip metrics that the published marts read.
MART_INPUTS = ["tpep_pickup_datetime", "pulocationid", "dolocationid", "passenger_count", "trip_distance", "fare_amount",
               "tip_amount", "total_amount", *METRIC_COLUMNS]


def mart_reconciliation(clean: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Check that each mart accounts for exactly the clean trips and revenue.

    ``marts`` maps a mart name to its DataFrame.  The clean totals come from
    one aggregate; each mart contributes one summed row.
    """
    money = T.DecimalType(38, 2)
    rows = [clean.agg(F.lit("clean_trips").alias("relation"),
                      F.count(F.lit(1)).alias("trip_count"),
                      F.sum("total_amount").cast(money).alias("total_revenue"))]
    for name, mart in marts.items():
        revenue = (F.sum("total_revenue").cast(money) if "total_revenue" in mart.columns
                   else F.lit(None).cast(money))
        rows.append(mart.agg(F.lit(name).alias("relation"),
                             F.sum("trip_count").cast("long").alias("trip_count"),
                             revenue.alias("total_revenue")))
    summary = rows[0]
    for r in rows[1:]:
        summary = summary.unionByName(r)
    # One row per relation (twelve rows), so an unpartitioned window is safe.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_base = F.col("relation") == "clean_trips"
    base_count = F.max(F.when(is_base, F.col("trip_count"))).over(everything)
    base_revenue = F.max(F.when(is_base, F.col("total_revenue"))).over(everything)
    balanced = ((F.col("trip_count") == base_count)
                & (F.col("total_revenue").isNull() | (F.col("total_revenue") == base_revenue)))
    return summary.select("relation", "trip_count", "total_revenue",
                          F.coalesce(balanced, F.lit(False)).alias("balanced"))


# Payment type codes of the trip records and their labels.
PAYMENT_TYPES = {0: "unknown", 1: "card", 2: "cash", 3: "no charge", 4: "dispute", 5: "unknown", 6: "voided"}


def payment_mix_by_borough(m: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips per month, pickup borough and payment type, with each type's share
    of the month's trips in that borough.

    The share's window is partitioned by (month, borough) and runs over the
    aggregated rows, a handful per partition.
    """
    label = F.element_at(F.create_map(*[x for k, v in PAYMENT_TYPES.items() for x in (F.lit(k), F.lit(v))]),
                         F.col("payment_type"))
    counts = (pickup_side(m, locations, borough="borough")
              .groupBy(month_start("pickup_date").alias("month"), "borough", "payment_type")
              .agg(trip_count(), total_revenue()))
    per_area = Window.partitionBy("month", "borough")
    return counts.select(
        "month", "borough", "payment_type", F.coalesce(label, F.lit("other")).alias("payment_label"),
        "trip_count", "total_revenue",
        (F.col("trip_count") / F.sum("trip_count").over(per_area)).alias("trip_share"))


def late_arrival_report(valid_raw: DataFrame) -> DataFrame:
    """Per pickup month, trips that arrived in files of a later month.

    ``valid_raw`` is raw trips that pass staging (raw microseconds and file
    names).  A trip is late when its file's month is after its pickup month;
    such trips change marts of months already published.
    """
    from tripyard.functions.timestamps import micros_to_date
    file_month = F.try_to_date(F.concat(F.regexp_extract("filename", r"(\d{4}-\d{2})", 1), F.lit("-01")),
                               "yyyy-MM-dd")
    rows = valid_raw.select(F.trunc(micros_to_date("tpep_pickup_datetime"), "month").alias("pickup_month"),
                            file_month.alias("file_month"))
    late = F.col("file_month") > F.col("pickup_month")
    return (rows.groupBy("pickup_month")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.count_if(late).cast("long").alias("late_trips"),
                 F.max(F.when(late, F.col("file_month"))).alias("latest_file_month"))
            .withColumn("late_share", F.col("late_trips") / F.col("trip_count"))
            .orderBy("pickup_month"))


# Parts that make up a trip's total amount.
TOTAL_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
               "congestion_surcharge", "airport_fee", "cbd_congestion_fee"]


def fare_consistency_audit(m: DataFrame) -> DataFrame:
    """Per pickup month: clean trips whose total differs from the sum of its parts.

    Missing parts count as zero; the comparison is exact on the decimals.
    total_difference sums total minus parts over the month's trips.
    """
    parts = None
    for c in TOTAL_PARTS:
        term = F.coalesce(F.col(c), F.lit(0).cast(T.DecimalType(10, 2)))
        parts = term if parts is None else parts + term
    difference = F.col("total_amount") - parts
    return (m.groupBy(month_start("pickup_date").alias("month"))
            .agg(trip_count(),
                 F.count_if(difference != 0).cast("long").alias("mismatched_trips"),
                 F.sum(difference).cast(T.DecimalType(38, 2)).alias("total_difference"))
            .withColumn("mismatch_share", F.col("mismatched_trips") / F.col("trip_count"))
            .orderBy("month"))
