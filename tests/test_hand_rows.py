"""Hand-computed trips: each row's expected values are worked out by hand."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tripyard.operators import marts, metrics, staging, star
from tripyard.schemas import RAW_TRIPS
from tripyard.streaming.trips import pickup_month_key


def micros(ts: str) -> int:
    t = dt.datetime.fromisoformat(ts)
    return int((t - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000


def raw_row(trip_id, pickup="2025-01-06 08:00:00", dropoff="2025-01-06 08:30:00", distance=5.0, fare=20.0,
            tip=4.0, total=25.0, flag="N", pu=1, do=2, passengers=1.0, pickup_us=None, dropoff_us=None):
    return (trip_id, 1, pickup_us if pickup_us is not None else (micros(pickup) if pickup else None),
            dropoff_us if dropoff_us is not None else (micros(dropoff) if dropoff else None),
            passengers, distance, 1.0, flag, pu, do, 1, fare, 0.0, 0.5, tip, 0.0, 1.0, total, 2.5, 0.0, None,
            "yellow_tripdata_2025-01.parquet")


@pytest.fixture()
def hand_trips(spark):
    rows = [
        raw_row(1),                                                                       # base Monday trip
        raw_row(2, "2025-01-06 10:00:59", "2025-01-06 10:01:01", distance=0.01),         # crosses a minute
        raw_row(3, "2025-01-06 10:00:01", "2025-01-06 10:00:59", distance=0.0),          # same minute
        raw_row(4, "2024-12-31 23:50:00", "2025-01-01 00:05:07"),                         # new year
        raw_row(5, "2025-03-09 02:30:00", "2025-03-09 03:10:00"),                         # spring-forward gap
        raw_row(6, fare=8.0, tip=1.0, total=10.0),
        raw_row(7, fare=0.004, total=5.0),                                                # fare rounds to 0.00
        raw_row(8, tip=-1.0),
        raw_row(9, flag="y"),
        raw_row(10, flag=None),
        raw_row(11, "2000-01-01 00:00:00", "2000-01-01 00:10:00"),
        raw_row(12, pu=999),
        raw_row(13, distance=-0.01),                                                      # dropped
        raw_row(14, fare=0.0),                                                            # dropped
        raw_row(15, total=0.0),                                                           # dropped
        raw_row(16, "2025-01-06 08:00:00", "2025-01-06 08:00:00"),                        # dropped
        raw_row(17, fare=float("nan")),                                                   # dropped
        raw_row(18, pu=None),                                                             # dropped
        raw_row(19, pickup_us=micros("2025-01-06 09:00:00") + 700_000,
                dropoff_us=micros("2025-01-06 09:00:01") + 100_000),                     # sub-seconds cut
    ]
    return spark.createDataFrame(rows, RAW_TRIPS)


def by_id(df):
    return {r["trip_id"]: r for r in df.collect()}


def test_staging_keeps_and_drops(hand_trips):
    kept = {r["trip_id"] for r in staging.valid_trips(hand_trips).collect()}
    assert kept == {1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 19}
    reasons = {r["trip_id"]: r["reason"] for r in staging.rejected_trips(hand_trips).collect()}
    assert reasons == {13: "bad_distance", 14: "bad_fare", 15: "bad_total", 16: "bad_times", 17: "bad_fare",
                       18: "missing_pickup_zone"}


def test_metrics_by_hand(hand_trips):
    m = by_id(metrics.trip_metrics(staging.clean_trips(hand_trips)))
    assert (m[1]["trip_duration_minutes"], m[1]["avg_speed_mph"], m[1]["tip_pct"]) == (30, Decimal("10.00"),
                                                                                        Decimal("0.20"))
    assert (m[2]["trip_duration_minutes"], m[2]["avg_speed_mph"]) == (1, Decimal("18.00"))
    assert (m[3]["trip_duration_minutes"], m[3]["avg_speed_mph"]) == (0, Decimal("0.00"))
    assert m[4]["trip_duration_minutes"] == 15
    assert (m[5]["trip_duration_minutes"], m[5]["avg_speed_mph"]) == (40, Decimal("7.50"))
    assert m[6]["tip_pct"] == Decimal("0.13")
    assert (m[7]["fare_amount"], m[7]["tip_pct"]) == (Decimal("0.00"), None)
    assert m[8]["tip_pct"] == Decimal("-0.05")
    assert m[9]["store_and_fwd_flag"] is None and m[10]["store_and_fwd_flag"] is None
    assert m[1]["store_and_fwd_flag"] is False
    assert m[19]["tpep_pickup_datetime"] == dt.datetime(2025, 1, 6, 9, 0, 0)
    assert m[19]["avg_speed_mph"] is not None and m[19]["trip_duration_minutes"] == 0


def test_star_keys_by_hand(hand_trips):
    clean = staging.clean_trips(hand_trips)
    fact = by_id(star.fact_trips(clean))
    assert (fact[4]["pickup_date_key"], fact[4]["dropoff_date_key"]) == (20241231, 20250101)
    assert (fact[4]["pickup_time_key"], fact[4]["dropoff_time_key"]) == (235000, 507)
    assert fact[5]["pickup_time_key"] == 23000
    dates = {r["date_key"]: r for r in star.dim_date(clean).collect()}
    assert (dates[20250106]["day_of_week"], dates[20250106]["day_type"], dates[20250106]["day_name"]) == (
        1, "Weekday", "Mon")
    assert dates[20250101]["month_name"] == "Jan"
    times = {r["time_key"]: r for r in star.dim_time(clean).collect()}
    assert times[507]["trip_time"] == "00:05:07"
    old_rule = {r["date_key"]: r["day_type"] for r in star.dim_date(clean, weekend_days=(2,)).collect()}
    assert old_rule[20250106] == "Weekend"


def test_marts_by_hand(hand_trips):
    m = metrics.trip_metrics(staging.clean_trips(hand_trips))
    weeks = {r["week_start"] for r in marts.weekly_analysis(m).collect()}
    assert dt.date(2024, 12, 30) in weeks
    dow = {r["day_of_week"]: r for r in marts.day_of_week_analysis(m).collect()}
    assert dow[2]["day_name"] == "Mon" and dow[2]["is_weekend"] is False
    parts = {r["time_of_day"] for r in marts.time_of_day_analysis(m).collect()}
    assert {"Morning", "Night"} <= parts


def test_overflowing_speed_fails(spark):
    rows = [raw_row(1, "2025-01-06 08:00:00", "2025-01-06 08:00:01", distance=28000.0)]
    m = metrics.trip_metrics(staging.clean_trips(spark.createDataFrame(rows, RAW_TRIPS)))
    with pytest.raises((PySparkException, Py4JJavaError)):
        m.collect()


def test_growth_skips_missing_year(spark):
    rows = [raw_row(1, "2022-05-01 08:00:00", "2022-05-01 08:30:00", total=100.0),
            raw_row(2, "2024-05-01 08:00:00", "2024-05-01 08:30:00", total=150.0)]
    m = metrics.trip_metrics(staging.clean_trips(spark.createDataFrame(rows, RAW_TRIPS)))
    growth = [(r["year"], r["yoy_growth"]) for r in marts.yearly_analysis(m).collect()]
    assert growth == [(2022, None), (2024, Decimal("0.5000"))]


def test_passengers_all_null_day(spark):
    rows = [raw_row(1, passengers=None), raw_row(2, passengers=None)]
    m = metrics.trip_metrics(staging.clean_trips(spark.createDataFrame(rows, RAW_TRIPS)))
    assert marts.daily_summary(m).first()["total_passengers"] is None


def test_results_do_not_depend_on_session_zone(spark, hand_trips):
    clean = staging.clean_trips(hand_trips)
    before = sorted(tuple(r) for r in star.fact_trips(clean).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        after = sorted(tuple(r) for r in star.fact_trips(staging.clean_trips(hand_trips)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_duplicate_finder_two_steps_equal_full_grouping(spark):
    base = raw_row(1)
    rows = [base, base[:0] + (2,) + base[1:],                                          # plain copy
            raw_row(3, tip=float("nan")), raw_row(4, tip=float("nan")),                # NaN equals NaN
            raw_row(5, tip=-0.0), raw_row(6, tip=0.0),                                 # -0.0 equals 0.0
            raw_row(7, flag=None), raw_row(8, flag=None), raw_row(9, flag=None),       # null equals null
            raw_row(10, pu=7), raw_row(11, pu=8)]                                      # different content
    raw = spark.createDataFrame(rows, RAW_TRIPS)
    full = sorted(tuple(r) for r in staging.duplicate_trip_content(raw).collect())
    two_step = sorted(tuple(r) for r in staging.duplicate_trip_content(
        raw, staging.duplicate_candidates(raw)).collect())
    assert full == two_step == [(1, 2, "yellow_tripdata_2025-01.parquet"), (3, 2, "yellow_tripdata_2025-01.parquet"),
                                (5, 2, "yellow_tripdata_2025-01.parquet"), (7, 3, "yellow_tripdata_2025-01.parquet")]


def test_large_whole_numbers_stay_exact(spark):
    large = 2 ** 53 + 1
    values = {f.name: 1.0 if f.dataType.typeName() == "double" else "f" if f.dataType.typeName() == "string" else large
              for f in RAW_TRIPS.fields} | {"tpep_pickup_datetime": 0, "tpep_dropoff_datetime": 10 ** 9}
    row = staging.clean_trips(spark.createDataFrame([tuple(values[f.name] for f in RAW_TRIPS.fields)], RAW_TRIPS)).first()
    assert {row[c] for c in ("trip_id", "vendorid", "pulocationid", "dolocationid", "payment_type")} == {large}


def test_staging_is_short_enough_for_the_jvm_to_compile(spark, scratch, capsys):
    spark.createDataFrame([raw_row(1)], RAW_TRIPS).write.parquet(f"{scratch}/raw")
    clean = staging.clean_trips(spark.read.schema(RAW_TRIPS).parquet(f"{scratch}/raw"))
    clean.withColumn("pickup_month", pickup_month_key().cast("string")).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) <= 8000
