"""Repairs that reach from the raw table to the fact, zone versions and speeds, on rows made up here."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from tripyard.operators import zone_activity, zone_history
from tripyard.plans import builds, repairs
from tripyard.schemas import RAW_TRIPS
from tripyard.session import checkpoint_root

HOUR = 3_600_000_000


def _raw(spark, trips):
    """Raw rows from (trip_id, filename, fare), picked up an hour apart by fare."""
    columns = {"trip_id": F.col("id"), "filename": F.col("file"), "fare_amount": F.col("fare"),
               "tpep_pickup_datetime": F.col("fare") * HOUR, "tpep_dropoff_datetime": (F.col("fare") + 1) * HOUR,
               "store_and_fwd_flag": F.lit(None), "passenger_count": F.lit(float("nan"))}
    rows = spark.createDataFrame(trips, "id long, file string, fare double")
    return rows.select(*[columns.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in RAW_TRIPS.fields])


def _ids(spark, path):
    return {t: sorted(r[0] for r in spark.read.parquet(f"{path}/{t}").select("trip_id").collect())
            for t in ("raw_trips", "clean_trips", "fact_trips")}


def test_newest_copy_must_match_its_manifest_and_not_be_expired(spark, scratch):
    dates = [dt.date(2024, 1, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    for n, date in enumerate(dates, 1):
        builds.snapshot_tables(spark, {"t": spark.range(n)}, date, scratch, {"s": 400}, {"s": ["t"]})
    spark.range(1).write.mode("overwrite").parquet(f"{scratch}/t/snapshot_date=2025-02-01")
    assert repairs.newest_usable_copy(spark, scratch, "t", dt.date(2025, 3, 1)).count() == 2
    assert repairs.newest_usable_copy(spark, scratch, "t", dt.date(2027, 3, 1)) is None


def test_copy_with_damaged_data_is_passed_over(spark, scratch):
    rows = spark.range(5000).selectExpr("id", "uuid() AS text")
    for day in ("2025-01-01", "2025-02-01"):
        rows.coalesce(1).write.parquet(f"{scratch}/t/snapshot_date={day}")
    copies = [("full", "t", dt.date(2025, month, 1), dt.date(2026, 1, 1), 5000, False) for month in (1, 2)]
    spark.createDataFrame(copies, builds.MANIFEST).write.parquet(f"{scratch}/_manifest")
    kept = spark.read.parquet(f"{scratch}/t/snapshot_date=2025-01-01").agg(F.max("text")).first()[0]
    folder = f"{scratch}/t/snapshot_date=2025-02-01"
    name = next(n for n in os.listdir(folder) if n.endswith(".parquet"))
    # Deliberately overwrite pages in the middle; the footer with the row count stays whole.
    with open(f"{folder}/{name}", "r+b") as file:
        file.seek(4)
        file.write(b"\xff" * (os.path.getsize(f"{folder}/{name}") // 2))
    os.remove(f"{folder}/.{name}.crc")
    found = repairs.newest_usable_copy(spark, scratch, "t", dt.date(2025, 3, 1))
    assert found.agg(F.max("text")).first()[0] == kept


def test_zone_versions(spark):
    schema = "locationid long, borough string, zone string, service_zone string"
    first = spark.createDataFrame([(1, "A", "x", "s"), (2, "A", "y", None), (3, "B", "z", "s")], schema)
    second = spark.createDataFrame([(1, "A", "x2", "s"), (2, "A", "y2", "t"), (4, "B", "w", "s")], schema)
    one, two = dt.date(2023, 1, 1), dt.date(2025, 1, 1)
    history = spark.createDataFrame([], zone_history.ZONE_HISTORY)
    for zones, arrived in [(first, one), (first, one), (second, two), (second, two), (first, one)]:
        history = zone_history.take_in_zone_list(history, zones, arrived)
    got = {tuple(r)[:7] for r in history.collect()}
    assert got == {(1, "x2", "A", "s", one, None, True), (2, "y2", "A", None, one, two, False),
                   (2, "y2", "A", "t", two, None, True), (3, "z", "B", "s", one, two, False),
                   (4, "w", "B", "s", two, None, True)} and history.count() == 5
    trips = spark.createDataFrame([(1, 2, "2024-12-31 23:59:59"), (2, 2, "2025-01-01 00:00:00"),
                                   (3, 3, "2025-01-01 00:00:00"), (4, 9, "2024-01-01 00:00:00")],
                                  "trip_id long, pulocationid long, t string")
    trips = trips.withColumn("tpep_pickup_datetime", F.col("t").cast("timestamp_ntz"))
    seen = {r["trip_id"]: (r["zone_name"], r["service_zone"], r["valid_from"])
            for r in zone_history.with_zone_at_pickup(trips, history).collect()}
    assert seen == {1: ("y2", None, one), 2: ("y2", "t", two), 3: (None, None, None), 4: (None, None, None)}


@pytest.mark.parametrize("speeds,fast", [([10, 10, 30], []), ([10, 10, 31], [2]), ([0, 0, 1], [2]), ([50], []),
                                         ([1, 2, 3, 8], [3]), ([None, 5], [])])
def test_speed_outliers_compare_exactly_with_the_median(spark, speeds, fast):
    m = (spark.createDataFrame([(i, 1, 2, 1, 1, v) for i, v in enumerate(speeds)],
                               "trip_id long, pulocationid long, dolocationid long, trip_distance int, "
                               "trip_duration_minutes long, avg_speed_mph int")
         .withColumn("avg_speed_mph", F.col("avg_speed_mph").cast("decimal(10,2)")))
    got = zone_activity.zone_speed_outliers(m, zone_activity.typical_speeds(m))
    assert sorted(r["trip_id"] for r in got.collect()) == fast


def test_daily_demand_without_files_has_no_rows(spark):
    raw = _raw(spark, [])
    zones = spark.createDataFrame([(1,)], "locationid long")
    first, last = zone_activity.covered_days(raw)
    clean = repairs.staging.clean_trips(raw)
    assert (first, last) == (None, None) and zone_activity.zone_daily_demand(clean, zones, first, last).count() == 0
