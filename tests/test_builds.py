"""Warehouse builds: zone dimension tests, snapshots, staging build reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripyard.operators import staging
from tripyard.plans import builds
from tripyard.sinks.upsert import MergeError
from tripyard.sources.tables import read_ledger, read_raw_trips, read_zones


def test_zone_build_publishes_and_reruns(spark, tables, scratch):
    zones = read_zones(spark, tables)
    first = sorted(tuple(r) for r in builds.build_zone_dimension(spark, zones, scratch).collect())
    again = sorted(tuple(r) for r in builds.build_zone_dimension(spark, zones, scratch).collect())
    assert first == again and len(first) == 265
    assert ("N/A" in {r[1] for r in first})


def test_zone_build_stops_on_failed_tests(spark, tables, scratch):
    zones = read_zones(spark, tables).withColumn(
        "borough", F.when(F.col("locationid") == 1, F.lit("Atlantis")).otherwise(F.col("borough")))
    with pytest.raises(MergeError):
        builds.build_zone_dimension(spark, zones, scratch)


def test_clean_build_rerun_changes_nothing(spark, tables, scratch):
    raw = read_raw_trips(spark, tables)
    path = os.path.join(scratch, "clean")
    first = sorted(tuple(r) for r in builds.build_clean_trips(spark, raw, path).collect())
    second = sorted(tuple(r) for r in builds.build_clean_trips(spark, raw, path).collect())
    assert first == second == sorted(tuple(r) for r in staging.clean_trips(raw).collect())


def test_clean_build_in_two_runs_equals_one(spark, tables, scratch):
    raw = read_raw_trips(spark, tables)
    files = sorted(r[0] for r in raw.select("filename").distinct().collect())
    path = os.path.join(scratch, "clean")
    builds.build_clean_trips(spark, raw.filter(F.col("filename").isin(*files[:10])), path)
    both = builds.build_clean_trips(spark, raw.filter(~F.col("filename").isin(*files[:10])), path)
    assert sorted(tuple(r) for r in both.collect()) == sorted(tuple(r) for r in staging.clean_trips(raw).collect())


def test_snapshots_copy_rows_and_list_expiry(spark, tables, scratch):
    as_of = dt.date(2026, 3, 1)
    zones, ledger = read_zones(spark, tables), read_ledger(spark, tables)
    manifest = builds.snapshot_tables(spark, {"zone_seed": zones, "file_ledger": ledger}, as_of, scratch,
                                      scopes={"full": 180, "final": 90},
                                      scope_tables={"full": ["zone_seed", "file_ledger"], "final": ["zone_seed"]})
    rows = {(r["scope"], r["table_name"]): r for r in manifest.collect()}
    assert set(rows) == {("full", "zone_seed"), ("full", "file_ledger"), ("final", "zone_seed")}
    assert rows[("final", "zone_seed")]["expires_on"] == dt.date(2026, 5, 30)
    assert rows[("full", "file_ledger")]["rows_copied"] == ledger.count()
    copy = spark.read.parquet(os.path.join(scratch, "zone_seed", "snapshot_date=2026-03-01"))
    assert copy.exceptAll(zones).count() == 0 and zones.exceptAll(copy).count() == 0
    # After 90 days the longer scope still needs the copy that both share.
    assert builds.expired_snapshots(manifest, dt.date(2026, 6, 1)).count() == 0
    expired = builds.expired_snapshots(manifest, dt.date(2026, 9, 1)).collect()
    assert {(r["scope"], r["table_name"]) for r in expired} == set(rows)


def test_zone_csv_reader_keeps_text_values(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w", newline="") as fh:
        # Made-up zones in the seed's quoted, headed CSV form with CRLF line ends.
        fh.write('"LocationID","Borough","Zone","service_zone"\r\n'
                 '1,"Airfield","Westfield, North","Airfield"\r\n'
                 '264,"Unknown","N/A","N/A"\r\n'
                 '265,"N/A","Outside","N/A"\r\n')
    from tripyard.sources.tables import read_zone_csv
    rows = [tuple(r) for r in read_zone_csv(spark, path).orderBy("locationid").collect()]
    assert rows == [(1, "Airfield", "Westfield, North", "Airfield"), (264, "Unknown", "N/A", "N/A"),
                    (265, "N/A", "Outside", "N/A")]


def test_marts_are_published_with_their_row_counts(spark, tables):
    from tripyard.operators import lookups, marts, metrics
    clean = staging.clean_trips(read_raw_trips(spark, tables))
    locations = lookups.dim_locations(read_zones(spark, tables))
    counts = {r["mart_name"]: r["row_count"] for r in builds.build_marts(spark, clean, locations).collect()}
    assert list(counts) == list(marts.PUBLISHED_MARTS)
    m = metrics.trip_metrics(clean)
    for name, build in marts.PUBLISHED_MARTS.items():
        assert spark.table(name).count() == counts[name] == build(m, locations).count()


def test_star_schema_reports_unknown_locations(spark, tables, scratch, caplog):
    clean = staging.clean_trips(read_raw_trips(spark, tables)).where("trip_id % 50 = 0")
    rows = clean.count()
    zones = read_zones(spark, tables)
    absent = clean.first()["pulocationid"]
    fact = builds.build_star_schema(spark, clean, zones.where(F.col("locationid") != absent), scratch)
    assert fact.count() == rows > 0
    unknown = fact.join(zones.where(F.col("locationid") != absent), F.col("pickup_location_id") == F.col("locationid"), "left_anti")
    assert f"{unknown.count()} fact rows have a pickup_location_id that the location dimension lacks" in caplog.text


def test_incremental_staging_and_fact_equal_full_build(spark, tables, scratch):
    from tripyard.operators import star
    raw = read_raw_trips(spark, tables)
    files = sorted(r[0] for r in raw.select("filename").distinct().collect())
    raw_path = os.path.join(scratch, "raw")
    raw.write.partitionBy("filename").parquet(raw_path)
    stored_raw = spark.read.schema(raw.schema).parquet(raw_path)
    zones = read_zones(spark, tables)
    warehouse = os.path.join(scratch, "wh")
    clean_path = os.path.join(warehouse, "clean")
    clean = builds.build_clean_trips(spark, stored_raw, clean_path, files[:20])
    builds.build_star_schema(spark, clean, zones, warehouse)
    clean = builds.build_clean_trips(spark, stored_raw, clean_path, files[20:])
    changed = staging.clean_trips(stored_raw.filter(F.col("filename").isin(*files[20:])))
    fact = builds.build_star_schema(spark, clean, zones, warehouse, changed)
    full_clean = staging.clean_trips(raw)
    assert sorted(tuple(r) for r in clean.collect()) == sorted(tuple(r) for r in full_clean.collect())
    assert sorted(tuple(r) for r in fact.collect()) == sorted(tuple(r) for r in star.fact_trips(full_clean).collect())
