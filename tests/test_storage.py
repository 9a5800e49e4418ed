"""Merges on partitioned Parquet, raw loading with stable ids, and streams."""

import os

import pytest
from pyspark.sql import functions as F
from tripyard.schemas import RAW_TRIPS, SOURCE_TRIP_FIELDS
from tripyard.sinks.upsert import MergeError, upsert_by_key
from tripyard.streaming import file_ingest
from tripyard.streaming import trips as stream

KEYED = "id long, month string, v int"


def _merge(spark, rows, path):
    df = spark.createDataFrame(rows, KEYED)
    return upsert_by_key(spark, df, path, "id", "p", F.col("month"))


def test_upsert_replaces_inserts_and_keeps(spark, scratch):
    path = os.path.join(scratch, "t")
    _merge(spark, [(1, "a", 1), (2, "a", 1), (3, "b", 1)], path)
    out = sorted(tuple(r) for r in _merge(spark, [(2, "a", 2), (4, "c", 2)], path).collect())
    assert out == [(1, "a", 1), (2, "a", 2), (3, "b", 1), (4, "c", 2)]
    again = sorted(tuple(r) for r in _merge(spark, [(2, "a", 2), (4, "c", 2)], path).collect())
    assert again == out


def test_upsert_moves_key_and_empties_partition(spark, scratch):
    path = os.path.join(scratch, "t")
    _merge(spark, [(1, "a", 1), (2, "b", 1)], path)
    out = _merge(spark, [(2, "c", 9)], path)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 1), (2, "c", 9)]


def test_upsert_rejects_repeated_keys_and_schema_change(spark, scratch):
    path = os.path.join(scratch, "t")
    _merge(spark, [(1, "a", 1)], path)
    with pytest.raises(MergeError):
        _merge(spark, [(5, "a", 1), (5, "b", 2)], path)
    other = spark.createDataFrame([(1, "a", "x")], "id long, month string, v string")
    with pytest.raises(MergeError):
        upsert_by_key(spark, other, path, "id", "p", F.col("month"))
    assert [tuple(r) for r in spark.read.parquet(path).select("id", "month", "v").collect()] == [(1, "a", 1)]


def _source_rows(spark, n, offset=0):
    raw = spark.range(offset, offset + n).select(
        *[(F.col("id") % 3 + 1).cast(f.dataType).alias(f.name) if f.name not in ("store_and_fwd_flag",)
          else F.lit("N").alias(f.name) for f in RAW_TRIPS.fields if f.name in SOURCE_TRIP_FIELDS])
    return raw


def _land(spark, df, landing, name):
    tmp = landing + "_w_" + name
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(landing, name))


def test_ingest_stream_restart_loads_each_file_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for i in range(3):
        _land(spark, _source_rows(spark, 10 + i, i * 100), landing, f"m{i}.parquet")
    args = dict(raw_path=os.path.join(scratch, "raw"), ranges_path=os.path.join(scratch, "ranges"),
                ledger_path=os.path.join(scratch, "ledger"), checkpoint=os.path.join(scratch, "ck"))
    file_ingest.ingest_new_files(spark, landing, max_files_per_trigger=1, **args)
    _land(spark, _source_rows(spark, 7, 900), landing, "m3.parquet")
    file_ingest.ingest_new_files(spark, landing, max_files_per_trigger=1, **args)
    counts = {r["filename"]: r["rows_loaded"] for r in
              file_ingest.loaded_rows_per_file(spark, args["raw_path"]).collect()}
    assert counts == {"m0.parquet": 10, "m1.parquet": 11, "m2.parquet": 12, "m3.parquet": 7}
    ids = [r[0] for r in spark.read.parquet(args["raw_path"]).select("trip_id").collect()]
    assert len(ids) == len(set(ids)) == 40


def test_streams_equal_batch_after_restart(spark, scratch, tables):
    from tripyard.operators import marts, metrics, staging
    from tripyard.sources.tables import read_raw_trips
    raw = read_raw_trips(spark, tables)
    src = os.path.join(scratch, "src")
    raw.repartition(4, "filename").write.parquet(src)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    hidden = os.path.join(scratch, "later")
    os.makedirs(hidden)
    for f in files[2:]:
        os.rename(os.path.join(src, f), os.path.join(hidden, f))
    clean_path, clean_ck = os.path.join(scratch, "clean"), os.path.join(scratch, "clean_ck")
    daily_path, daily_ck = os.path.join(scratch, "daily"), os.path.join(scratch, "daily_ck")
    stream.clean_trips_stream(spark, src, clean_path, clean_ck, max_files_per_trigger=1)
    stream.daily_summary_stream(spark, src, daily_path, daily_ck, max_files_per_trigger=1)
    for f in files[2:]:
        os.rename(os.path.join(hidden, f), os.path.join(src, f))
    stream.clean_trips_stream(spark, src, clean_path, clean_ck, max_files_per_trigger=1)
    stream.daily_summary_stream(spark, src, daily_path, daily_ck, max_files_per_trigger=1)
    batch_clean = staging.clean_trips(raw)
    got = stream.read_stream_table(spark, clean_path)
    assert got.count() == batch_clean.count() == got.select("trip_id").distinct().count()
    assert got.exceptAll(batch_clean).count() == 0
    daily = spark.read.parquet(daily_path)
    assert sorted(tuple(r) for r in daily.collect()) == sorted(
        tuple(r) for r in marts.daily_summary(metrics.trip_metrics(batch_clean)).collect())


def test_ingest_stream_loads_drifting_types_and_survives_a_bad_file(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, _source_rows(spark, 6), landing, "d0.parquet")
    _land(spark, _source_rows(spark, 4, 50).withColumn("passenger_count", F.col("passenger_count").cast("long"))
          .withColumnRenamed("airport_fee", "Airport_fee"), landing, "d1.parquet")
    with open(os.path.join(landing, "d2.parquet"), "w") as fh:
        fh.write("not parquet")  # made up for the test: a corrupt landed file
    args = dict(raw_path=os.path.join(scratch, "raw"), ranges_path=os.path.join(scratch, "ranges"),
                ledger_path=os.path.join(scratch, "ledger"), checkpoint=os.path.join(scratch, "ck"))
    file_ingest.ingest_new_files(spark, landing, max_files_per_trigger=2, **args)
    counts = {r["filename"]: r["rows_loaded"] for r in
              file_ingest.loaded_rows_per_file(spark, args["raw_path"]).collect()}
    assert counts == {"d0.parquet": 6, "d1.parquet": 4}
    ledger = {r["file_name"]: r["load_status"] for r in spark.read.parquet(args["ledger_path"]).collect()}
    assert ledger == {"d0.parquet": "SUCCESS", "d1.parquet": "SUCCESS", "d2.parquet": "FAILED_LOAD"}


def test_caught_up_stream_archives_every_loaded_file(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for i in range(3):
        _land(spark, _source_rows(spark, 5, i * 100), landing, f"m{i}.parquet")
    args = dict(raw_path=os.path.join(scratch, "raw"), ranges_path=os.path.join(scratch, "ranges"),
                ledger_path=os.path.join(scratch, "ledger"), checkpoint=os.path.join(scratch, "ck"),
                archive_dir=os.path.join(scratch, "archive"))
    for _ in range(2):
        file_ingest.ingest_new_files(spark, landing, max_files_per_trigger=2, **args)
        assert [f for f in os.listdir(landing) if f.endswith(".parquet") and not f.startswith(".")] == []
        assert {r["rows_loaded"] for r in spark.read.parquet(args["ledger_path"]).collect()} == {5}


def test_trip_stream_reads_its_table_alone(spark, scratch):
    from tripyard.streaming.trips import streaming_clean_trips
    rows = spark.createDataFrame([], RAW_TRIPS)
    rows.write.parquet(os.path.join(scratch, "trip_records.parquet"))
    spark.createDataFrame([tuple(None for _ in RAW_TRIPS.fields)], RAW_TRIPS).write.parquet(
        os.path.join(scratch, "trip_records_backup.parquet"))
    assert streaming_clean_trips(spark, scratch).count() == 0
