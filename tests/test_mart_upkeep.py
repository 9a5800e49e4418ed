"""Marts kept by deliveries equal marts built from all remaining trips."""

from helpers import canon
from pyspark.sql import functions as F

from tripyard.operators import lookups, marts, metrics, staging
from tripyard.plans.mart_upkeep import take_delivery
from tripyard.sources.tables import read_raw_trips, read_zones


def test_each_delivery_equals_a_rebuild(spark, odd_tables, scratch):
    raw, locations = read_raw_trips(spark, odd_tables), lookups.dim_locations(read_zones(spark, odd_tables))
    names = sorted(r["filename"] for r in raw.select("filename").distinct().collect())
    first, late, changed, gone = names[:-2], names[-2:], names[1:4], names[5:7]
    corrected = raw.filter(F.col("pulocationid") % 3 != 0)
    held = raw.filter(F.col("filename").isin(*first))
    deliveries = [
        (first, raw, held),
        (late, raw, raw),
        (changed, corrected, raw.filter(~F.col("filename").isin(*changed) | (F.col("pulocationid") % 3 != 0))),
        (gone, raw.limit(0), raw.filter(~F.col("filename").isin(*gone) & (~F.col("filename").isin(*changed) | (F.col("pulocationid") % 3 != 0)))),
    ]
    for files, rows, left in [*deliveries, deliveries[-1]]:
        kept = take_delivery(spark, scratch, files, rows, locations)
        m = metrics.trip_metrics(staging.clean_trips(left)).select(*marts.MART_INPUTS).cache()
        for name, build in marts.PUBLISHED_MARTS.items():
            wanted = build(m, locations)
            assert kept[name].dtypes == wanted.dtypes, name
            assert canon(kept[name].collect()) == canon(wanted.collect()), name
        m.unpersist()


def test_marts_without_any_trip(spark, tables, scratch):
    raw, locations = read_raw_trips(spark, tables), lookups.dim_locations(read_zones(spark, tables))
    kept = take_delivery(spark, scratch, ["never.parquet"], raw, locations)
    assert {name: mart.count() for name, mart in kept.items()} == dict.fromkeys(marts.PUBLISHED_MARTS, 0)
