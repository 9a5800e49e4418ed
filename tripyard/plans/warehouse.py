"""Warehouse build jobs over the input tables, each writing under a fresh
folder in the cluster's shared checkpoint location."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import lookups
from tripyard.plans import builds
from tripyard.session import scratch_path
from tripyard.sources.tables import read_ledger, read_raw_trips, read_zones

SNAPSHOT_DATE = _dt.date(2026, 3, 1)


def _stored_clean(spark: SparkSession, tables_dir: str, warehouse: str) -> DataFrame:
    return builds.build_clean_trips(spark, read_raw_trips(spark, tables_dir), f"{warehouse}/clean_trips")


def build_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_clean(spark, tables_dir, scratch_path(spark, "warehouse"))


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = scratch_path(spark, "warehouse")
    clean = _stored_clean(spark, tables_dir, warehouse)
    return builds.build_star_schema(spark, clean, read_zones(spark, tables_dir), warehouse)


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = scratch_path(spark, "warehouse")
    clean = _stored_clean(spark, tables_dir, warehouse)
    return builds.build_marts(spark, clean, lookups.dim_locations(read_zones(spark, tables_dir)))


def build_zone_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed, staging and location dimension, each written and tested."""
    return builds.build_zone_dimension(spark, read_zones(spark, tables_dir), scratch_path(spark, "warehouse"))


def snapshot_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = scratch_path(spark, "warehouse")
    zones = read_zones(spark, tables_dir)
    clean = _stored_clean(spark, tables_dir, warehouse)
    fact = builds.build_star_schema(spark, clean, zones, warehouse)
    tables = {
        "raw_trips": read_raw_trips(spark, tables_dir),
        "file_ledger": read_ledger(spark, tables_dir),
        "zone_seed": zones,
        "clean_trips": clean,
        "dim_date": spark.read.parquet(f"{warehouse}/dim_date"),
        "dim_time": spark.read.parquet(f"{warehouse}/dim_time"),
        "dim_locations": spark.read.parquet(f"{warehouse}/dim_locations"),
        "fact_trips": fact,
    }
    return builds.snapshot_tables(spark, tables, SNAPSHOT_DATE, f"{warehouse}/snapshots")

