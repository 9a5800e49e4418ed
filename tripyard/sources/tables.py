"""Readers for the warehouse's input tables, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.schemas import LEDGER, RAW_TRIPS, ZONES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip table, read under its fixed raw schema."""
    return spark.read.schema(RAW_TRIPS).parquet(table_path(tables_dir, "trip_records"))


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup as loaded from the seed."""
    return spark.read.schema(ZONES).parquet(table_path(tables_dir, "zone_lookup"))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(table_path(tables_dir, "file_ledger"))


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The quoted, headed zone CSV seed; 'N/A' stays a value, not a null."""
    return (spark.read.schema(ZONES).option("header", True).option("quote", '"')
            .option("nullValue", None).option("emptyValue", "").csv(path))
