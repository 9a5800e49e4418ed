"""Column schemas of every stored layer.

Raw trips keep the types of the landed files; from staging on the types are
fixed here and a stored table whose schema differs is an error.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

# The ten money columns of a trip, in table order.
AMOUNT_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
    "airport_fee", "cbd_congestion_fee",
]

RAW_TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("vendorid", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.LongType()),
    T.StructField("tpep_dropoff_datetime", T.LongType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("ratecodeid", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("pulocationid", T.LongType()),
    T.StructField("dolocationid", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in AMOUNT_COLUMNS],
    T.StructField("filename", T.StringType()),
])

# Trip fields as they appear in a landed monthly file (no id, no file name).
SOURCE_TRIP_FIELDS = [f.name for f in RAW_TRIPS.fields if f.name not in ("trip_id", "filename")]

CLEAN_TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("vendorid", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", MONEY),
    T.StructField("ratecodeid", T.LongType()),
    T.StructField("store_and_fwd_flag", T.BooleanType()),
    T.StructField("pulocationid", T.LongType()),
    T.StructField("dolocationid", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    *[T.StructField(c, MONEY) for c in AMOUNT_COLUMNS],
])

FACT_TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("pickup_date_key", T.IntegerType()),
    T.StructField("pickup_time_key", T.IntegerType()),
    T.StructField("dropoff_date_key", T.IntegerType()),
    T.StructField("dropoff_time_key", T.IntegerType()),
    T.StructField("pickup_location_id", T.LongType()),
    T.StructField("dropoff_location_id", T.LongType()),
    T.StructField("trip_distance", MONEY),
    T.StructField("fare_amount", MONEY),
    T.StructField("tip_amount", MONEY),
    T.StructField("total_amount", MONEY),
    T.StructField("passenger_count", T.LongType()),
])

ZONES = T.StructType([
    T.StructField("locationid", T.LongType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("file_url", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("load_status", T.StringType()),
    T.StructField("load_timestamp", T.TimestampType()),
])

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

INFERRED_COLUMNS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("order_id", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("nullable", T.BooleanType()),
])

# Ledger states a file moves through.
SCRAPED, STAGED, FAILED_STAGE, FAILED_LOAD, SUCCESS = (
    "SCRAPED", "STAGED", "FAILED_STAGE", "FAILED_LOAD", "SUCCESS")
