"""Staging: validate raw trips, type them, and account for what is dropped.

A raw trip is kept when eight rules hold on its raw values, before any
rounding: distance >= 0, total > 0, fare > 0, both timestamps present,
pickup before dropoff (raw microseconds), both zone ids present.  NaN fails
the numeric rules (Spark orders NaN above every number, so it is tested
explicitly).  Nothing else is filtered: odd dates, negative tips, unknown
zones and rows loaded twice all pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.numeric import double_to_money, double_to_whole
from tripyard.functions.timestamps import micros_to_date, micros_to_ntz
from tripyard.operators.lookups import BROADCAST_MAX_KEYS, broadcast_if_small
from tripyard.schemas import AMOUNT_COLUMNS, CLEAN_TRIPS, RAW_TRIPS

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def _number_ok(name: str, strict: bool) -> Column:
    c = F.col(name)
    bound = c > 0 if strict else c >= 0
    return c.isNotNull() & ~F.isnan(c) & bound


def rejection_rules() -> list[tuple[str, Column]]:
    """Rejection reasons in the order they are tested; the first failing one
    is reported.  Each entry is (reason, condition under which the row fails)."""
    return [
        ("missing_pickup", F.col(PICKUP).isNull()),
        ("missing_dropoff", F.col(DROPOFF).isNull()),
        ("missing_pickup_zone", F.col("pulocationid").isNull()),
        ("missing_dropoff_zone", F.col("dolocationid").isNull()),
        ("bad_distance", ~_number_ok("trip_distance", strict=False)),
        ("bad_fare", ~_number_ok("fare_amount", strict=True)),
        ("bad_total", ~_number_ok("total_amount", strict=True)),
        ("bad_times", ~(F.col(PICKUP) < F.col(DROPOFF))),
    ]


def is_valid_trip() -> Column:
    """True exactly when a raw row passes all eight staging rules."""
    return (F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()
            & F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()
            & _number_ok("trip_distance", strict=False)
            & _number_ok("fare_amount", strict=True)
            & _number_ok("total_amount", strict=True)
            & (F.col(PICKUP) < F.col(DROPOFF)))


def valid_trips(raw: DataFrame) -> DataFrame:
    """Raw rows that pass staging, all columns unchanged."""
    return raw.filter(is_valid_trip())


def typed_trip_columns() -> list[Column]:
    """The 21 clean columns computed from raw ones, in table order."""
    flag = F.col("store_and_fwd_flag")
    return [
        F.col("trip_id").cast("long").alias("trip_id"),
        F.col("vendorid").cast("long").alias("vendorid"),
        micros_to_ntz(PICKUP).alias(PICKUP),
        micros_to_ntz(DROPOFF).alias(DROPOFF),
        double_to_whole(F.col("passenger_count").cast("double")).alias("passenger_count"),
        double_to_money(F.col("trip_distance").cast("double"), "trip_distance").alias("trip_distance"),
        double_to_whole(F.col("ratecodeid").cast("double")).alias("ratecodeid"),
        F.when(flag == "Y", F.lit(True)).when(flag == "N", F.lit(False)).alias("store_and_fwd_flag"),
        F.col("pulocationid").cast("long").alias("pulocationid"),
        F.col("dolocationid").cast("long").alias("dolocationid"),
        F.col("payment_type").cast("long").alias("payment_type"),
        *[double_to_money(F.col(c).cast("double"), c).alias(c) for c in AMOUNT_COLUMNS],
    ]


def clean_trips(raw: DataFrame) -> DataFrame:
    """Valid raw trips typed into the 21-column staging relation.

    Filtering happens on raw values first, then the casts, so a fare of
    0.004 passes and becomes 0.00.
    """
    out = valid_trips(raw).select(*typed_trip_columns())
    return out.select(*[F.col(f.name).cast(f.dataType) for f in CLEAN_TRIPS.fields])


def _first_reason() -> Column:
    expr = None
    for reason, fails in rejection_rules():
        expr = F.when(fails, F.lit(reason)) if expr is None else expr.when(fails, F.lit(reason))
    return expr


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Raw rows staging drops, with the first rule each one breaks."""
    return (raw.select("trip_id", "filename", _first_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def rejection_summary_by_file(raw: DataFrame) -> DataFrame:
    """Per file: raw, kept and dropped rows and the dropped share."""
    kept = F.sum(F.when(is_valid_trip(), 1).otherwise(0)).cast("long")
    out = (raw.groupBy("filename")
           .agg(F.count(F.lit(1)).alias("raw_rows"), kept.alias("kept_rows")))
    return (out.withColumn("dropped_rows", F.col("raw_rows") - F.col("kept_rows"))
            .withColumn("dropped_share", F.col("dropped_rows").cast("double") / F.col("raw_rows")))


def _content_columns() -> list[str]:
    return [f.name for f in RAW_TRIPS.fields if f.name != "trip_id"]


def content_hash(raw: DataFrame) -> Column:
    """64-bit hash of every column but trip_id, equal for rows equal in content.

    NaN and -0.0 are normalised first, because grouping treats all NaNs as
    one value and -0.0 as 0.0 while their bit patterns hash differently.
    """
    parts = []
    for f in RAW_TRIPS.fields:
        if f.name == "trip_id":
            continue
        c = F.col(f.name)
        if f.dataType.typeName() == "double":
            c = F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
        parts.append(c)
    return F.xxhash64(*parts)


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Exact groups of rows equal in every column but trip_id, two or more rows.

    Spark's grouping treats null as equal to null and normalises NaN, which
    is the equality wanted here.  The count and minimum combine map-side, so
    a group holding a large share of the rows still aggregates in parallel.
    """
    return (raw.groupBy(*_content_columns())
            .agg(F.min("trip_id").alias("first_trip_id"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select("first_trip_id", "copies", "filename"))


def duplicate_candidates(raw: DataFrame) -> DataFrame:
    """Content hashes seen on more than one row: a superset of the duplicate groups."""
    return (raw.select(content_hash(raw).alias("h")).groupBy("h")
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("h"))


def duplicate_trip_content(raw: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Raw rows loaded more than once: one row per group of identical content.

    With ``candidates`` (from :func:`duplicate_candidates`, already checked to
    be small enough to broadcast), only rows whose content hash is a
    candidate are grouped on their full columns, so the wide shuffle carries
    the suspected copies instead of every row; the result is still exact,
    since equal rows always share a hash.
    """
    if candidates is None:
        return duplicate_groups(raw)
    suspects = raw.join(F.broadcast(candidates), content_hash(raw) == candidates["h"], "left_semi")
    return duplicate_groups(suspects)


def suspected_copies(raw: DataFrame, candidates: DataFrame) -> DataFrame:
    """Raw rows whose content hash is one of ``candidates`` (from :func:`duplicate_candidates`)."""
    hashes = broadcast_if_small(candidates.withColumnRenamed("h", "__hash"), BROADCAST_MAX_KEYS)
    return raw.withColumn("__hash", content_hash(raw)).join(hashes, "__hash", "left_semi").select(*raw.columns)


def double_loaded_trips(suspects: DataFrame) -> DataFrame:
    """Rows that repeat an earlier trip: of equal rows all but the one with the smallest id.

    ``suspects`` comes from :func:`suspected_copies` and is read twice, so store
    it first.  The kept ids are a grouped minimum, which combines before the
    shuffle, so copies of one trip never meet in a single task however many there are.
    """
    kept = suspects.groupBy(*_content_columns()).agg(F.min("trip_id").alias("trip_id"))
    return suspects.join(kept.select("trip_id"), "trip_id", "left_anti").select(*suspects.columns)


def out_of_month_trips(raw: DataFrame) -> DataFrame:
    """Raw trips whose pickup month differs from the month named by their file."""
    file_month = F.regexp_extract(F.col("filename"), r"(\d{4})-(\d{2})", 0)
    pickup_month = F.trunc(micros_to_date(PICKUP), "month")
    return (raw.filter(F.col(PICKUP).isNotNull())
            .select("filename", pickup_month.alias("pickup_month"),
                    F.try_to_date(F.concat(file_month, F.lit("-01")), "yyyy-MM-dd").alias("file_month"))
            .filter(F.col("file_month").isNull() | (F.col("pickup_month") != F.col("file_month")))
            .groupBy("filename", "pickup_month").agg(F.count(F.lit(1)).alias("trip_count")))
