"""Differences between two dated copies of the raw trips, found through digests of id ranges.

Each copy has a small tree of digests: one per 4,096 neighbouring trip ids and
one per 1,024 such ranges.  Where two copies' upper digests agree, nothing below
them is read; trips are only read in ranges that differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.lookups import broadcast_if_small
from tripyard.sinks.tables import materialize

RANGE_BITS, BRANCH_BITS = 12, 10
MAX_SPANS = 256


def _range(key: str = "trip_id") -> Column:
    return F.shiftright(key, RANGE_BITS)


def row_digest(rows: DataFrame) -> Column:
    """64-bit hash of a whole row.  Nulls are hashed by their place, NaNs are equal and so are both zeros."""
    parts, nulls = [], []
    for name, kind in sorted(rows.dtypes):
        c = F.col(name)
        if kind == "double":
            c = F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
        parts.append(c)
        nulls.append(F.col(name).isNull())
    return F.xxhash64(*parts, F.array(*nulls))


def store_digests(spark: SparkSession, copy: DataFrame, path: str) -> None:
    """Write a copy's digests: ``ranges``, one folder per branch, and ``branches`` above them."""
    def digests(rows: DataFrame, keys: list[str], digest: str, count: Column) -> DataFrame:
        return rows.groupBy(*keys).agg(F.bit_xor(digest).alias("digest"), count.alias("trips"))
    rows = copy.select(F.shiftright(_range(), BRANCH_BITS).alias("branch"), _range().alias("range"), row_digest(copy).alias("digest"))
    ranges = materialize(spark, digests(rows, ["branch", "range"], "digest", F.count("*")), f"{path}/ranges", ["branch"])
    mixed = ranges.withColumn("digest", F.xxhash64("range", "digest", "trips"))
    materialize(spark, digests(mixed, ["branch"], "digest", F.sum("trips")), f"{path}/branches")


def _unequal(earlier: DataFrame, later: DataFrame, keys: list[str]) -> DataFrame:
    content = F.struct("digest", "trips")
    sides = earlier.select(*keys, content.alias("was")).join(later.select(*keys, content.alias("now")), keys, "full_outer")
    return sides.filter(~F.col("was").eqNullSafe(F.col("now"))).select(*keys)


def differing_ranges(spark: SparkSession, earlier: str, later: str) -> DataFrame:
    """Ranges whose trips differ, from the stored digests of two copies."""
    branches = _unequal(spark.read.parquet(f"{earlier}/branches"), spark.read.parquet(f"{later}/branches"), ["branch"])
    within = broadcast_if_small(branches)
    below = [spark.read.parquet(f"{path}/ranges").join(within, "branch", "left_semi") for path in (earlier, later)]
    return _unequal(*below, ["range"])


def trips_within(trips: DataFrame, ranges: DataFrame) -> DataFrame:
    """The trips of ``ranges``.

    The ranges are also summed up as at most 256 spans of ids, a filter by which a
    scan skips the row groups of a copy that hold none of them.
    """
    low, high = ranges.agg(F.min("range"), F.max("range")).first()
    if low is None:
        return trips.limit(0)
    part = F.floor((F.col("range") - low) * MAX_SPANS / (high - low + 1))
    spans = ranges.groupBy(part.alias("part")).agg(F.min("range").alias("low"), F.max("range").alias("high")).collect()
    near = reduce(Column.__or__, (F.col("trip_id").between(s["low"] << RANGE_BITS, (s["high"] + 1 << RANGE_BITS) - 1) for s in spans))
    return trips.filter(near).withColumn("range", _range()).join(broadcast_if_small(ranges), "range", "left_semi").drop("range")


def compare_copies(earlier: DataFrame, later: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per trip id that only one copy has or whose values differ; both copies have the same columns.

    ``changed_columns`` is alphabetical, and empty for added and removed trips.
    """
    names = sorted(c for c in earlier.columns if c != "trip_id")
    was, now = (trips_within(copy, ranges).select("trip_id", F.struct(*names).alias(side)) for copy, side in ((earlier, "was"), (later, "now")))
    differs = [F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"now.{c}")), c) for c in names]
    both = F.col("was").isNotNull() & F.col("now").isNotNull()
    changed = F.when(both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return (was.join(now, "trip_id", "full_outer")
            .select("trip_id", F.when(both, "changed").when(F.col("now").isNull(), "removed").otherwise("added").alias("change"),
                    F.least("was.filename", "now.filename").alias("filename"), changed.alias("changed_columns"))
            .filter("change != 'changed' OR size(changed_columns) > 0"))
