"""Dimension lookups with a size-checked broadcast.

A dimension is broadcast only after a bounded count proves it small; a
larger one falls back to a shuffle join that adaptive execution may still
convert at run time.  Lookups are left joins: an unknown id keeps its trip
with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may hold and still be shipped to every executor.
BROADCAST_MAX_ROWS = 1_000_000
# The same for a relation of one long column: ids or hashes.
BROADCAST_MAX_KEYS = 4_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when the relation has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so the check itself stays
    cheap however large the relation turns out to be.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def dim_locations(zones: DataFrame) -> DataFrame:
    """The zone lookup renamed and typed as the location dimension.

    Values are copied as found: no trimming, case and accents kept, the text
    'N/A' is a value, shared zone names stay separate rows.
    """
    return zones.select(
        F.col("locationid").cast("long").alias("location_id"),
        F.col("borough").cast("string").alias("borough"),
        F.col("zone").cast("string").alias("zone_name"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def _zone_side(locations: DataFrame, key: str, names: dict[str, str]) -> DataFrame:
    cols = [F.col("location_id").alias(key)] + [F.col(src).alias(dst) for src, dst in names.items()]
    return broadcast_if_small(locations.select(*cols))


def with_pickup_zone(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach pickup_zone and pickup_borough; unknown ids give nulls."""
    side = _zone_side(locations, "pulocationid", {"zone_name": "pickup_zone", "borough": "pickup_borough"})
    return trips.join(side, "pulocationid", "left")


def with_route_boroughs(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach pickup_borough and dropoff_borough; each side may be null."""
    pick = _zone_side(locations, "pulocationid", {"borough": "pickup_borough"})
    drop = _zone_side(locations, "dolocationid", {"borough": "dropoff_borough"})
    return trips.join(pick, "pulocationid", "left").join(drop, "dolocationid", "left")


def unknown_zone_trips(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids used by clean trips that the zone table lacks, per side.

    Trips are first counted per id (combined map-side), so only one row per
    distinct id meets the anti-join.
    """
    known = broadcast_if_small(zones.select(F.col("locationid").alias("location_id")).distinct())
    sides = F.array(
        F.struct(F.lit("pickup").alias("side"), F.col("pulocationid").alias("location_id")),
        F.struct(F.lit("dropoff").alias("side"), F.col("dolocationid").alias("location_id")),
    )
    used = (clean.select(F.explode(sides).alias("s")).select("s.side", "s.location_id")
            .filter(F.col("location_id").isNotNull())
            .groupBy("side", "location_id").agg(F.count(F.lit(1)).alias("trip_count")))
    return used.join(known, "location_id", "left_anti").select("side", "location_id", "trip_count")
