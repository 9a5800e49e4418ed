"""Versions of taxi zones over time, and the version that held at a trip's pickup."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.lookups import broadcast_if_small

ZONE_HISTORY = ("location_id long, zone_name string, borough string, service_zone string, valid_from date, "
                "valid_to date, is_current boolean, listed_on date")


def take_in_zone_list(history: DataFrame, zones: DataFrame, arrived: _dt.date) -> DataFrame:
    """The history after a zone list that arrived on a date.

    A new borough or service zone ends the zone's current version and starts
    another; a new name is a correction and goes into all versions.  A zone no
    longer listed ends, a new or returning one starts.  ``valid_to`` is the
    first day a version no longer holds.  ``listed_on`` is the last list that
    named the version; a list older than one already taken in changes nothing,
    and neither does the same list again.
    """
    latest = history.agg(F.max(F.greatest("listed_on", "valid_to"))).first()[0]
    if latest and arrived < latest:
        return history
    day = F.lit(arrived).cast("date")
    listed = zones.select(F.col("locationid").cast("long").alias("location_id"), F.col("zone").alias("__name"),
                          F.col("borough").alias("__borough"), F.col("service_zone").alias("__service_zone"),
                          F.lit(True).alias("__listed"))
    same = (F.col("is_current") & F.col("__listed").isNotNull() & F.col("borough").eqNullSafe(F.col("__borough"))
            & F.col("service_zone").eqNullSafe(F.col("__service_zone")))
    met = history.join(listed, "location_id", "left").withColumn("__same", same)
    ends = F.col("is_current") & ~F.col("__same")
    kept = met.select(
        "location_id", F.when(F.col("__listed"), F.col("__name")).otherwise(F.col("zone_name")).alias("zone_name"),
        "borough", "service_zone", "valid_from", F.when(ends, day).otherwise(F.col("valid_to")).alias("valid_to"),
        F.col("__same").alias("is_current"), F.when(F.col("__same"), day).otherwise(F.col("listed_on")).alias("listed_on"))
    started = (listed.join(met.filter("__same").select("location_id"), "location_id", "left_anti")
               .select("location_id", F.col("__name").alias("zone_name"), F.col("__borough").alias("borough"),
                       F.col("__service_zone").alias("service_zone"), day.alias("valid_from"),
                       F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
                       day.alias("listed_on")))
    # A version replaced on the day it started never held.
    return kept.filter("valid_to IS NULL OR valid_to > valid_from").unionByName(started)


def with_zone_at_pickup(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Each trip with the version of its pickup zone that held on the pickup date, nulls where none did."""
    versions = broadcast_if_small(history.select("location_id", "zone_name", "borough", "service_zone",
                                                 "valid_from", "valid_to"))
    day = F.to_date("tpep_pickup_datetime")
    held = ((F.col("pulocationid") == F.col("location_id")) & (day >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (day < F.col("valid_to"))))
    return (clean.select("trip_id", "pulocationid", "tpep_pickup_datetime").join(versions, held, "left")
            .select("trip_id", "pulocationid", "zone_name", "borough", "service_zone", "valid_from"))
