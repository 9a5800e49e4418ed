"""How the fleet is used: trips under way at each minute, and how long cabs wait between trips."""

from __future__ import annotations

import datetime as _dt
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.timestamps import epoch_minutes, epoch_seconds, micros_to_ntz
from tripyard.operators.lookups import broadcast_if_small

MINUTES_A_DAY, SECONDS_A_DAY = 1_440, 86_400


def trips_under_way(clean: DataFrame, first: _dt.date | None, last: _dt.date | None) -> DataFrame:
    """Trips under way in each minute from ``first`` to ``last``, both their minutes at the ends included.

    Trips only add one at their first minute and take one away after their last;
    these changes are summed per minute before they move.  The count at a minute
    is the sum of all changes so far: within the day in one window per day, and over
    earlier days in a window of one row per day.  Minutes without trips have no
    row, and without a calendar there are none.
    """
    calendar = clean.sparkSession.range(1).select(
        F.explode(F.sequence(F.unix_date(F.lit(first).cast("date")), F.unix_date(F.lit(last).cast("date")))).alias("day"))
    opening = F.unix_date(F.lit(first).cast("date")).cast("long") * MINUTES_A_DAY
    closing = (F.unix_date(F.lit(last).cast("date")).cast("long") + 1) * MINUTES_A_DAY - 1
    inside = clean.select(F.greatest(epoch_minutes("tpep_pickup_datetime"), opening).alias("start"),
                          F.least(epoch_minutes("tpep_dropoff_datetime"), closing).alias("stop")).filter("start <= stop")
    changes = (inside.selectExpr("inline(array(struct(start AS minute, 1 AS change), struct(stop + 1 AS minute, -1 AS change)))")
               .groupBy("minute").agg(F.sum("change").alias("change")))
    minutes = (calendar.select("day", F.explode(F.sequence(F.lit(0), F.lit(MINUTES_A_DAY - 1))).alias("of_day"))
               .select("day", (F.col("day").cast("long") * MINUTES_A_DAY + F.col("of_day")).alias("minute"))
               .join(changes, "minute", "left").na.fill(0, ["change"]))
    by_day = (changes.groupBy(F.floor(F.col("minute") / MINUTES_A_DAY).alias("day")).agg(F.sum("change").alias("change"))
              .join(calendar, "day", "right").na.fill(0, ["change"]))
    before = F.sum("change").over(Window.orderBy("day")) - F.col("change")
    at_midnight = broadcast_if_small(by_day.select(F.col("day").cast("int").alias("day"), before.alias("at_midnight")))
    so_far = F.sum("change").over(Window.partitionBy("day").orderBy("minute"))
    return (minutes.withColumn("so_far", so_far).join(at_midnight, "day")
            .select(micros_to_ntz(F.col("minute") * 60_000_000).alias("minute"),
                    (F.col("so_far") + F.col("at_midnight")).alias("trips_under_way"))
            .filter("trips_under_way > 0"))


# Events of a zone's day, in the order they count at the same second.
CARRIED, EARLIER_DROPOFF, PICKUP, DROPOFF = range(4)
EVENTS = "zone long, day long, at long, kind int, trip_id long"
LONGEST_WAIT = 3_600


def zone_events(clean: DataFrame) -> DataFrame:
    """Every pickup and dropoff in its zone's day; dropoffs of the last hour go to the next day as well."""
    def event(zone: str, time: str, kind: int, later: int = 0):
        at = epoch_seconds(time)
        return F.struct(F.col(zone).alias("zone"), (F.floor(at / SECONDS_A_DAY) + later).alias("day"), at.alias("at"),
                        F.lit(kind).alias("kind"), F.col("trip_id"))
    pickup, dropoff = "tpep_pickup_datetime", "tpep_dropoff_datetime"
    late = F.pmod(epoch_seconds(dropoff), F.lit(SECONDS_A_DAY)) >= SECONDS_A_DAY - LONGEST_WAIT
    return clean.select(F.explode(F.array_compact(F.array(
        event("pulocationid", pickup, PICKUP), event("dolocationid", dropoff, DROPOFF),
        F.when(late, event("dolocationid", dropoff, EARLIER_DROPOFF, 1))))).alias("e")).select("e.*")


def waiting_after(day: Iterable[tuple]) -> tuple[int, int, int]:
    """How many cabs wait after a day, as a function of how many waited before it.

    Every event adds a cab, takes one or drops those that waited too long, so the
    function is always ``min(max(waiting + change, least), most)``.
    """
    recent, change, least, most, opened = deque(), 0, 0, 1 << 62, False
    for _, _, at, kind, _ in day:
        if kind == EARLIER_DROPOFF:
            recent.append(at)
            continue
        if not opened:
            most, opened = len(recent), True
        if kind == PICKUP:
            while recent and recent[0] < at - LONGEST_WAIT:
                recent.popleft()
            most = min(most, len(recent))
            change, least, most = change - 1, max(min(least, most) - 1, 0), max(most - 1, 0)
        else:
            recent.append(at)
            change, least, most = change + 1, least + 1, most + 1
    return change, least, most if opened else len(recent)


def match_day(day: Iterable[tuple]) -> Iterator[tuple]:
    """``(trip_id, zone, next_trip_id, waiting_seconds)`` per cab that is taken or leaves on this day.

    Cabs of the last hour that still wait are left to the next day.
    """
    waiting, carried = deque(), 0
    for zone, number, at, kind, trip in day:
        if kind == CARRIED:
            carried = trip
        elif kind == EARLIER_DROPOFF:
            waiting.append((at, trip))
            if len(waiting) > carried:
                waiting.popleft()
        elif kind == DROPOFF:
            waiting.append((at, trip))
        else:
            while waiting and waiting[0][0] < at - LONGEST_WAIT:
                yield waiting.popleft()[1], zone, None, None
            if waiting:
                since, cab = waiting.popleft()
                yield cab, zone, trip, at - since
    for since, cab in waiting:
        if since < (number + 1) * SECONDS_A_DAY - LONGEST_WAIT:
            yield cab, zone, None, None


def _days(events: DataFrame, per_day, schema: str) -> DataFrame:
    """Run ``per_day`` over the events of each zone's day, in order.  Only a batch of rows is held at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = (row for _, day in groupby(rows, key=lambda row: row[:2]) for row in per_day(day))
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), kinds)], names)
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [pa.int64()] * len(names)
    return (events.select("zone", "day", "at", "kind", "trip_id").repartition("zone", "day")
            .sortWithinPartitions("zone", "day", "at", "kind", "trip_id").mapInArrow(run, schema))


def cabs_waiting_at_midnight(events: DataFrame) -> DataFrame:
    """Per zone and day how many cabs wait when it begins, as an event of that day."""
    def effect(day: Iterator[tuple]) -> Iterator[tuple]:
        first = next(day)
        yield *first[:2], *waiting_after([first, *day])

    def carry(days: pa.Table) -> pa.Table:
        waiting, carried = 0, []
        days = days.sort_by("day")
        for change, least, most in zip(*(days[c].to_pylist() for c in ("change", "least", "most"))):
            carried.append(waiting)
            waiting = min(max(waiting + change, least), most)
        return pa.table({"zone": days["zone"], "day": days["day"], "at": [-1 << 62] * len(days),
                         "kind": pa.array([CARRIED] * len(days), pa.int32()), "trip_id": carried})
    effects = _days(events, effect, "zone long, day long, change long, least long, most long")
    return effects.groupBy("zone").applyInArrow(carry, EVENTS).filter("trip_id > 0")


def cab_waiting_times(clean: DataFrame) -> DataFrame:
    """Which trip takes the cab of each finished one, and after how many seconds; null if none does within an hour.

    Cabs queue by zone.  A pickup takes the cab that has waited longest among those
    dropped off before it; equal times go by trip id.  A zone's days are worked through
    side by side: a first pass finds how each day changes the number of waiting
    cabs, which gives the number at each midnight, and a second one pairs the trips.
    """
    events = zone_events(clean)
    return _days(events.unionByName(cabs_waiting_at_midnight(events)), match_day,
                 "trip_id long, dolocationid long, next_trip_id long, waiting_seconds long")
