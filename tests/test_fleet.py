"""Trips under way and waiting cabs against plain loops over small made-up trips."""

import datetime as dt
import random
from collections import Counter

from tripyard.operators.fleet import cab_waiting_times, trips_under_way

SCHEMA = ("trip_id long, pulocationid long, dolocationid long, tpep_pickup_datetime timestamp_ntz, "
          "tpep_dropoff_datetime timestamp_ntz")


def made_up_trips(n, days, zones, seed):
    random.seed(seed)
    start = dt.datetime(2024, 3, 9)  # daylight saving begins in New York on the 10th
    trips = []
    for i in range(n):
        pickup = start + dt.timedelta(seconds=60 * random.randrange(days * 1440))
        trips.append((i, random.randrange(zones), random.randrange(zones), pickup, pickup + dt.timedelta(seconds=random.choice((1, 600, 1800, 4000, 90_000)))))
    return trips


def waiting_by_loop(trips):
    """One queue per zone and every event in order."""
    queues, found = {}, {t[0]: (t[2], None, None) for t in trips}
    events = sorted([(t[3], 0, t[0], t[1]) for t in trips] + [(t[4], 1, t[0], t[2]) for t in trips])
    for at, is_dropoff, trip, zone in events:
        queue = queues.setdefault(zone, [])
        if is_dropoff:
            queue.append((at, trip))
            continue
        while queue and at - queue[0][0] > dt.timedelta(hours=1):
            queue.pop(0)
        if queue:
            since, cab = queue.pop(0)
            found[cab] = (zone, trip, (at - since).seconds)
    return found


def test_waiting_cabs_across_midnights(spark):
    for n, days, zones in ((3000, 4, 3), (400, 9, 2), (1, 1, 1)):
        trips = made_up_trips(n, days, zones, n)
        found = cab_waiting_times(spark.createDataFrame(trips, SCHEMA)).collect()
        assert len(found) == n
        assert {r[0]: tuple(r)[1:] for r in found} == waiting_by_loop(trips)
    assert cab_waiting_times(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trips_under_way_equal_a_count_per_minute(spark):
    trips = made_up_trips(300, 6, 3, 1)
    first, last = dt.date(2024, 3, 10), dt.date(2024, 3, 12)
    expected = Counter()
    for *_, pickup, dropoff in trips:
        minute = pickup.replace(second=0)
        while minute <= dropoff:
            if first <= minute.date() <= last:
                expected[minute] += 1
            minute += dt.timedelta(minutes=1)
    df = spark.createDataFrame(trips, SCHEMA)
    assert {r["minute"]: r["trips_under_way"] for r in trips_under_way(df, first, last).collect()} == dict(expected)
    assert trips_under_way(df, None, None).count() == 0
    assert trips_under_way(df.limit(0), first, last).count() == 0
