"""Drift of files and shifts of demand against exact calculations on made-up values."""

import datetime as dt
import random

import numpy as np

from tripyard.operators import file_drift, level_shifts
from tripyard.schemas import RAW_TRIPS


def test_drift_is_close_to_the_exact_distance(spark, scratch):
    random.seed(8)
    draw = {"a": lambda: random.choice([0.0, 2.5, 2.5, random.gauss(10, 4)]), "b": lambda: random.choice([0.0, 2.5, random.gauss(10, 4)]),
            "c": lambda: random.choice([None, float("nan")]), "d": lambda: random.choice([None, 250.0, random.gauss(1000, 400)])}
    values = {name: [one() for _ in range(4000)] for name, one in draw.items()}
    blank = dict.fromkeys(f.name for f in RAW_TRIPS.fields)
    for files in ("ab", "cd"):  # the second delivery reads no trips of the first
        rows = [tuple({**blank, "trip_id": i, "filename": name, "fare_amount": v}.values()) for name in files for i, v in enumerate(values[name])]
        summaries = file_drift.store_summaries(spark, spark.createDataFrame(rows, RAW_TRIPS), f"{scratch}/summaries")
    found = {r["filename"]: r for r in file_drift.drift_report(summaries).collect() if r["column_name"] == "fare_amount"}
    present = {name: np.sort([v for v in own if v is not None and v == v]) for name, own in values.items()}
    assert set(found) == set("bcd")
    for name, row in found.items():
        before = np.sort(np.concatenate([present[other] for other in "abcd" if other < name]))
        own, points = present[name], np.concatenate([present[name], before])
        assert (row["file_values"], row["file_missing"]) == (len(own), 4000 - len(own))
        assert (row["earlier_values"], row["earlier_missing"]) == (len(before), 4000 * "abcd".index(name) - len(before))
        if not len(own):
            assert row["distance"] is None
            continue
        exact = np.abs(np.searchsorted(own, points, "right") / len(own) - np.searchsorted(before, points, "right") / len(before)).max()
        assert abs(row["distance"] - exact) <= 0.02
    others = file_drift.drift_report(summaries).filter("column_name = 'extra'").collect()
    assert {(r["file_values"], r["distance"]) for r in others} == {(0, None)}


def every_way(n, shortest, start=0):
    yield []
    for cut in range(start + shortest, n - shortest + 1):
        for rest in every_way(n, shortest, cut):
            yield [cut, *rest]


def test_cuts_are_the_best_of_all():
    random.seed(9)
    for _ in range(60):
        n = random.randint(3, 13)
        values = np.array([random.choice([0, 1, 9]) if random.random() < 0.3 else 5 * (i > n / 2) for i in range(n)])
        per_cut = 0.4 * np.log(n) * np.mean(np.diff(values.astype(float)) ** 2) / 2

        def cost(cuts):
            edges = [0, *cuts, n]
            return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + per_cut * len(cuts)
        best = min((round(cost(cuts), 6), len(cuts), cuts) for cuts in every_way(n, 2))
        assert level_shifts.best_cuts(values, 2, 0.4) == best[2]


def test_levels_cover_the_calendar(spark):
    start = dt.date(2024, 1, 1)
    days = [(zone, start + dt.timedelta(i), 0 if zone == 1 else 10 + i % 3 + 40 * (i >= 60)) for zone in (1, 2) for i in range(150)]
    days += [(3, start + dt.timedelta(i), 100 * (i > 20)) for i in range(40)]
    found = level_shifts.demand_level_shifts(spark.createDataFrame(days, "location_id long, day date, pickups long")).collect()
    spans = {(r["location_id"], (r["start_day"] - start).days, (r["end_day"] - start).days) for r in found}
    assert spans == {(1, 0, 149), (2, 0, 59), (2, 60, 149), (3, 0, 39)}
