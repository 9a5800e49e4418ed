"""Dates on which a zone's daily demand lastingly moved to another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SHORTEST = 28
PENALTY = 3.0


def best_cuts(values: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where to cut a series so that squared distances to the segments' means plus penalties are least.

    Exact, from the end backwards: the best way to cut what begins at a day is its
    first segment and the best way to cut the rest.  Costs that differ only by
    rounding are ties; then fewer cuts win, then the earlier first cut.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    sums, squares = (np.concatenate([[0.0], np.cumsum(values.astype(float) ** power)]) for power in (1, 2))
    per_cut = penalty * np.log(n) * np.mean(np.diff(values.astype(float)) ** 2) / 2
    tie = 1e-9 * (1 + squares[-1])
    cost, cuts, first = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -per_cut  # the last segment ends without a cut
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + per_cut + cost[ends]
        tied = ends[total <= total.min() + tie]
        number = np.where(tied == n, 0, cuts[tied] + 1)
        end = tied[number.argmin()]
        cost[start], cuts[start], first[start] = total[end - start - shortest], number.min(), end
    found, at = [], first[0]
    while at < n:
        found.append(int(at))
        at = first[at]
    return found


def demand_level_shifts(demand: DataFrame) -> DataFrame:
    """One row per zone and level: its first and last day and the mean pickups between.

    ``demand`` has location_id, day and pickups for every day of one calendar, so a
    zone's group is as long as the calendar, whatever its traffic.
    """
    def levels(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        pickups, dates = days["pickups"].to_numpy(), days["day"].to_list()
        edges = [0, *best_cuts(pickups), len(days)]
        return pd.DataFrame([(days["location_id"].iloc[0], dates[a], dates[b - 1], float(pickups[a:b].mean())) for a, b in zip(edges, edges[1:])],
                            columns=["location_id", "start_day", "end_day", "mean_pickups"])
    return (demand.select("location_id", "day", "pickups").groupBy("location_id")
            .applyInPandas(levels, "location_id long, start_day date, end_day date, mean_pickups double"))
