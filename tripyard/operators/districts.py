"""Districts: groups of zones that most trips stay within.

Spark reduces all trips to one row per pair of zones.  A grouping is then improved
by modularity: the share of trips that stay in their district, less the share that
would stay if the same pickups and dropoffs met at random.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_GAIN = 1e-11


def modularity(links: np.ndarray, group: np.ndarray) -> float:
    """``links[i, j]`` is the number of trips from i to j; ``group[i]`` is i's district."""
    member = (group[:, None] == np.unique(group)).astype(float)
    inside = np.diag(member.T @ links @ member)
    ends = member.T @ (links.sum(0) + links.sum(1))
    return float((inside / links.sum() - (ends / (2 * links.sum())) ** 2).sum())


def improve(links: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The grouping after all moves of a zone and merges of two districts that raise modularity.

    Zones move until none gains by it.  Then the two districts that gain most are
    merged, and zones may move again.  Each step raises modularity, so this ends.
    """
    total = links.sum()
    both = links + links.T
    ends = both.sum(0)
    np.fill_diagonal(both, 0)
    n = len(group)
    group = np.unique(group, return_inverse=True)[1]
    while True:
        moved = False
        for zone in range(n):
            own = group[zone]
            districts = np.bincount(group, ends, n)
            districts[own] -= ends[zone]
            # An empty district gains nothing, so a zone that fits nowhere gets one of its own.
            gain = np.bincount(group, both[zone], n) / total - ends[zone] * districts / (2 * total ** 2)
            gain[np.bincount(np.delete(group, zone), minlength=n) == 0] = 0
            best = int(gain.argmax())
            if gain[best] > gain[own] + LEAST_GAIN:
                group[zone], moved = best, True
        if moved:
            continue
        member = (group[:, None] == np.arange(n)).astype(float)
        size = member.T @ ends
        gain = member.T @ both @ member / total - np.outer(size, size) / (2 * total ** 2)
        np.fill_diagonal(gain, 0)
        one, other = np.unravel_index(gain.argmax(), gain.shape)
        if gain[one, other] <= LEAST_GAIN:
            return group
        group[group == one] = other


def zone_districts(flows: DataFrame, locations: DataFrame) -> DataFrame:
    """``(location_id, district_id)`` for every zone id in ``flows``; a district is named by its smallest id.

    ``flows`` has ``trip_count`` per ``pulocationid`` and ``dolocationid``;
    pairs without one of the ids are left out.  No single move or merge can improve the
    result, and it is at least as good as grouping by the boroughs of
    ``locations``, where ids that it lacks form one group.

    One task holds the pairs of zones, at most the square of the zone list's few
    hundred ids however many trips there are.
    """
    boroughs = locations.groupBy("location_id").agg(F.coalesce(F.min("borough"), F.lit("")).alias("borough"))
    pairs = (flows.where("pulocationid is not null and dolocationid is not null")
             .select(F.col("pulocationid").alias("one"), F.col("dolocationid").alias("other"), "trip_count")
             .join(boroughs.select(F.col("location_id").alias("one"), F.col("borough").alias("one_borough")), "one", "left")
             .join(boroughs.select(F.col("location_id").alias("other"), F.col("borough").alias("other_borough")), "other", "left"))

    def group(found: pd.DataFrame) -> pd.DataFrame:
        ids, at = np.unique(np.r_[found["one"], found["other"]], return_inverse=True)
        links = np.zeros((len(ids), len(ids)))
        np.add.at(links, (at[:len(found)], at[len(found):]), found["trip_count"])
        borough = np.empty(len(ids), np.int64)
        borough[at] = pd.factorize(pd.concat([found["one_borough"], found["other_borough"]]))[0]
        best = max((improve(links, start) for start in (borough, np.arange(len(ids)))), key=lambda g: modularity(links, g))
        smallest = pd.Series(ids).groupby(best).transform("min")
        return pd.DataFrame({"location_id": ids, "district_id": smallest})

    return pairs.groupBy().applyInPandas(group, "location_id long, district_id long")
