"""Matching the zones of two lists whose ids and spellings differ."""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNPAIRED_COST = 3


def cheapest_pairs(costs: dict[Hashable, dict[Hashable, int]], alone: int) -> dict[Hashable, Hashable]:
    """The pairing of rows with columns of the least total cost; a row without a partner costs ``alone``.

    Rows come in one by one.  Each takes the column that raises the total least,
    where rows that must give way move on to others or stay alone.
    """
    options = {row: {**columns, ("alone", row): alone} for row, columns in costs.items()}
    holder: dict[Hashable, Hashable] = {}
    column_of: dict[Hashable, Hashable] = {}
    for new in options:
        rise, total, came_from = {new: 0}, {}, {}
        waiting = deque([new])
        while waiting:
            row = waiting.popleft()
            for column, cost in options[row].items():
                if column in total and total[column] <= rise[row] + cost:
                    continue
                total[column], came_from[column] = rise[row] + cost, row
                if column in holder:
                    rise[holder[column]] = total[column] - options[holder[column]][column]
                    waiting.append(holder[column])
        column = min((c for c in total if c not in holder), key=total.get)
        while column is not None:
            row = came_from[column]
            given_up = column_of.get(row)
            holder[column], column_of[row] = row, column
            column = given_up
    return {row: column for row, column in column_of.items() if column in costs[row]}


def match_zones(zones: DataFrame, new_zones: DataFrame, unpaired_cost: int = UNPAIRED_COST) -> DataFrame:
    """``(location_id, new_location_id, edits)`` for every row of ``zones``, nulls where none matches.

    Both lists have ``location_id``, ``zone`` and ``borough``.  Zones of equal
    boroughs can pair, each once.  Of all pairings this is one with the least cost:
    the edits between the names, ignoring case, plus ``unpaired_cost`` for every zone
    of either list that is left over.  Zones without a name or borough stay unpaired;
    rows that repeat an id are zones of their own.

    Zone lists have some hundred rows, and a borough's candidates are settled in one
    task.  Pairs that cost more than two zones left over are never candidates.
    """
    most = 2 * unpaired_cost
    copy = F.row_number().over(Window.partitionBy("location_id").orderBy("zone", "borough"))
    old = zones.select(F.col("location_id").cast("long"), "zone", "borough").withColumn("copy", copy)
    new = new_zones.select(F.col("location_id").cast("long"), "zone", "borough").withColumn("copy", copy).select(
        F.col("location_id").alias("new_location_id"), F.col("zone").alias("new_zone"),
        F.col("borough").alias("new_borough"), F.col("copy").alias("new_copy"))
    edits = F.levenshtein(F.lower("zone"), F.lower("new_zone"), most - 1)  # -1 beyond the threshold
    candidates = (old.join(new, (F.col("borough") == F.col("new_borough")) & (edits >= 0), "left")
                  .select("location_id", "copy", "borough", "new_location_id", "new_copy", edits.alias("edits")))

    def settle(found: pd.DataFrame) -> pd.DataFrame:
        costs: dict = {}
        for row in found.astype(object).where(found.notna(), None).sort_values(["copy"]).itertuples():
            columns = costs.setdefault((row.location_id, row.copy), {})
            if row.edits is not None:
                columns[row.new_location_id, row.new_copy] = int(row.edits)
        pairs = cheapest_pairs(costs, most)
        rows = [(zone[0], pairs[zone][0], costs[zone][pairs[zone]]) if zone in pairs else (zone[0], None, None) for zone in costs]
        return pd.DataFrame(rows, columns=["location_id", "new_location_id", "edits"]).astype("Int64")

    return candidates.groupBy("borough").applyInPandas(settle, "location_id long, new_location_id long, edits int")
