"""Columns that almost determine others: approximate functional dependencies, to propose data tests from.

Rules are searched level by level, from none to two given columns.  A rule is only
tried if no rule with fewer of its given columns holds already, and if it could hold
at all: each group of rows keeps one value, and no value is more frequent than
its column's most frequent one.  That spares columns such as timestamps at scale.
Most other rules already break too often within parts of the rows, which are counted where
they lie.  Only rules that may still hold are counted over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.session import scratch_path
from tripyard.sinks.tables import materialize

Rule = tuple[tuple[str, ...], str]
#: Rows whose codes a task holds at a time: 170 bytes each for a table of 21 columns.
PART_ROWS = 500_000
RULES = "given string, then_column string, breaking_rows long, error double"


def value_codes(rows: DataFrame) -> DataFrame:
    """Every value as a 64-bit hash, equal rows once.  Nulls are equal, and so are NaNs and both zeros."""
    def code(name: str, kind: str) -> Column:
        c = F.col(name)
        if kind == "double":
            c = F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
        return F.xxhash64(c, c.isNull()).alias(name)
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A fixed width: each row is worked on hundreds of times, so even a small table should use every core.
    return rows.select(*(code(*column) for column in rows.dtypes)).repartition(width, *rows.columns).distinct()


def _group(given: tuple[str, ...]) -> Column:
    return F.xxhash64(*given) if given else F.lit(0).cast("long")


def count_groups(codes: DataFrame, choices: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """Distinct combinations of each choice of columns, all in one pass."""
    groups = F.array(*(F.struct(F.lit(i).alias("choice"), _group(given).alias("key")) for i, given in enumerate(choices)))
    found = codes.select(F.inline(groups)).distinct().groupBy("choice").count().collect()
    return {choices[r["choice"]]: r["count"] for r in found}


def count_kept(codes: DataFrame, rules: list[Rule]) -> dict[Rule, int]:
    """Rows that can stay if every group keeps its most frequent value, for all rules in one pass.

    Rows are counted per rule, group and value before they move.
    """
    givens, columns = sorted({given for given, _ in rules}), codes.columns
    numbers = {givens.index(given) * len(columns) + columns.index(then): (given, then) for given, then in rules}
    groups = F.array(*(F.struct(F.lit(i * len(columns)).alias("first"), _group(given).alias("key")) for i, given in enumerate(givens)))
    tried = (codes.select(F.array(*columns).alias("values"), F.inline(groups)).select("first", "key", F.posexplode("values").alias("then", "value"))
             .withColumn("rule", F.col("first") + F.col("then")).filter(F.col("rule").isin(*numbers)))
    found = (tried.groupBy("rule", "key", "value").count().groupBy("rule", "key").agg(F.max("count").alias("kept"))
             .groupBy("rule").agg(F.sum("kept").alias("kept")).collect())
    return {numbers[r["rule"]]: r["kept"] for r in found}


def kept_in_part(group: np.ndarray, value: np.ndarray) -> int:
    """Rows of one part that can stay if every group keeps its most frequent value; both are numbered from 0."""
    groups, values = int(group.max()) + 1, int(value.max()) + 1
    pairs = group * values + value
    if groups * values <= 4 * len(pairs):
        return int(np.bincount(pairs, minlength=groups * values).reshape(groups, values).max(axis=1).sum())
    pairs.sort()
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = np.diff(first, append=len(pairs))
    return int(np.maximum.reduceat(counts, np.flatnonzero(np.diff(pairs[first] // values, prepend=-1))).sum())


def count_breaking_in_parts(codes: DataFrame, rules: list[Rule]) -> dict[Rule, int]:
    """Rows that break each rule within parts of the table, summed: at least so many break it in the whole table.

    What is left after removing a rule's breaking rows obeys it in every part too, so no part can
    have more of them than were removed from it.  No rows move.
    """
    thens: dict[tuple[str, ...], list[tuple[int, str]]] = {}
    for i, (given, then) in enumerate(rules):
        thens.setdefault(given, []).append((i, then))
    columns = sorted({c for given, then in rules for c in (*given, then)})

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= PART_ROWS:
                yield pa.Table.from_batches(held)
                held = []
        if sum(b.num_rows for b in held):
            yield pa.Table.from_batches(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        breaking = np.zeros(len(rules), np.int64)
        for part in parts(batches):
            numbers = {c: pd.factorize(part[c].to_numpy())[0] for c in columns}
            for given, tried in thens.items():
                group = np.zeros(part.num_rows, np.int64)
                for c in given:
                    group = pd.factorize(group * (numbers[c].max() + 1) + numbers[c])[0]
                for i, then in tried:
                    breaking[i] += part.num_rows - kept_in_part(group, numbers[then])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(breaking)], ["rule", "breaking"])

    found = codes.select(*columns).mapInArrow(count, "rule int, breaking long").groupBy("rule").agg(F.sum("breaking").alias("breaking"))
    return {rules[r["rule"]]: r["breaking"] for r in found.collect()}


def discover_rules(spark: SparkSession, rows: DataFrame, givens: list[str], most: int = 2, max_error: float = 0.05) -> DataFrame:
    """Rules whose smallest number of breaking rows is at most ``max_error`` of the rows beyond one per group.

    ``given`` names up to ``most`` of the ``givens``, alphabetically and joined by commas.
    Only rules without a shorter one are returned.  Counts, one per rule, reach the driver.
    """
    codes = materialize(spark, value_codes(rows), scratch_path(spark, "value_codes"))
    n = codes.count()
    choices = [given for size in range(most + 1) for given in combinations(sorted(givens), size)]
    groups = count_groups(codes, choices) if n else {}
    most_frequent: dict[str, int] = {}
    found: dict[Rule, int] = {}
    for size in range(most + 1):
        rules = [(given, then) for given in choices if len(given) == size and n > groups.get(given, n) for then in rows.columns
                 if then not in given
                 and not any((part, then) in found for smaller in range(size) for part in combinations(given, smaller))
                 and n - groups[given] * most_frequent.get(then, n) <= max_error * (n - groups[given])]
        if size and rules:
            least = count_breaking_in_parts(codes, rules)
            rules = [rule for rule in rules if least[rule] <= max_error * (n - groups[rule[0]])]
        kept = count_kept(codes, rules) if rules else {}
        if size == 0:
            most_frequent = {then: count for (_, then), count in kept.items()}
        found |= {rule: n - count for rule, count in kept.items() if (n - count) <= max_error * (n - groups[rule[0]])}
    return spark.createDataFrame([(",".join(given), then, breaking, breaking / (n - groups[given])) for (given, then), breaking in found.items()], RULES)
