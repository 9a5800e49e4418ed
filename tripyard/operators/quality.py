"""Declarative data-quality checks.

A check returns its violations and passes when there are none.  Row-level
checks (not null, range, accepted values, datetime floor, column order) on
one relation are fused into a single aggregate of conditional counts, so a
relation is scanned once however many rules it carries.  Uniqueness and
foreign keys need a grouping or a join and are evaluated on their own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.operators.lookups import broadcast_if_small

DATETIME_FLOOR = "2000-01-01 00:00:00"


# -- violation predicates (true when a row breaks the rule) -----------------

def null_violation(column: str) -> Column:
    return F.col(column).isNull()


def range_violation(column: str, low=None, high=None) -> Column:
    """Outside inclusive bounds; either bound optional; nulls pass."""
    c = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return F.coalesce(cond, F.lit(False))


def values_violation(column: str, allowed: list) -> Column:
    """Not in the allowed list (exact comparison); nulls pass."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*allowed)


def datetime_violation(column: str, floor: str = DATETIME_FLOOR) -> Column:
    """At or before the floor; nulls pass."""
    c = F.col(column)
    return F.coalesce(c <= F.lit(floor).cast("timestamp_ntz"), F.lit(False))


def greater_violation(column_a: str, column_b: str, or_equal: bool = False) -> Column:
    """``a > b`` (or ``>=``) is not true, a null on either side included."""
    a, b = F.col(column_a), F.col(column_b)
    ok = a >= b if or_equal else a > b
    return ~F.coalesce(ok, F.lit(False))


# -- single checks returning violating rows --------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(null_violation(column))


def check_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    return df.filter(range_violation(column, low, high))


def check_values(df: DataFrame, column: str, allowed: list) -> DataFrame:
    return df.filter(values_violation(column, allowed))


def check_datetime(df: DataFrame, column: str, floor: str = DATETIME_FLOOR) -> DataFrame:
    return df.filter(datetime_violation(column, floor))


def check_greater(df: DataFrame, column_a: str, column_b: str, or_equal: bool = False) -> DataFrame:
    return df.filter(greater_violation(column_a, column_b, or_equal))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-null value seen more than once, with its count."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1))


def check_foreign_key(df: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Non-null keys with no parent row, one row per key with the rows carrying it.

    Child keys are counted first (combined map-side), so only distinct keys
    meet the anti-join; the parent's key set is broadcast when small.
    """
    keys = broadcast_if_small(parent.select(F.col(field_name).alias("__key")).distinct())
    counted = (df.filter(F.col(column).isNotNull())
               .groupBy(F.col(column).alias("__key")).agg(F.count(F.lit(1)).alias("rows")))
    return counted.join(keys, "__key", "left_anti").select(F.col("__key").alias("missing_key"), "rows")


def check_uniques(df: DataFrame, columns: list[str]) -> DataFrame:
    """Several uniqueness checks of one relation in one pass.

    Each row's values are tagged with their column and grouped together
    (combined map-side), so the relation is shuffled once however many
    columns are checked.  Returns column_name and failures, the number of
    non-null values seen more than once, for every checked column.
    """
    tagged = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                       for c in columns])
    repeated = (df.select(F.inline(tagged)).filter(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1).groupBy("column_name").agg(F.count(F.lit(1)).alias("failures")))
    declared = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return declared.join(repeated, "column_name", "left").select(
        "column_name", F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"))


def check_foreign_keys(df: DataFrame, relationships: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Several foreign-key checks of one relation in one pass.

    ``relationships`` lists (column, parent, parent_field).  Each row's keys
    are tagged with their column and counted together, combined map-side to
    one row per distinct (column, key); parents' keys are tagged the same
    way, so one anti-join finds every orphan.  Returns column_name,
    missing_key and rows.
    """
    tagged = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("key"))
                       for c, _, _ in relationships])
    counted = (df.select(F.inline(tagged)).filter(F.col("key").isNotNull())
               .groupBy("column_name", "key").agg(F.count(F.lit(1)).alias("rows")))
    # Each parent is read once, its distinct keys tagged with every column
    # that refers to it.
    by_parent: dict[tuple[int, str], tuple[DataFrame, list[str]]] = {}
    for c, parent, field_name in relationships:
        by_parent.setdefault((id(parent), field_name), (parent, []))[1].append(c)
    parents = None
    for (_, field_name), (parent, columns) in by_parent.items():
        keys = (parent.select(F.col(field_name).cast("long").alias("key")).distinct()
                .select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"), "key"))
        parents = keys if parents is None else parents.unionByName(keys)
    parents = broadcast_if_small(parents)
    return (counted.join(parents, ["column_name", "key"], "left_anti")
            .select("column_name", F.col("key").alias("missing_key"), "rows"))


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """One row: row_count, expected and passed."""
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .select("row_count", F.lit(expected).cast("long").alias("expected"),
                    (F.col("row_count") == F.lit(expected)).alias("passed")))


# -- fused reports ---------------------------------------------------------

@dataclass(frozen=True)
class RowRule:
    """A rule judged row by row; ``violation`` is true on a failing row."""
    column: str
    check: str
    violation: Column = field(compare=False)


@dataclass(frozen=True)
class UniqueRule:
    column: str
    check: str = "unique"


@dataclass(frozen=True)
class ForeignKeyRule:
    column: str
    parent: DataFrame = field(compare=False)
    parent_field: str = "id"
    check: str = "foreign_key"


@dataclass(frozen=True)
class RowCountRule:
    expected: int
    column: str | None = None
    check: str = "row_count"


REPORT_COLUMNS = ["table_name", "column_name", "check", "failures", "passed"]


def not_null(column: str) -> RowRule:
    return RowRule(column, "not_null", null_violation(column))


def in_range(column: str, low=None, high=None) -> RowRule:
    return RowRule(column, "range", range_violation(column, low, high))


def accepted_values(column: str, allowed: list) -> RowRule:
    return RowRule(column, "accepted_values", values_violation(column, allowed))


def valid_datetime(column: str, floor: str = DATETIME_FLOOR) -> RowRule:
    return RowRule(column, "valid_datetime", datetime_violation(column, floor))


def greater_than(column_a: str, column_b: str, or_equal: bool = False) -> RowRule:
    return RowRule(column_a, "greater_than", greater_violation(column_a, column_b, or_equal))


def row_rule_report(table_name: str, df: DataFrame, rules: list[RowRule]) -> DataFrame:
    """All row rules of one relation in one scan: one aggregate, then unpivot."""
    counts = [F.count_if(r.violation).alias(f"c{i}") for i, r in enumerate(rules)]
    wide = df.agg(*counts)
    entries = F.array(*[
        F.struct(F.lit(r.column).alias("column_name"), F.lit(r.check).alias("check"),
                 F.col(f"c{i}").cast("long").alias("failures"))
        for i, r in enumerate(rules)])
    return (wide.select(F.inline(entries))
            .select(F.lit(table_name).alias("table_name"), "column_name", "check", "failures",
                    (F.col("failures") == 0).alias("passed")))


def quality_report(table_name: str, df: DataFrame, rules: list) -> DataFrame:
    """Evaluate any mix of rules on one relation; one row per rule."""
    parts: list[DataFrame] = []
    row_rules = [r for r in rules if isinstance(r, RowRule)]
    if row_rules:
        parts.append(row_rule_report(table_name, df, row_rules))
    keys = [r for r in rules if isinstance(r, ForeignKeyRule)]
    if keys:
        orphans = check_foreign_keys(df, [(r.column, r.parent, r.parent_field) for r in keys])
        found = orphans.groupBy("column_name").agg(F.sum("rows").alias("failures"))
        declared = df.sparkSession.createDataFrame([(r.column,) for r in keys], "column_name string")
        parts.append(declared.join(found, "column_name", "left").select(
            F.lit(table_name).alias("table_name"), "column_name", F.lit("foreign_key").alias("check"),
            F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
            F.coalesce(F.col("failures") == 0, F.lit(True)).alias("passed")))
    uniques = [r.column for r in rules if isinstance(r, UniqueRule)]
    if uniques:
        parts.append(check_uniques(df, uniques).select(
            F.lit(table_name).alias("table_name"), "column_name", F.lit("unique").alias("check"), "failures",
            (F.col("failures") == 0).alias("passed")))
    for r in rules:
        if isinstance(r, RowCountRule):
            failures = check_row_count(df, r.expected).select(
                F.when(F.col("passed"), 0).otherwise(1).alias("failures"))
        else:
            continue
        parts.append(failures.select(
            F.lit(table_name).alias("table_name"), F.lit(r.column).cast("string").alias("column_name"),
            F.lit(r.check).alias("check"), F.col("failures").cast("long").alias("failures"),
            (F.col("failures") == 0).alias("passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
