"""Discovered column rules against counting every combination, on made-up rows."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from tripyard.operators import column_rules
from tripyard.operators.column_rules import discover_rules


def counted_rules(rows, names, givens):
    rows, found = list(set(rows)), {}
    for size in range(3):
        for given in combinations(sorted(givens), size):
            for then in set(names) - set(given):
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[names.index(c)] for c in given)][row[names.index(then)]] += 1
                breaking = len(rows) - sum(max(values.values()) for values in groups.values())
                shorter = any((part, then) in found for k in range(size) for part in combinations(given, k))
                if not shorter and len(rows) > len(groups) and breaking / (len(rows) - len(groups)) <= 0.05:
                    found[given, then] = breaking
    return {(",".join(given), then): breaking for (given, then), breaking in found.items()}


def test_rules_equal_a_full_count(spark):
    random.seed(10)
    rows = []
    for i in range(900):
        a, b = random.randrange(6), random.choice("xyz")
        c = None if a == 2 else float(a // 2)
        d = f"{a}{b}" if random.random() > 0.01 else "odd"
        rows.append((a, b, c, d, "same" if i % 50 else None, i % 400))
    rows += rows[:300]
    names = ["a", "b", "c", "d", "e", "f"]
    df = spark.createDataFrame(rows, "a long, b string, c double, d string, e string, f long")
    found = discover_rules(spark, df, ["a", "b", "e"]).collect()
    expected = counted_rules(rows, names, ["a", "b", "e"])
    assert {(r["given"], r["then_column"]): r["breaking_rows"] for r in found} == expected
    assert {("", "e"), ("a", "c"), ("a,b", "d")} <= set(expected)


def test_odd_values_are_equal_and_no_rows_give_no_rules(spark):
    df = spark.createDataFrame([(1, float("nan"), 0.0), (1, float("nan"), -0.0), (2, 1.0, None), (2, 1.0, None)], "a long, b double, c double")
    found = {(r["given"], r["then_column"]) for r in discover_rules(spark, df.union(df), ["a"]).collect()}
    assert found == set()  # two distinct rows, one per value of a
    assert discover_rules(spark, df.limit(0), ["a"]).count() == 0


def test_only_rules_that_may_hold_are_counted_over_the_whole_table(spark, monkeypatch):
    random.seed(3)
    rows = [(i % 5, i % 5 * 10, random.randrange(9), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b long, c long, id long").repartition(4)
    counted = []
    monkeypatch.setattr(column_rules, "count_kept", lambda codes, rules, count=column_rules.count_kept: counted.extend(rules) or count(codes, rules))
    found = {(r["given"], r["then_column"]) for r in discover_rules(spark, df, ["a", "c"]).collect()}
    assert found == {("a", "b")}
    assert [rule for rule in counted if rule[0]] == [(("a",), "b")]


def test_parts_never_have_more_breaking_rows_than_the_table(spark):
    random.seed(4)
    df = spark.createDataFrame([(random.randrange(4), random.randrange(300), random.randrange(900)) for _ in range(3000)], "a long, b long, c long")
    rules = [(given, then) for given in [("a",), ("b",), ("a", "b")] for then in "abc" if then not in given]
    kept = column_rules.count_kept(df, rules)
    whole = column_rules.count_breaking_in_parts(df.coalesce(1), rules)
    parts = column_rules.count_breaking_in_parts(df.repartition(5), rules)
    assert whole == {rule: 3000 - kept[rule] for rule in rules}
    assert all(0 < parts[rule] <= whole[rule] for rule in rules)
