"""Dated copies compared through their digests, on small made-up trips."""

from tripyard.operators import copy_diff

SCHEMA = "trip_id long, filename string, a double, b long, c long, was string"


def differences(spark, folder, earlier, later):
    copies = [spark.createDataFrame(rows, SCHEMA) for rows in (earlier, later)]
    paths = [f"{folder}/{side}" for side in ("earlier", "later")]
    for copy, path in zip(copies, paths):
        copy_diff.store_digests(spark, copy, path)
    ranges = copy_diff.differing_ranges(spark, *paths)
    found = copy_diff.compare_copies(*copies, ranges).collect()
    return {r["trip_id"]: (r["change"], r["changed_columns"]) for r in found}, {r["range"] for r in ranges.collect()}


def test_only_differences_are_reported(spark, tmp_path):
    nan = float("nan")
    rows = [(i * 1000, "f", 1.5, None, i, "x") for i in range(50)] + [(10 ** 10, "f", nan, 1, None, "é"), (10 ** 10 + 1, "f", 0.0, 1, 1, None)]
    later = {r[0]: r for r in rows}
    later[0] = (0, "f", 1.5, 0, None, "x")            # a value moves to the column beside it
    later[7000] = (7000, "f", nan, None, 7, "x ")
    later[10 ** 10 + 1] = (10 ** 10 + 1, "f", -0.0, 1, 1, None)
    del later[20_000]
    later[5] = (5, "g", None, None, None, None)
    expected = {0: ("changed", ["b", "c"]), 7000: ("changed", ["a", "was"]), 20_000: ("removed", []), 5: ("added", [])}
    found, ranges = differences(spark, tmp_path / "there", rows, list(later.values()))
    assert found == expected and ranges == {0, 1, 4}
    back, _ = differences(spark, tmp_path / "back", list(later.values()), rows)
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert back == {trip: (swap[change], columns) for trip, (change, columns) in expected.items()}
    assert differences(spark, tmp_path / "same", rows, rows) == ({}, set())
