"""Overdue monthly files, over ledger rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tripyard.schemas import LEDGER
from tripyard.streaming.arrival_watch import watch_arrivals

UTC = dt.timezone.utc
FIRST = dt.date(2024, 1, 1)


def test_alerts_are_raised_once_across_restarts(spark, scratch):
    ledger = f"{scratch}/ledger"

    def register(*rows):
        spark.createDataFrame([(None, "f", year, month, 0, "SCRAPED", at) for year, month, at in rows], LEDGER).write.mode("append").parquet(ledger)

    def watch(*as_of):
        found = watch_arrivals(spark, ledger, f"{scratch}/watch", dt.datetime(*as_of, tzinfo=UTC), FIRST)
        rows = found.select("month", F.unix_timestamp("due_at"), F.unix_timestamp("arrived_at")).collect()
        assert len(rows) == len({r[0] for r in rows})
        return {r[0].month: r[2] for r in rows}

    at = lambda *when: dt.datetime(*when, tzinfo=UTC)
    late = at(2024, 3, 2)  # the very instant at which January's file is due
    register((2024, 2, at(2024, 3, 5)), (2024, 1, late), (2024, 1, at(2024, 5, 1)), (2024, None, late), (2023, 12, late), (None, 3, late))
    assert watch(2024, 3, 1, 23) == {}
    register((2024, 2, at(2024, 3, 6)))
    assert watch(2024, 4, 29) == {1: int(late.timestamp())}
    assert watch(2024, 5, 2) == {1: int(late.timestamp()), 3: None}  # no ledger row came since
    came = at(2024, 5, 3)
    register((2024, 3, came), (2024, 1, at(2024, 6, 1)))
    assert watch(2024, 5, 4) == {1: int(late.timestamp()), 3: int(came.timestamp())}
    written = spark.read.parquet(f"{scratch}/watch/alerts")
    assert written.count() == written.distinct().count() == 3
