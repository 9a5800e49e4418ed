"""Alerts for monthly files that don't arrive in time.

The file ledger is read as a stream.  Every month has a timer at the moment its
file is due; if nothing was registered by then, the timer raises the alert.  Time
moves with each run, which also writes one row per month that is due into a
folder the stream reads, so an alert is raised though the ledger stands still.
A file that comes after its alert adds a row with its arrival.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from tripyard.schemas import LEDGER
from tripyard.session import scratch_path
from tripyard.sinks.tables import read_or_empty

DAY_MS = 86_400_000
ALERTS = "due_ms long, arrived_ms long"
SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.shuffle.partitions": "4",  # a state of one entry per month
}


class ArrivalWatch(StatefulProcessor):
    """Keeps a month's earliest arrival and whether its alert was raised.  ``now`` is the time of the run, in milliseconds."""

    def __init__(self, now: int):
        self.now = now

    def init(self, handle) -> None:
        self.handle = handle
        self.month = handle.getValueState("month", "arrived_ms long, alerted boolean")

    def _alert(self, due: int, arrived: int | None) -> Row:
        """The alert as it stands now; an arrival still to come gets a timer of its own."""
        if arrived is not None and arrived > self.now:
            self.handle.registerTimer(arrived)
            arrived = None
        return Row(due_ms=due, arrived_ms=arrived)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if not self.month.exists():
            self.handle.registerTimer(key[0])
        known, alerted = self.month.get() or (None, False)
        arrivals = [row["arrived_ms"] for row in rows if row["arrived_ms"] is not None]
        arrived = min(arrivals if known is None else [known, *arrivals], default=None)
        self.month.update((arrived, alerted))
        if alerted and arrived != known:
            yield self._alert(key[0], arrived)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        arrived, _ = self.month.get()
        if arrived is None or arrived >= key[0]:
            self.month.update((arrived, True))
            yield self._alert(key[0], arrived)

    def close(self) -> None:
        pass


def due_months(first_month: _dt.date, grace_days: int, as_of: _dt.datetime) -> Iterator[int]:
    """When each month's file is due, in epoch milliseconds, for all months due by ``as_of``."""
    year, month = first_month.year, first_month.month
    while True:
        year, month = year + month // 12, month % 12 + 1
        due = _dt.datetime(year, month, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(days=grace_days)
        if due > as_of:
            return
        yield int(due.timestamp() * 1000)


def watch_arrivals(spark: SparkSession, ledger_source: str, folder: str, as_of: _dt.datetime,
                   first_month: _dt.date, grace_days: int = 30) -> DataFrame:
    """Take in what the ledger has gained, raise the alerts due by ``as_of`` and return all raised so far.

    A file is due ``grace_days`` after its month ends, in UTC.  Ledger rows of any name
    and status count as arrivals, but not those without year or month; rows stamped
    after ``as_of`` count once that time has come.  ``folder`` keeps the watch's state
    and alerts; a run that stopped midway goes on there and neither loses nor repeats
    an alert.  Returned: ``month``, ``due_at`` and ``arrived_at``, null while the file is missing.
    """
    session = spark.newSession()
    for key, value in SETTINGS.items():
        session.conf.set(key, value)
    now = int(as_of.timestamp() * 1000)
    ticks = session.createDataFrame([(due, None) for due in due_months(first_month, grace_days, as_of)], ALERTS)
    ticks.coalesce(1).write.mode("append").parquet(f"{folder}/clock")

    next_month = F.add_months(F.make_date("year", "month", F.lit(1)), 1)
    registered = (session.readStream.schema(LEDGER).parquet(ledger_source)
                  .filter(F.col("month").between(1, 12))
                  .filter(next_month > F.lit(first_month))
                  .select(((F.unix_date(next_month) + grace_days).cast("long") * DAY_MS).alias("due_ms"),
                          F.unix_millis("load_timestamp").alias("arrived_ms")))
    heard = registered.unionByName(session.readStream.schema(ALERTS).parquet(f"{folder}/clock"))
    # Every row counts as heard in this run, so none is late; a timer fires once this time has passed.
    heard = heard.withColumn("heard_at", F.timestamp_millis(F.lit(now + 1))).withWatermark("heard_at", "0 seconds")
    alerts = heard.groupBy("due_ms").transformWithState(ArrivalWatch(now), ALERTS, "Append", "EventTime")
    (alerts.writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start(f"{folder}/alerts").awaitTermination())
    due_on = F.date_add(F.lit(_dt.date(1970, 1, 1)), (F.col("due_ms") / DAY_MS).cast("int"))
    return (read_or_empty(spark, f"{folder}/alerts", ALERTS).groupBy("due_ms").agg(F.min("arrived_ms").alias("arrived_ms"))
            .select(F.add_months(F.date_sub(due_on, grace_days), -1).alias("month"), F.timestamp_millis("due_ms").alias("due_at"),
                    F.timestamp_millis("arrived_ms").alias("arrived_at")))


FIRST_MONTH = _dt.date(2023, 1, 1)
AS_OF = _dt.datetime(2026, 3, 1, tzinfo=_dt.timezone.utc)


def missing_file_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months since 2023 whose file was overdue by March 2026."""
    source = f"{tables_dir.rstrip('/')}/file_ledger.parque[t]"  # a stream takes a single file only through a pattern
    return watch_arrivals(spark, source, scratch_path(spark, "arrival_watch"), AS_OF, FIRST_MONTH)
