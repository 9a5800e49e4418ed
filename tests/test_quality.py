"""Each check seen passing and failing, and the full declared suite."""

import datetime as dt

from tripyard.operators import quality as q
from tripyard.plans import checks, data_tests


def test_row_checks_fused(spark):
    df = spark.createDataFrame([
        (1, 5, "a", dt.datetime(2001, 1, 1), dt.datetime(2001, 1, 2)),
        (2, None, "z", dt.datetime(2000, 1, 1), dt.datetime(2000, 1, 1)),
        (3, -1, None, None, dt.datetime(2002, 1, 1)),
    ], "id long, n long, s string, a timestamp_ntz, b timestamp_ntz")
    rules = [q.not_null("n"), q.in_range("n", low=0), q.accepted_values("s", ["a", "b"]),
             q.valid_datetime("a"), q.greater_than("b", "a"), q.UniqueRule("id"), q.RowCountRule(3)]
    got = {(r["column_name"], r["check"]): r["failures"] for r in q.quality_report("t", df, rules).collect()}
    assert got == {("n", "not_null"): 1, ("n", "range"): 1, ("s", "accepted_values"): 1,
                   ("a", "valid_datetime"): 1, ("b", "greater_than"): 2, ("id", "unique"): 0,
                   (None, "row_count"): 0}


def test_foreign_keys_and_unique(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (9,), (None,)], "k long")
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    assert [tuple(r) for r in q.check_foreign_key(child, "k", parent, "id").collect()] == [(9, 1)]
    assert [tuple(r) for r in q.check_unique(child, "k").collect()] == [(2, 2)]


# Columns per relation and check; the marts' are counted.
DECLARED = {
    "raw_trips": {"not_null": "trip_id vendorid tpep_pickup_datetime tpep_dropoff_datetime pulocationid dolocationid", "unique": "trip_id"},
    "zone_seed": {"not_null": "locationid borough zone service_zone", "unique": "locationid", "accepted_values": "service_zone"},
    "zone_staging": {"not_null": "locationid borough zone service_zone", "unique": "locationid", "range": "locationid",
                     "accepted_values": "borough service_zone"},
    "clean_trips": {"not_null": "vendorid tpep_pickup_datetime tpep_dropoff_datetime pulocationid dolocationid",
                    "greater_than": "tpep_dropoff_datetime", "valid_datetime": "tpep_pickup_datetime tpep_dropoff_datetime",
                    "range": "passenger_count trip_distance fare_amount total_amount"},
    "trip_metrics": {"not_null": "tpep_pickup_datetime tpep_dropoff_datetime trip_duration_minutes",
                     "range": "trip_duration_minutes avg_speed_mph"},
    "dim_date": {"not_null": "date_key trip_date year quarter month day day_of_week day_type month_name day_name",
                 "unique": "date_key trip_date", "range": "year quarter month day day_of_week",
                 "accepted_values": "day_type month_name day_name"},
    "dim_time": {"not_null": "time_key trip_time hour minute second", "unique": "time_key trip_time", "range": "hour minute second"},
    "dim_locations": {"not_null": "location_id borough zone_name service_zone", "unique": "location_id"},
    "fact_trips": {"not_null": "trip_distance fare_amount tip_amount total_amount",
                   "foreign_key": "pickup_date_key pickup_time_key dropoff_date_key dropoff_time_key pickup_location_id dropoff_location_id"},
}
MART_TESTS = {"daily_summary": 13, "hourly_patterns": 10, "weekly_analysis": 12, "monthly_analysis": 17, "yearly_analysis": 7,
              "day_of_week_analysis": 17, "time_period_analysis": 15, "time_of_day_analysis": 9, "borough_analysis": 11,
              "zone_analysis": 10, "revenue_analysis": 9}


def test_declared_suite_counts(spark, tables):
    report = checks.run_data_tests(spark, tables)
    rows = report.collect()
    assert len(rows) == 214
    tables_seen = {r["table_name"] for r in rows}
    assert len(tables_seen) == 20
    found = {(r["table_name"], r["column_name"], r["check"]) for r in rows}
    assert {name for name in found if name[0] in DECLARED} == {("zone_staging", None, "row_count")} | {
        (table, column, check) for table, declared in DECLARED.items() for check, columns in declared.items() for column in columns.split()}
    assert {mart: sum(table == mart for table, _, _ in found) for mart in tables_seen - set(DECLARED)} == MART_TESTS
    failing = {(r["table_name"], r["column_name"], r["check"]) for r in rows if not r["passed"]}
    # Unknown zones in the trips break the fact's location keys and the
    # geographic marts' not-null tests, by design of the data.
    assert ("fact_trips", "pickup_location_id", "foreign_key") in failing
    assert ("borough_analysis", "borough", "not_null") in failing
    assert ("dim_date", "date_key", "unique") not in failing


def test_staging_report_has_twelve_rows(spark, tables):
    rows = checks.quality_report_staging(spark, tables).collect()
    assert len(rows) == 12 and {r["table_name"] for r in rows} == {"clean_trips"}


def test_zone_lists_are_the_seed_lists():
    assert "Harbor Isle" in data_tests.ZONE_BOROUGHS and "Core Zone" in data_tests.ZONE_SERVICE_ZONES
