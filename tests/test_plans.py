"""Physical plans: filters reach the scan, dimensions are broadcast, no Python runs per row."""

from tripyard.plans import trips


def plan(df):
    """The text ``df.explain("formatted")`` prints."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_staging_filters_are_pushed_and_columns_pruned(spark, tables):
    p = plan(trips.daily_summary(spark, tables))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in p
    assert "GreaterThan(fare_amount,0.0)" in p
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "ratecodeid" not in read_schema and "trip_id" not in read_schema


def test_zone_lookup_is_broadcast(spark, tables):
    p = plan(trips.borough_analysis(spark, tables))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "SortMergeJoin" not in p


def test_no_python_evaluation_in_marts(spark, tables):
    for job in (trips.clean_trips, trips.monthly_analysis, trips.revenue_analysis, trips.fact_trips):
        p = plan(job(spark, tables))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_fact_needs_no_join(spark, tables):
    p = plan(trips.fact_trips(spark, tables))
    assert "Join" not in p and "Exchange" not in p


def test_marts_never_gather_trips_into_one_partition(spark, tables):
    for job in (trips.daily_summary, trips.zone_analysis, trips.monthly_analysis, trips.zone_pair_flows):
        p = plan(job(spark, tables))
        assert "SinglePartition" not in p
        assert "HashAggregate" in p and "partial_" in p
