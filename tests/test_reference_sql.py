"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from tripyard.operators import quality_sql, trips_sql
from tripyard.plans import checks, trips

from helpers import canon, duckdb_rows


@pytest.mark.parametrize("job,sql", [(trips.daily_summary, trips_sql.DAILY_SUMMARY_SQL),
                                     (trips.borough_analysis, trips_sql.BOROUGH_ANALYSIS_SQL),
                                     (trips.dim_time, trips_sql.DIM_TIME_SQL),
                                     (checks.check_raw_not_null, quality_sql.CHECK_RAW_NOT_NULL_SQL),
                                     (trips.duplicate_trip_content, trips_sql.DUPLICATE_TRIP_CONTENT_SQL)],
                         ids=["daily_summary", "borough_analysis", "dim_time", "check_raw_not_null",
                              "duplicate_trip_content"])
def test_odd_tables_match_reference_sql(spark, odd_tables, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    got = canon(job(spark, odd_tables).collect())
    want = canon(duckdb_rows(odd_tables, sql))
    assert got == want
