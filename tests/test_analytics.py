"""Approximate aggregates within their bounds, PageRank against a dense solve,
the duration model against its baseline, and the demand forecast's shape."""

import math
import os

import numpy as np
import pytest

from tripyard.operators import approx, graph, lookups, marts, metrics, staging
from tripyard.sources.tables import read_raw_trips, read_zones


@pytest.fixture(scope="module")
def trip_metrics(spark, tables):
    m = metrics.trip_metrics(staging.clean_trips(read_raw_trips(spark, tables))).cache()
    yield m
    m.unpersist()


def test_distinct_estimate_within_five_percent(trip_metrics):
    est = {r["month"]: r["approx_unique_pickups"] for r in approx.approx_monthly_unique_pickups(trip_metrics).collect()}
    exact = {r["month"]: r["unique_pickup_locations"] for r in marts.monthly_analysis(trip_metrics).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_ok(values, v, q, n):
    values = sorted(values)
    target = math.ceil(q * n)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return v in values and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_fare_quantiles_rank_error(trip_metrics):
    fares = {}
    for r in trip_metrics.select("pickup_hour", "fare_amount").collect():
        fares.setdefault(r[0], []).append(r[1])
    for r in approx.approx_fare_quantiles_by_hour(trip_metrics).collect():
        values = fares[r["pickup_hour"]]
        assert r["trip_count"] == len(values)
        assert _rank_ok(values, r["fare_p50"], 0.5, len(values))
        assert _rank_ok(values, r["fare_p90"], 0.9, len(values))


def test_top_pairs_are_the_busiest(trip_metrics):
    flows = {(r[0], r[1]): r[2] for r in marts.zone_pair_flows(trip_metrics).select(
        "pulocationid", "dolocationid", "trip_count").collect()}
    top = approx.top_zone_pairs(trip_metrics, 20).collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    twentieth = sorted(flows.values(), reverse=True)[19]
    for r in top:
        assert r["approx_trips"] == flows[(r["pulocationid"], r["dolocationid"])]
        assert r["approx_trips"] >= twentieth


def test_pagerank_matches_dense_solve(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (1, 4, 1.0), (5, 1, 1.0)]  # 4 has no out-edges
    e = spark.createDataFrame(edges, "src long, dst long, weight double")
    nodes = spark.createDataFrame([(i,) for i in range(1, 6)], "node long")
    got = {r["node"]: r["rank"] for r in graph.weighted_pagerank(spark, e, nodes).collect()}
    n, d = 5, 0.85
    m = np.zeros((n, n))
    out = {}
    for s, t, w in edges:
        out[s] = out.get(s, 0) + w
    for s, t, w in edges:
        m[t - 1, s - 1] += w / out[s]
    for s in range(1, n + 1):
        if s not in out:
            m[:, s - 1] = 1.0 / n
    want = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    for i in range(n):
        assert abs(got[i + 1] - want[i]) <= 1e-6 * want[i]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_zone_rank_matches_dense_solve(spark, tables, trip_metrics):
    got = {r["location_id"]: r["rank"] for r in graph.zone_flow_rank(spark, trip_metrics).collect()}
    edges = [tuple(r) for r in graph.flow_edges(trip_metrics).collect()]
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    assert sorted(got) == nodes
    index = {z: i for i, z in enumerate(nodes)}
    n, d = len(nodes), 0.85
    out = {}
    for s, t, w in edges:
        out[s] = out.get(s, 0.0) + w
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[index[t], index[s]] += w / out[s]
    for z in nodes:
        if z not in out:
            m[:, index[z]] = 1.0 / n
    want = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    assert max(abs(got[z] - want[index[z]]) / want[index[z]] for z in nodes) <= 1e-6


def test_borough_durations_within_rank_error(spark, tables, trip_metrics):
    loc = lookups.dim_locations(read_zones(spark, tables))
    got = approx.approx_duration_percentiles_by_borough(trip_metrics, loc).collect()
    joined = marts.pickup_side(trip_metrics, loc, borough="borough").select("borough", "trip_duration_minutes")
    values = {}
    for r in joined.collect():
        values.setdefault(r[0], []).append(r[1])
    for r in got:
        v = values[r["borough"]]
        assert _rank_ok(v, r["duration_p50"], 0.5, len(v)) and _rank_ok(v, r["duration_p95"], 0.95, len(v))
