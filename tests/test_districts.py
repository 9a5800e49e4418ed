"""Zone districts against their definition, over random flows and the given trips."""

import numpy as np

from tripyard.operators.districts import improve, modularity, zone_districts
from tripyard.plans import trips

FLOWS = "pulocationid long, dolocationid long, trip_count long"


def by_definition(links, group):
    total, score = links.sum(), 0.0
    for district in set(group):
        inside = [i for i, g in enumerate(group) if g == district]
        stay = sum(links[i][j] for i in inside for j in inside)
        ends = sum(links[i].sum() + links[:, i].sum() for i in inside)
        score += stay / total - (ends / (2 * total)) ** 2
    return score


def assert_settled(links, group):
    """No zone can move and no two districts can merge to a higher score."""
    score, n = modularity(links, group), len(group)
    for zone in range(n):
        for district in {*group, max(group) + 1}:
            changed = group.copy()
            changed[zone] = district
            assert modularity(links, changed) <= score + 1e-9
    for one in set(group):
        for other in set(group):
            assert modularity(links, np.where(group == one, other, group)) <= score + 1e-9


def test_no_move_or_merge_improves_random_flows():
    random = np.random.default_rng(3)
    for _ in range(60):
        n = int(random.integers(1, 9))
        links = random.integers(0, 9, (n, n)) * (random.random((n, n)) < 0.5) * 1.0
        links[0, 0] += 1
        start = random.integers(0, 3, n)
        group = improve(links, start)
        assert abs(modularity(links, group) - by_definition(links, group)) < 1e-12
        assert modularity(links, group) >= modularity(links, start) - 1e-12
        assert_settled(links, group)


def test_two_busy_areas_become_districts(spark):
    rows = [(1, 2, 90), (2, 3, 80), (3, 1, 70), (3, 11, 2), (11, 12, 90), (12, 13, 60), (99, 12, 9), (None, 5, 4)]
    locations = spark.createDataFrame([(1, "A"), (11, "A"), (2, None), (2, "B")], "location_id long, borough string")
    found = zone_districts(spark.createDataFrame(rows, FLOWS), locations)
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (11, 11), (12, 11), (13, 11), (99, 11)}
    assert zone_districts(spark.createDataFrame([], FLOWS), locations).count() == 0
