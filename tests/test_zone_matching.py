"""Zone matching against all possible pairings of small made-up lists."""

import itertools
import random

from tripyard.operators.zone_matching import cheapest_pairs, match_zones

ZONES = "location_id int, zone string, borough string"


def test_pairing_is_the_cheapest_of_all():
    random.seed(5)
    for _ in range(300):
        n, m = random.randint(0, 4), random.randint(0, 4)
        costs = {i: {j: random.randint(0, 7) for j in range(m) if random.random() < 0.7} for i in range(n)}
        pairs = cheapest_pairs(costs, 6)
        assert len(set(pairs.values())) == len(pairs)
        # Columns beyond m stand for staying alone.
        least = min(sum(costs[i].get(j, 6 if j >= m else 99) for i, j in enumerate(chosen))
                    for chosen in itertools.permutations(range(m + n), n))
        assert sum(costs[i][j] for i, j in pairs.items()) + 6 * (n - len(pairs)) == least


def test_zones_keep_their_partner_under_new_ids_and_spellings(spark):
    old = [(1, "Alder Hill", "North"), (2, "Alder Mill", "North"), (3, "Quay", "South"), (4, "Quay", "North"),
           (5, None, "North"), (6, "Quay", None), (7, "Twin", "South"), (7, "Twin", "South"), (None, "Elm Park", "South")]
    new = [(91, "ALDER MILL", "North"), (92, "ALDR HLL", "North"), (93, "QUAYS", "South"), (94, "Quay", None),
           (95, "Twin", "South"), (96, "Twins", "South"), (97, "A wholly different place", "North"), (98, "elm park", "South")]
    found = match_zones(spark.createDataFrame(old, ZONES), spark.createDataFrame(new, ZONES))
    assert found.dtypes == [("location_id", "bigint"), ("new_location_id", "bigint"), ("edits", "int")]
    rows = sorted((tuple(r) for r in found.collect()), key=str)
    assert rows == sorted([(1, 92, 2), (2, 91, 0), (3, 93, 1), (4, None, None), (5, None, None), (6, None, None),
                           (7, 95, 0), (7, 96, 1), (None, 98, 0)], key=str)
    assert match_zones(spark.createDataFrame([], ZONES), spark.createDataFrame(new, ZONES)).count() == 0
