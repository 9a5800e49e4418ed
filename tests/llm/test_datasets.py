"""Manifests, shards and rearranged texts against brute force, over small made-up documents."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tripyard.llm import fill_in_middle, merkle_manifest, sharding
from tripyard.llm.numbering import number_rows

SCHEMA = "doc_id bigint, text string, row string, place string, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def rebuilt_versions(rows):
    """The whole tree built anew for every changed row: {(key, digest): (subroot, root, version root)}."""
    groups = defaultdict(list)
    for group, key, own, changed in rows:
        groups[group].append((key, own, changed))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for group in order:
        groups[group].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    subroots = {g: levels([own for _, own, _ in groups[g]])[-1][0] for g in order}
    root = levels([subroots[g] for g in order])[-1][0]
    found = {}
    for group in order:
        for i, (key, own, changed) in enumerate(groups[group]):
            leaves = [own for _, own, _ in groups[group]]
            leaves[i] = changed or own
            roots = subroots | {group: levels(leaves)[-1][0]}
            found[key, own] = subroots[group], root, levels([roots[g] for g in order])[-1][0]
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "b": 9}, {"a": 600, "é": 8, "z": 65, None: 3}, {f"g{i}": 1 + i % 3 for i in range(70)}])
def test_versions_equal_trees_built_anew(spark, sizes):
    rows = [(group, None if n == 0 else 10 * n, digest(str(group), str(n)), digest("new", str(n)) if n % 37 == 1 or n < 2 else None)
            for group, size in sizes.items() for n in range(size)]
    expected = rebuilt_versions(rows)
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "tree string, place bigint, digest string, block string")
    found = merkle_manifest.tree_versions(df, "tree", "place", "digest", "block").collect()
    assert len(found) == len(rows)
    assert {(r["key"], r["digest"]): (r["subroot"], r["root"], r["version_root"]) for r in found} == expected
    changed = {own: new for _, _, own, new in rows}
    assert all(bool(r["copied"]) == bool(changed[r["digest"]]) for r in found)


def test_manifest_of_nothing(spark):
    df = spark.createDataFrame([], "tree string, place bigint, digest string, block string")
    assert merkle_manifest.tree_versions(df, "tree", "place", "digest", "block").count() == 0


def test_row_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(5, None, "-", "é")], "a int, b string, c string, d string")
    assert row.select(merkle_manifest.row_digest("a", "b", "c", "d")).first()[0] == digest("1:5", "-", "1:-", "2:é")


def test_numbers_are_gapless_though_one_group_and_one_row_prevail(spark):
    rows = [("hot", 1)] * 500 + [("hot", i) for i in range(300)] + [(None, i) for i in range(7)] + [("x", None)]
    found = number_rows(spark.createDataFrame(rows, "g string, k bigint"), ["g"], ["k"], "n").collect()
    groups = defaultdict(list)
    for r in found:
        groups[r["g"]].append((r["n"], r["k"], r["group_rows"]))
    assert Counter((r["g"], r["k"]) for r in found) == Counter(rows)
    for own in groups.values():
        own.sort()
        assert [n for n, _, _ in own] == list(range(len(own))) and {size for _, _, size in own} == {len(own)}
        assert (keys := [-1 if k is None else k for _, k, _ in own]) == sorted(keys)


def scanned_best_fit(sizes, capacity):
    """Best fit by looking at every shard."""
    rooms, shards = [], []
    for size in sizes:
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= size]
        shard = min(fitting)[1] if fitting else len(rooms)
        if not fitting:
            rooms.append(capacity)
        rooms[shard] -= size
        shards.append(shard)
    return shards


def test_best_fit_takes_the_tightest_shard():
    random.seed(4)
    for _ in range(50):
        sizes = sorted((random.randint(1, 60) for _ in range(random.randint(1, 80))), reverse=True)
        assert sharding.best_fit_decreasing(sizes, 60) == scanned_best_fit(sizes, 60)


def test_packing_is_nearly_even_beside_a_huge_group():
    random.seed(5)
    sizes = [random.randint(1, 400) for _ in range(3000)] + [10 ** 6]
    loads = Counter()
    for size, shard in zip(sizes, sharding.pack(sizes, 4)):
        loads[shard] += size
    others = sorted(loads.values())[:3]
    assert max(loads.values()) == 10 ** 6 and others[-1] - others[0] <= 3
    assert sharding.pack([], 4) == [] and sorted(sharding.pack([5, 5], 8)) == [0, 1]


def test_shards_keep_copies_together(spark):
    random.seed(6)
    texts = ["copy " * 40] * 60 + [None, "", "é", "x" * 5000] + ["w " * random.randint(0, 300) for _ in range(400)]
    docs = spark.createDataFrame([(None if i == 3 else i, t, "a", "b", "c") for i, t in enumerate(texts)], SCHEMA)
    found = sharding.pack_shards(docs, 3).collect()
    loads, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[texts[3 if r["doc_id"] is None else r["doc_id"]] or ""].add(r["shard"])
    assert len(found) == len(texts) and sum(loads.values()) == sum(len((t or "").encode()) + 1 for t in texts)
    assert max(loads.values()) - min(loads.values()) < 100
    assert all(len(shards) == 1 for shards in homes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sharding.pack_shards(docs.limit(0), 3).count() == 0


def expected_form(doc_id, text, rate, share):
    """The rearranged text by plain slicing of its lines."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    hexed = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, chance, order = (int(hexed[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or "<M>" in text or chance % 100 >= rate:
        return len(lines), "plain", None, None, text
    if order % 100 < share:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_come_back(spark):
    random.seed(7)
    texts = [None, "", "\n", "one", "a\n", "a <M> b\nc\n", "long\n" * 60_000, "é" * 70_000 + "\n\n" + "ü" * 70_000]
    texts += ["".join(random.choices("ab\n é\r", k=random.randint(1, 60))) for _ in range(120)]
    rows = [(None if i == 9 else i, t, "a", "b", "c") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[3:5], SCHEMA)
    for rate, share in ((100, 50), (60, 0)):
        expected = [(i, *expected_form(i, t or "", rate, share), t or "") for i, t, *_ in rows + rows[3:5]]
        found = fill_in_middle.fill_in_middle(docs, 7, rate, share).collect()
        assert Counter(map(tuple, found)) == Counter((*row[:-2], digest(row[-2]), digest(row[-1])) for row in expected)
        outputs = defaultdict(str)
        for r in fill_in_middle.output_pieces(docs, 7, rate, share).collect():
            assert len(r["piece"]) <= fill_in_middle.PIECE_CHARS + 3
            outputs[r["doc_id"], r["row"]] += r["piece"]
        assert Counter((i, text) for (i, _), text in outputs.items()) == Counter((row[0], row[-2]) for row in expected)
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
