"""Exact, near and line-wise copies against brute force, over small made-up documents."""

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tripyard.llm import exact_dedup, line_alignment, simhash
from tripyard.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, digest string, print string"


def test_exact_copies_even_when_digests_collide(spark):
    texts = ["a b", "ab", "a  b", None, "", " \n", "é", "abc", "ab\x0c", "a b"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    for digest in (exact_dedup.sha256, lambda text: F.lit("one digest for all")):
        found = exact_dedup.exact_duplicates(docs, digest).collect()
        assert len(found) == len(texts)
        assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found} == expected
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_state_remembers_earlier_arrivals(spark, scratch):
    first = spark.createDataFrame([(5, "x y"), (6, "z")], "doc_id bigint, text string")
    second = spark.createDataFrame([(1, "xy"), (2, "x  y")], "doc_id bigint, text string")
    for docs in (first, second):
        exact_dedup.log_arrivals(docs, f"{scratch}/arrivals")
        exact_dedup.update_index(spark, f"{scratch}/arrivals", f"{scratch}/checkpoint", f"{scratch}/index")
    index = {r["digest"]: (r["keep_id"], r["group_size"]) for r in spark.read.parquet(f"{scratch}/index").collect()}
    assert index == {hashlib.sha256(b"xy").hexdigest(): (2, 3), hashlib.sha256(b"z").hexdigest(): (6, 1)}


def test_near_copies_match_all_pairs(spark):
    random.seed(2)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "one", "One two", "one two"]
    for _ in range(12):
        base = random.choices(words, k=250)
        for _ in range(4):
            texts.append(" ".join(base))
            base[random.randrange(250)] = "changed"
    docs = spark.createDataFrame([(i + 7, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    prints = {i + 7: simhash.fingerprint_of(t) & (1 << 64) - 1 for i, t in enumerate(texts)}
    root = {i: i for i in prints}
    for _ in prints:  # smallest reachable id, by repeated relaxation over all pairs
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == root
    assert len(set(root.values())) < len(texts) - 12
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i + 1, i) for i in range(40)]
    star = [(i, 100) for i in range(101, 130)]
    found = connected_components(spark.createDataFrame(path + star, "node bigint, low bigint")).collect()
    assert {r["node"]: r["root"] for r in found} == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_aligned_lines_leave_the_later_document(spark):
    block = [f"a line of shared text that is long enough, number {i}" for i in range(4)]
    texts = ["\n".join(["first", *block, "end"]), "\n".join(["other", *block[:2], "new line", *block[2:], "first"]),
             "first\nend", None, "", "\n".join(block)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in line_alignment.without_aligned_lines(docs).collect()}
    assert [found[i]["text"] for i in range(6)] == [texts[0], "other\nnew line\nfirst", "first\nend", None, "", ""]
    assert [found[i]["n_removed"] for i in range(6)] == [0, 4, 0, 0, 0, 4]
    assert line_alignment.without_aligned_lines(docs.limit(0)).count() == 0


def test_blank_lines_do_not_split_or_hide_copies(spark):
    verse = "\n\n".join(f"short line number {n}" for n in range(6))
    long = "a line that is long enough to be a block of its own, as it has more than eighty characters"
    texts = [verse, f"intro\n{verse}\nend", long, f"one\n\n{long}\n \ntwo", f"three\n{long}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    found = {r["doc_id"]: r["text"] for r in line_alignment.without_aligned_lines(docs).collect()}
    assert [found[i] for i in range(5)] == [verse, "intro\nend", long, "one\n\n \ntwo", "three"]


def test_block_is_found_when_its_lines_came_first_elsewhere(spark):
    lines = [f"line {n} of a passage, too short alone" for n in range(5)]
    passage = "\n".join(lines)
    texts = [*(f"{n}\n{line}" for n, line in enumerate(lines)), f"source\n{passage}", f"copy\n{passage}\nend"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in line_alignment.without_aligned_lines(docs).collect()}
    assert [found[i] for i in range(7)] == [*texts[:6], "copy\nend"]


def test_index_of_a_long_block_does_not_depend_on_its_surroundings():
    random.seed(9)
    for _ in range(300):
        block = [(random.randint(1, 99), random.choice([3, 20, 45, 90])) for _ in range(random.randint(1, 9))]
        block = [(0, 0) if random.random() < 0.2 else line for line in block]
        if sum(size for _, size in block) < 80:
            continue
        around = [[(random.randint(100, 999), 30)] * random.randint(0, 3) for _ in range(4)]
        one, other = (set(line_alignment.index_keys(*np.array(before + block + after).T, 80).tolist())
                      for before, after in (around[:2], around[2:]))
        alone = line_alignment.index_keys(*np.array(block).T, 80).tolist()
        assert set(alone) <= one & other


def test_repeated_and_moved_blocks_match_brute_force(spark):
    """Every line with text inside a common block of 80 characters goes, wherever and however often the block occurs."""
    random.seed(12)
    pool = [f"{n} " + "x" * random.choice([3, 20, 45, 90]) for n in range(9)] + [""]
    texts = [random.choices(pool, k=random.randint(0, 14)) for _ in range(60)]
    passage = pool[:5] * 2
    texts += [["a", *passage, "b"], ["c", *passage[3:8], "d", *passage[:4], "e", *passage], ["f"]]

    def removed(later, earlier):
        gone = set()
        for i, j in ((i, j) for i in range(len(later)) for j in range(len(earlier))):
            n = 0
            while i + n < len(later) and j + n < len(earlier) and later[i + n] == earlier[j + n]:
                n += 1
            if sum(map(len, later[i:i + n])) >= 80:
                gone.update(range(i, i + n))
        return gone

    docs = spark.createDataFrame([(i, "\n".join(t), "own") for i, t in enumerate(texts)], "doc_id bigint, text string, _removed string")
    found = {r["doc_id"]: r for r in line_alignment.without_aligned_lines(docs).collect()}
    for i, lines in enumerate(texts):
        gone = set().union(*(removed(lines, t) for t in texts[:i]))
        kept = [line for k, line in enumerate(lines) if line and k not in gone]
        assert [line for line in found[i]["text"].split("\n") if line] == kept
        assert found[i]["_removed"] == "own" and found[i]["n_removed"] <= len(gone)


def test_texts_that_share_an_id_lose_only_their_own_lines(spark):
    copied = "a line that is long enough to be a block of its own, as it has more than eighty characters"
    rows = [(1, copied), (2, f"own\n{copied}\nend"), (2, "other\nwords\nend")]
    found = line_alignment.without_aligned_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["text"], r["n_removed"]) for r in found} == {(copied, 0), ("own\nend", 1), ("other\nwords\nend", 0)}


def test_patience_blocks_are_common_and_in_order():
    random.seed(8)
    for _ in range(300):
        a, b = (random.choices("abcdefgh", k=random.randint(0, 12)) for _ in range(2))
        last = (0, 0)
        for i, j, n in line_alignment.patience_blocks(a, b):
            assert a[i:i + n] == b[j:j + n] and (i, j) >= last and i >= last[0] and j >= last[1]
            last = (i + n, j + n)
    assert line_alignment.patience_blocks(list("xabcy"), list("abcz")) == [(1, 0, 3)]
