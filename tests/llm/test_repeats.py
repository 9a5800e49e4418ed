"""Repeated strings and word sequences against brute force, over small made-up documents."""

import random

import numpy as np
import pytest

from tripyard.llm import recompression, suffix_dedup

SCHEMA = "doc_id bigint, text string, spans string"


def made_up_documents():
    random.seed(11)
    vocabulary = ["".join(random.choices("abcdeé", k=random.randint(1, 9))) for _ in range(60)]
    words = lambda n: " ".join(random.choices(vocabulary, k=n))
    passage, line = words(80), words(14)
    texts = [words(n) for n in (5, 12, 13, 40, 300)]
    texts += [texts[3], f"{words(20)} {passage} {words(9)}", f"{passage}\n{words(30)}", f"{words(7)}\t{line}", f"{line} {line}"]
    texts += ["same " * 150, "same " * 60, f"{passage[:150]}x{passage[151:]}", "a" * 500, "a" * 99, "b" * 100, "", None, " \n"]
    return list(enumerate(texts, start=3))


def cut_strings(rows, length=100):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone[at:at + length] = b"\x01" * length
            seen.add(window)
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def cut_words(rows, length=13):
    owner, out = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").split()
        gone = bytearray(len(words))
        for at in range(len(words) - length + 1):
            if owner.setdefault(tuple(words[at:at + length]), doc_id) != doc_id:
                gone[at:at + length] = b"\x01" * length
        out[doc_id] = " ".join(w for w, g in zip(words, gone) if not g)
    return out


@pytest.mark.parametrize("hot", [2, 100_000])
def test_repeats_match_brute_force(spark, hot):
    rows = made_up_documents()
    # A column named like one that the operator adds, a repeated row, and a row without an id.
    docs = spark.createDataFrame([(*r, "x") for r in [*rows, rows[4]]] + [(None, rows[4][1], "x")], SCHEMA)
    for operator, expected in ((suffix_dedup.without_repeated_strings, cut_strings(rows)),
                               (recompression.without_repeated_words, cut_words(rows))):
        found = operator(docs, hot=hot).collect()
        assert len(found) == len(rows) + 2
        for row in found:
            kept = row["kept"] if isinstance(row["kept"], str) else bytes(row["kept"])
            if row["doc_id"] is None:  # compared with nothing
                kept = kept if isinstance(kept, str) else kept.decode()
                assert kept == rows[4][1]
            else:
                assert kept == expected[row["doc_id"]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.without_repeated_strings(docs).count() == 0
    assert recompression.without_repeated_words(docs).count() == 0


def test_suffix_order_is_lexicographic_and_survives_hash_collisions(monkeypatch):
    rng = np.random.default_rng(4)
    rows = rng.integers(0, 3, (200, 12)).astype(np.uint8)
    group = np.sort(rng.integers(0, 9, 200))
    expected = sorted(range(200), key=lambda i: (group[i], rows[i].tobytes()))
    order, _ = suffix_dedup.sorted_suffixes(group, rows)
    assert rows[order].tolist() == rows[expected].tolist()
    monkeypatch.setattr(suffix_dedup, "prefix_hashes", lambda r: np.zeros((len(r), r.shape[1] + 1), np.uint64))
    order, lengths = suffix_dedup.sorted_suffixes(group, rows)
    assert rows[order].tolist() == rows[expected].tolist()
    same = [k for k in range(1, 200) if group[order[k]] == group[order[k - 1]]]
    assert all((rows[order[k], :lengths[k]] == rows[order[k - 1], :lengths[k]]).all() for k in same)
