"""Removal of repeated word sequences by recompression.

A document starts as a row of word names.  Each round names runs of one symbol,
then pairs of a left and a right symbol, where a symbol's side is a bit of its
name.  A name is a hash of what it stands for, so it is the same in every
document without a shared dictionary, and equal stretches of text get the same
symbols inside.

Every symbol keeps the stretch of words that decided its existence.  A window of
words that contains this stretch has the symbol wherever the window occurs.  Each
window takes the best-ranked symbol among those as its anchor; anchors
shared by documents reveal the repeats, and the windows' words verify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.repeats import HOT_ANCHOR, anchor_batch, merged, pack, repeated_spans, runs, unpacker

WINDOW_WORDS = 13
ROUNDS = 2
_CHUNK = 1 << 17
_NONE = np.uint64((1 << 64) - 1)
_PLACE = np.uint64((1 << 20) - 1)
_BASE = 0xD1342543DE82EF95


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def recompress(names: np.ndarray, wall: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of all pair symbols of ``rounds`` rounds, with the stretches of words that decide them.

    ``wall`` marks the ends of documents.  They join nothing, and whatever
    depends on one has it in its stretch.
    """
    low, high = np.arange(len(names)), np.arange(1, len(names) + 1)
    found = []
    for _ in range(rounds):
        same = (names[1:] == names[:-1]) & ~wall[1:] & ~wall[:-1]
        start = np.flatnonzero(np.r_[True, ~same])
        end = np.r_[start[1:], len(names)] - 1
        length = (end - start + 1).astype(np.uint64)
        names = np.where(length > 1, _mixed(names[start] + length), names[start])
        low, high, wall = low[np.maximum(start - 1, 0)], high[np.minimum(end + 1, len(high) - 1)], wall[start]

        is_left = (_mixed(names) & np.uint64(1)).astype(bool) & ~wall
        is_right = ~is_left & ~wall
        joined = np.r_[is_left[:-1] & is_right[1:], False]
        second = np.r_[False, joined[:-1]]
        pair = np.flatnonzero(joined)
        pair_names = _mixed(names[pair] * np.uint64(_BASE) + names[pair + 1])
        found.append((pair_names, low[pair], high[pair + 1]))
        # An unjoined symbol depends on the neighbour it could have joined.
        low_next = np.where(is_right & ~second, np.r_[low[:1], low[:-1]], low)
        high_next = np.where(is_left & ~joined, np.r_[high[1:], high[-1:]], high)
        names = names.copy()
        names[pair], high_next[pair] = pair_names, high[pair + 1]
        names, low, high, wall = names[~second], low_next[~second], high_next[~second], wall[~second]
    return tuple(np.concatenate(x) for x in zip(*found))


def window_anchors(names: np.ndarray, wall: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per run of windows with one anchor: the anchor's name, the first window and the number of windows.

    A window without a symbol of its own, as in long runs of one word, is its own anchor.
    """
    n = len(names) - WINDOW_WORDS + 1
    powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(names), _BASE, np.uint64)])
    inverses = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(names), pow(_BASE, -1, 1 << 64), np.uint64)])
    prefix = np.r_[np.uint64(0), np.cumsum(names * powers[:-1])]

    def words_hash(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((prefix[stop] - prefix[start]) * inverses[start])

    symbols, low, high = recompress(names, wall)
    fits = high - low <= WINDOW_WORDS
    symbols, low, high = symbols[fits], low[fits], high[fits]
    symbols = _mixed(symbols + words_hash(low, high))
    # More windows contain a short stretch, so its symbol ranks higher: fewer anchors cover all windows.
    favour = np.where(high - low <= WINDOW_WORDS // 2, 2, 0).astype(np.uint64)
    ranked = symbols >> favour & ~_PLACE | np.arange(len(symbols), dtype=np.uint64)
    best = np.full(len(names), _NONE)
    for length in range(1, WINDOW_WORDS + 1):  # the best symbol within each stretch of this length
        if length > 1:
            best = np.minimum(best[:-1], best[1:])
        own = high - low == length
        np.minimum.at(best, low[own], ranked[own])
    walls = np.r_[0, np.cumsum(wall)]
    whole = walls[WINDOW_WORDS:] == walls[:n]
    alone = best == _NONE
    start = np.arange(n)
    own_hash = np.zeros(n, np.uint64)
    own_hash[alone] = words_hash(start[alone], start[alone] + WINDOW_WORDS)
    chosen = np.where(alone, len(symbols) + start, (best & _PLACE).astype(np.int64))
    starts, counts = runs(np.where(whole, chosen, -1))
    at = chosen[starts]
    single = at >= len(symbols)
    anchors = own_hash[starts]
    anchors[~single] = symbols[at[~single]]
    return anchors, starts, counts


def _stretches(ids: list, texts: list) -> Iterator[list[tuple[int, int, list[bytes]]]]:
    """Documents' words in groups of bounded size; a long document continues with the windows that a cut would split."""
    group, size = [], 0
    for doc_id, text in zip(ids, texts):
        words = (text or "").encode().split()
        for at in range(0, max(len(words) - WINDOW_WORDS + 1, 0), _CHUNK):
            part = words[at:at + _CHUNK + WINDOW_WORDS - 1]
            if group and size + len(part) > _CHUNK:
                yield group
                group, size = [], 0
            group.append((doc_id, at, part))
            size += len(part) + 1
    if group:
        yield group


def find_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of every window of every document."""
    for batch in batches:
        for group in _stretches(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            begins = np.cumsum([1, *(len(words) + 1 for _, _, words in group)])
            names, wall = np.zeros(begins[-1], np.uint64), np.zeros(begins[-1], bool)
            wall[0], wall[begins[1:] - 1] = True, True
            for begin, (_, _, words) in zip(begins, group):
                names[begin:begin + len(words)] = [xxhash.xxh3_64_intdigest(w) for w in words]
            anchors, starts, counts = window_anchors(names, wall)
            owner = np.searchsorted(begins, starts, "right") - 1
            ids, offsets = np.array([g[0] for g in group], np.int64), np.array([g[1] for g in group])
            first = starts - begins[owner] + offsets[owner]
            yield anchor_batch(anchors, ids[owner], pack(first, np.zeros_like(first), counts))


def words_of_text(data: bytes) -> Callable[[int, int], bytes]:
    words = data.split()
    return lambda start, stop: b" ".join(words[start:stop])


def earlier_windows(anchors, ids, first, before, count, around):
    """Which windows of each row have the words of a window in a document with a smaller id."""
    n = len(ids)
    low, high, found = np.full(n, WINDOW_WORDS), np.full(n, -1), np.zeros(n, np.int64)
    owner: dict[bytes, int] = {}
    anchor = None
    for i, (a, doc_id, windows, text) in enumerate(zip(anchors.tolist(), ids.tolist(), count.tolist(), around)):
        if a != anchor:
            anchor, owner = a, {}
        words = text.split(b" ")
        again = [k for k in range(windows)
                 if owner.setdefault(b" ".join(words[k:k + WINDOW_WORDS]) if windows > 1 else text, doc_id) != doc_id]
        if again:
            low[i], high[i], found[i] = again[0], again[-1], len(again)
    return low, high, found


def without_repeated_words(docs: DataFrame, hot: int = HOT_ANCHOR) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: each document's words without sequences that earlier documents have.

    A word goes when a window of 13 words over it also occurs in a document with
    a smaller ``doc_id``.  ``kept`` is what remains, joined by single spaces.  Null
    texts have no words; rows that repeat a ``doc_id`` count as one document.
    """
    @F.pandas_udf("n_words bigint, n_removed bigint, kept string")
    def apart(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for data, found in zip(map(unpacker(), texts), spans):
            words, cuts = data.split(), merged(found)
            edges = [0, *(edge for cut in cuts for edge in cut), len(words)]
            kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    found = repeated_spans(docs, WINDOW_WORDS, find_anchors, words_of_text, earlier_windows, hot)
    return found.select("doc_id", apart("packed", "spans").alias("found")).select("doc_id", "found.*")
