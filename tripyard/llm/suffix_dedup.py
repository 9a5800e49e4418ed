"""Removal of repeated byte strings by a hash-compared suffix sort.

Suffixes of all documents that start at the same anchor text are sorted with a
mergesort.  Two suffixes are compared by the length of their common extension,
found by binary search over polynomial prefix hashes, and the byte after it.
Sorted neighbours are then checked byte by byte, so a hash collision cannot join
different strings.  Sorting the reversed texts before the anchors in the same way
gives the common extensions to the left; together they tell which strings of the
wanted length are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.repeats import HOT_ANCHOR, anchor_batch, merged, pack, repeated_spans, runs, unpacker

MATCH_BYTES = 100
GRAM_BYTES = 32
_GRAMS = MATCH_BYTES - GRAM_BYTES + 1  # grams in a window
_CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


_POWERS, _INVERSES = _powers(_BASE, _CHUNK + MATCH_BYTES), _powers(_INVERSE, _CHUNK + MATCH_BYTES)


def prefix_hashes(rows: np.ndarray) -> np.ndarray:
    """Polynomial hashes, modulo 2**64, of every prefix along the last axis, the empty one first."""
    terms = (rows.astype(np.uint64) + np.uint64(1)) * _POWERS[:rows.shape[-1]]
    hashes = np.zeros((*rows.shape[:-1], rows.shape[-1] + 1), np.uint64)
    np.cumsum(terms, axis=-1, out=hashes[..., 1:])
    return hashes


def window_anchors(data: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The gram with the smallest hash, leftmost among equals, of each window of ``data``.

    ``whole`` tells which windows lie in one document.  Returns, per run of
    windows with the same anchor, its hash, position, first window and length.
    """
    hashes = prefix_hashes(data)
    n = len(data) - GRAM_BYTES + 1
    grams = (hashes[GRAM_BYTES:] - hashes[:n]) * _INVERSES[:n]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    place = np.uint64((1 << 20) - 1)
    least = grams & ~place | np.arange(n, dtype=np.uint64)
    reach = 1
    while 2 * reach <= _GRAMS:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n - _GRAMS + 1], least[_GRAMS - reach:])
    chosen = np.where(whole, (least & place).astype(np.int64), -1)
    starts, lengths = runs(chosen)
    return grams[chosen[starts]], chosen[starts], starts, lengths


def find_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of every window of every document, some hundred thousand bytes at a time."""
    for batch in batches:
        texts = batch.column("text").fill_null("").cast(pa.large_binary())
        ids = batch.column("doc_id").to_numpy()
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if bounds[-1] - bounds[0] < MATCH_BYTES:
            continue
        data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        for at in range(0, len(data) - MATCH_BYTES + 1, _CHUNK):
            part = data[at:at + _CHUNK + MATCH_BYTES - 1]
            whole = np.ones(len(part) - MATCH_BYTES + 1, bool)
            for end in bounds[np.searchsorted(bounds, at, "right"):np.searchsorted(bounds, at + len(part))]:
                whole[max(0, end - at - MATCH_BYTES + 1):end - at] = False
            anchors, positions, starts, lengths = window_anchors(part, whole)
            owner = np.searchsorted(bounds, starts + at, "right") - 1
            yield anchor_batch(anchors, ids[owner], pack(positions + at - bounds[owner], positions - starts, lengths))


def sorted_suffixes(group: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``rows`` within their groups, and each sorted row's common length with the row before it.

    ``group`` numbers the rows' groups in rising order.  All groups are merged at
    once, each pass doubling the sorted runs; a row finds its place in the other
    run by binary search.
    """
    n, width = rows.shape
    hashes = prefix_hashes(rows)
    first = np.searchsorted(group, group, "left")
    size = np.searchsorted(group, group, "right") - first
    inside = np.arange(n) - first
    order = np.arange(n)

    def common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(x), np.int64), np.full(len(x), width)
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = hashes[x, middle] == hashes[y, middle]
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    run = 1
    while run < size.max():
        number = inside // run
        other = (number ^ 1) * run
        at = np.flatnonzero(other < size)
        mine, base, is_later = order[at], first[at] + other[at], (number[at] & 1) == 1
        low, high = np.zeros(len(at), np.int64), np.minimum(run, size[at] - other[at])
        while (open_ := low < high).any():
            middle = (low + high) // 2
            rival = order[np.where(open_, base + middle, at)]
            length = common(rival, mine)
            last = np.minimum(length, width - 1)
            before = np.where(length == width, is_later, rows[rival, last] < rows[mine, last])
            low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
        order = order.copy()
        order[first[at] + (number[at] & ~1) * run + (inside[at] - number[at] * run) + low] = mine
        run *= 2

    def verified(order: np.ndarray) -> tuple[np.ndarray, bool]:
        differ = rows[order[1:]] != rows[order[:-1]]
        length = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        last = np.minimum(length, width - 1)
        right = (group[order[1:]] != group[order[:-1]]) | (length == width) | (rows[order[:-1], last] < rows[order[1:], last])
        return np.r_[0, length], bool(right.all())

    lengths, right = verified(order)
    if not right:  # two different texts had one hash
        order = np.array(sorted(range(n), key=lambda i: (group[i], rows[i].tobytes())), np.int64)
        lengths, _ = verified(order)
    lengths[np.r_[True, group[order[1:]] != group[order[:-1]]]] = -1
    return order, lengths


def earlier_strings(anchors, ids, first, before, count, around):
    """Which windows of each row start with equal text in an earlier row of the same anchor."""
    n = len(ids)
    most = _GRAMS - 1
    table = np.zeros((n, most + MATCH_BYTES), np.uint8)
    sizes = np.fromiter(map(len, around), np.int64, n)
    row = np.repeat(np.arange(n), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(most - before, sizes)
    table[row, column] = np.frombuffer(b"".join(around), np.uint8)
    group = np.cumsum(np.r_[0, anchors[1:] != anchors[:-1]])
    right_order, right = sorted_suffixes(group, table[:, most:])
    left_order, left = sorted_suffixes(group, table[:, most - 1::-1])
    position = first + before
    low, high, found = np.full(n, MATCH_BYTES), np.full(n, -1), np.zeros(n, np.int64)
    right_class, left_class = np.empty(n, np.int64), np.empty(n, np.int64)
    for left_bytes in range(_GRAMS):
        inside = np.flatnonzero((left_bytes <= before) & (left_bytes > before - count))
        if not len(inside):
            continue
        right_class[right_order] = np.cumsum(right < MATCH_BYTES - left_bytes)
        left_class[left_order] = np.cumsum(left < left_bytes)
        _, start, of = np.unique(right_class[inside] * (n + 1) + left_class[inside], return_index=True, return_inverse=True)
        origin = inside[start[of]]
        again = (ids[origin] != ids[inside]) | (position[origin] != position[inside])
        rows, offset = inside[again], (before - left_bytes)[inside[again]]
        found[rows] += 1
        low[rows], high[rows] = np.minimum(low[rows], offset), np.maximum(high[rows], offset)
    return low, high, found


def bytes_of(data: bytes) -> Callable[[int, int], bytes]:
    return lambda start, stop: data[start:stop]


def without_repeated_strings(docs: DataFrame, hot: int = HOT_ANCHOR) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)``: each document's UTF-8 bytes without strings that start earlier.

    A byte goes when a string of 100 bytes over it also starts in a document with
    a smaller ``doc_id``, or earlier in the same document.  ``spans`` are the
    removed runs and ``kept`` the remaining bytes.  Null counts as empty; rows that
    repeat a ``doc_id`` with its text get the same result each.
    """
    @F.pandas_udf("n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary")
    def apart(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for data, found in zip(map(unpacker(), texts), spans):
            cuts = merged(found)
            edges = [0, *(edge for cut in cuts for edge in cut), len(data)]
            rows.append((len(data), [{"start": a, "stop": b} for a, b in cuts],
                         b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(rows, columns=["n_bytes", "spans", "kept"])

    found = repeated_spans(docs, MATCH_BYTES, find_anchors, bytes_of, earlier_strings, hot)
    return found.select("doc_id", apart("packed", "spans").alias("found")).select("doc_id", "found.*")
