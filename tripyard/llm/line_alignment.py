"""Line deduplication by aligning pairs of overlapping documents.

An index of hashes names, for every line and every run of neighbouring lines that
several documents hold, the first of them.  Runs are just long enough to be
deleted, so they find the source of a block whose lines each came first
elsewhere.  Each later document is paired with the first holders of its lines and
runs, so a text with very many copies adds one pair per copy and line and never all
pairs.  A pair is aligned with patience diff: lines that occur once in both
documents are the anchors, and blocks grow from them.  Aligned blocks are deleted
from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.session import scratch_path

MIN_BLOCK_CHARS = 80
BLANK = 0  # hash of every line without text


def _anchors(a: list, b: list) -> list[tuple[int, int]]:
    """Positions of lines with text that occur once in each, as the longest series that rises in both."""
    once_a, once_b = Counter(a), Counter(b)
    at = {line: j for j, line in enumerate(b) if once_b[line] == 1}
    shared = [(i, at[line]) for i, line in enumerate(a) if once_a[line] == 1 and line in at and line != BLANK]
    tops: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(shared):
        pile = bisect_left(tops, j)
        back.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(j)
            piles.append(k)
        else:
            tops[pile], piles[pile] = j, k
    series, k = [], piles[-1] if piles else -1
    while k >= 0:
        series.append(shared[k])
        k = back[k]
    return series[::-1]


def patience_blocks(a: list, b: list) -> list[tuple[int, int, int]]:
    """Aligned blocks ``(start in a, start in b, length)``, in order.

    Equal lines at either end of a stretch are aligned first; then the anchors
    split the stretch and each part is aligned on its own.
    """
    pairs, stretches = [], [(0, len(a), 0, len(b))]
    while stretches:
        i, i_end, j, j_end = stretches.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        anchors = [(i + x, j + y) for x, y in _anchors(a[i:i_end], b[j:j_end])]
        for (x, y), (x_end, y_end) in zip(anchors, [*anchors[1:], (i_end, j_end)]):
            stretches.append((x, x_end, y, y_end))
        if anchors:
            stretches.append((i, anchors[0][0], j, anchors[0][1]))
    blocks: list[tuple[int, int, int]] = []
    for i, j in sorted(pairs):
        if blocks and blocks[-1][0] + blocks[-1][2] == i and blocks[-1][1] + blocks[-1][2] == j:
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def shortest_runs(hashes: np.ndarray, sizes: np.ndarray, min_chars: int) -> list[tuple[int, int]]:
    """First and last lines of the shortest runs of ``min_chars`` from and up to each line with text.

    Every line of a block that is long enough lies in a run within that block.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    starts = ends - sizes
    text = np.flatnonzero(hashes != BLANK)
    last = np.searchsorted(ends, starts[text] + min_chars)
    first = np.searchsorted(starts, ends[text] - min_chars, "right") - 1
    found = {(a, b) for a, b in zip(text.tolist(), last.tolist()) if b < len(ends)}
    found.update((a, b) for a, b in zip(first.tolist(), text.tolist()) if a >= 0)
    return sorted(found)


def run_keys(hashes: np.ndarray, runs: list[tuple[int, int]]) -> list[int]:
    content = memoryview(np.ascontiguousarray(hashes, np.int64)).cast("B")
    return [xxhash.xxh64_intdigest(content[8 * a:8 * b + 8]) - (1 << 63) for a, b in runs]


def common_lines(later: np.ndarray, sizes: np.ndarray, earlier: np.ndarray, min_chars: int) -> list[int]:
    """Positions in ``later`` of the blocks of at least ``min_chars`` characters that ``earlier`` has too.

    One alignment keeps the order of both documents and needs unique lines.  Blocks
    that moved or recur are left over; they are aligned by their runs of lines, each
    with any place in ``earlier`` that has the run.
    """
    aligned = np.zeros(len(later) + 1, np.int64)  # +1 where a block starts, -1 after its end
    chars = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    for start, _, length in patience_blocks(later.tolist(), earlier.tolist()):
        if chars[start + length] - chars[start] >= min_chars:
            aligned[start] += 1
            aligned[start + length] -= 1
    left = (np.cumsum(aligned[:-1]) == 0) & (later != BLANK)
    if (left & np.isin(later, earlier)).any():
        size_of = dict(zip(later.tolist(), sizes.tolist()))
        # A line that only the earlier document has ends every run, so its length doesn't matter.
        earlier_sizes = np.array([size_of.get(line, min_chars) for line in earlier.tolist()], np.int64)
        known = set(run_keys(earlier, shortest_runs(earlier, earlier_sizes, min_chars)))
        n_left = np.r_[0, np.cumsum(left)]
        runs = [(a, b) for a, b in shortest_runs(later, sizes, min_chars) if n_left[b + 1] > n_left[a]]
        for (a, b), key in zip(runs, run_keys(later, runs)):
            if key in known:
                aligned[a] += 1
                aligned[b + 1] -= 1
    return np.flatnonzero(np.cumsum(aligned[:-1])).tolist()


def index_keys(hashes: np.ndarray, sizes: np.ndarray, min_chars: int) -> np.ndarray:
    """Distinct hashes of the lines with text and of the shortest runs of several lines."""
    runs = [(a, b) for a, b in shortest_runs(hashes, sizes, min_chars) if a < b]
    return np.unique(np.concatenate([hashes[hashes != BLANK], np.array(run_keys(hashes, runs), np.int64)]))


def overlapping_pairs(lines: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """``(later, earlier)`` document ids: each document with the first holders of its lines and runs of lines.

    ``lines`` has ``doc_id``, ``hashes`` and ``sizes``.  Blank lines pair nothing.
    """
    @F.pandas_udf("array<bigint>")
    def keys(hashes: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([index_keys(h, n, min_block_chars) for h, n in zip(hashes, sizes)], dtype=object)

    held = lines.select("doc_id", F.explode(keys("hashes", "sizes")).alias("line"))
    first = held.groupBy("line").agg(F.min("doc_id").alias("earlier"), F.count("*").alias("holders")).where("holders > 1")
    return (held.join(first, "line").where("doc_id > earlier")
            .select(F.col("doc_id").alias("later"), "earlier").distinct())


@F.pandas_udf(T.StringType())
def without_lines(texts: pd.Series, positions: pd.Series) -> pd.Series:
    """Each text without the lines at its positions; null where there is nothing to delete."""
    def cut(text: str, gone: np.ndarray) -> str:
        gone = set(gone.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
    return pd.Series([None if gone is None else cut(text, gone) for text, gone in zip(texts, positions)], dtype=object)


def without_aligned_lines(docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """``docs`` with aligned blocks deleted from ``text``, and ``n_lines`` and ``n_removed`` added.

    Lines end at ``\\n``.  A block under ``min_block_chars`` characters stays: short
    lines coincide by chance.  Blank lines are equal to each other, belong to the
    blocks around them and count no characters.  The first document that has a
    block always keeps it, as often as it has it.  A null text has no lines and
    stays null; a document without an id is compared with nothing, and rows that
    share an id are not compared with each other.  Columns named ``n_lines`` and
    ``n_removed`` are replaced.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "line_hashes")
    split = F.split("text", "\n", -1)
    has_text = lambda line: line.rlike(r"\S")
    (docs.select("doc_id", F.xxhash64("text").alias("content"), split.alias("lines"))
     .where("doc_id is not null and lines is not null")
     .select("doc_id", "content",
             F.transform("lines", lambda x: F.when(has_text(x), F.xxhash64(x)).otherwise(F.lit(BLANK).cast("long"))).alias("hashes"),
             F.transform("lines", lambda x: F.when(has_text(x), F.char_length(x)).otherwise(0)).alias("sizes"))
     .write.parquet(path))
    lines = spark.read.parquet(path)

    @F.pandas_udf("array<int>")
    def aligned(later: pd.Series, sizes: pd.Series, earlier: pd.Series) -> pd.Series:
        return pd.Series([common_lines(a, n, b, min_block_chars) for a, n, b in zip(later, sizes, earlier)], dtype=object)

    removed = (overlapping_pairs(lines, min_block_chars)
               .join(lines.withColumnRenamed("doc_id", "later"), "later")
               .join(lines.select(F.col("doc_id").alias("earlier"), F.col("hashes").alias("earlier_hashes")), "earlier")
               .select("later", "content", aligned("hashes", "sizes", "earlier_hashes").alias("positions"))
               .where(F.size("positions") > 0)
               .groupBy("later", "content")
               .agg(F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions")))
    text, gone = docs["text"], removed["positions"]
    found = {"text": F.coalesce(without_lines(F.when(gone.isNotNull(), text), gone), text).alias("text"),
             "n_lines": F.coalesce(F.size(F.split(text, "\n", -1)), F.lit(0)).alias("n_lines"),
             "n_removed": F.coalesce(F.size(gone), F.lit(0)).alias("n_removed")}
    others = {name: docs[f"`{name}`"] for name in docs.columns}
    return (docs.join(removed, (docs["doc_id"] == removed["later"]) & (F.xxhash64(text) == removed["content"]), "left")
            .select(*(others | found).values()))
