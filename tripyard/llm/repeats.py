"""Finding every repeated window of a corpus without moving every window.

Each window of fixed length chooses one anchor inside it by a rule that looks at
nothing but the window.  Equal windows therefore choose equal anchors, and only
anchors cross the shuffle, one for a run of neighbouring windows.  Anchors that
occur once are done.  For the others the text around them is cut out, brought
together by anchor, and windows are compared there in document order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOT_ANCHOR = 100_000
ROWS_AT_ONCE = 20_000
ANCHORS = "anchor bigint, doc_id bigint, at bigint"
SURROUNDINGS = ANCHORS + ", around binary"
_BITS = 7


def pack(position: np.ndarray, before: np.ndarray, count: np.ndarray) -> np.ndarray:
    """An anchor's position, how many units before it the first window starts, and how many windows chose it."""
    return (position.astype(np.int64) << 2 * _BITS) | (before.astype(np.int64) << _BITS) | (count.astype(np.int64) - 1)


def unpack(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first window's start, its distance to the anchor, and the number of windows."""
    before = at >> _BITS & (1 << _BITS) - 1
    return (at >> 2 * _BITS) - before, before, (at & (1 << _BITS) - 1) + 1


def runs(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal values, without runs of -1."""
    starts = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]]) if len(chosen) else np.zeros(0, np.int64)
    lengths = np.diff(np.r_[starts, len(chosen)])
    real = chosen[starts] >= 0
    return starts[real], lengths[real]


def _batch(schema: str, *columns) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.binary() if name == "around" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def anchor_batch(anchors: np.ndarray, ids: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    return _batch(ANCHORS, anchors.view(np.int64), ids, at)


def _pack_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text on its own, well below what the shuffle's block compression reaches."""
    pack_text = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        texts = batch.column("text").fill_null("").cast(pa.large_binary())
        packed = pa.array([pack_text(text) for text in texts.to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed], names=["doc_id", "packed"])


def unpacker() -> Callable[[bytes], bytes]:
    """Gives back the UTF-8 bytes of a packed text."""
    return zstandard.ZstdDecompressor().decompress


def _surroundings(length: int, cutter: Callable[[bytes], Callable[[int, int], bytes]]) -> Callable:
    """Cut out the text around each document's shared anchors.

    Anchors of very many occurrences give one row per window, keyed by the
    window's own text, so later steps hold copies of one window together and
    never all surroundings of a frequent passage.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack_text = unpacker()
        for batch in batches:
            found = batch.column("found")
            ends = np.cumsum(found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            anchors, ats, hots = (c.to_numpy(zero_copy_only=False) for c in found.flatten().flatten())
            firsts, _, counts = unpack(ats)
            rows, begin = [], 0
            for doc_id, packed, end in zip(batch.column("doc_id").to_pylist(), batch.column("packed").to_pylist(), ends):
                if end == begin:
                    continue
                text_of = cutter(unpack_text(packed))
                for i in range(begin, end):
                    first, count = int(firsts[i]), int(counts[i])
                    if not hots[i]:
                        rows.append((anchors[i], doc_id, ats[i], text_of(first, first + count - 1 + length)))
                        continue
                    for start in range(first, first + count):
                        window = text_of(start, start + length)
                        rows.append((xxhash.xxh64_intdigest(window) - (1 << 63), doc_id, start << 2 * _BITS, window))
                begin = end
            if rows:
                yield _batch(SURROUNDINGS, *zip(*rows))
    return cut


def _covered(length: int, earlier: Callable) -> Callable:
    """Turn rows ordered by anchor, document and position into spans that earlier windows cover.

    Rows are compared some thousands at a time.  Of an anchor that goes on, only
    rows with a window not seen before are carried along: whatever repeats a
    dropped row repeats one of those too.
    """
    def spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        around: list[bytes] = []
        carried = 0

        def compare() -> pa.RecordBatch:
            nonlocal held, around, carried
            anchors, ids, at = held
            first, before, count = unpack(at)
            low, high, n = earlier(anchors, ids, first, before, count, around)
            new = np.arange(len(ids)) >= carried
            out = new & (n > 0)
            on = np.flatnonzero((anchors == anchors[-1]) & (n < count))
            result = _batch("doc_id, start, stop", ids[out], (first + low)[out], (first + high + length)[out])
            held, around, carried = [c[on] for c in held], [around[i] for i in on], len(on)
            return result

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                held = [np.concatenate([h, part.column(k).to_numpy()]) for k, h in enumerate(held)]
                around += part.column(3).to_pylist()
                if len(around) - carried >= ROWS_AT_ONCE:
                    yield compare()
        if len(around) > carried:
            yield compare()
    return spans


def repeated_spans(docs: DataFrame, length: int, find_anchors: Callable, cutter: Callable, earlier: Callable,
                   hot: int = HOT_ANCHOR) -> DataFrame:
    """``(doc_id, packed, spans)``: for each document the spans covered by windows that occur earlier.

    ``packed`` is the compressed text, for ``unpacker``.  ``find_anchors`` maps Arrow batches of ``doc_id`` and ``text`` to anchors.
    ``cutter(text)(start, stop)`` gives the text of a stretch of window units.
    ``earlier`` tells for each row the first and last of its windows that occur
    earlier and how many do.  Null texts are empty; a document without an id is
    compared with nothing.
    """
    by_id = docs.select("doc_id", "text").mapInArrow(_pack_texts, "doc_id bigint, packed binary").repartition("doc_id")
    shared = (docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(find_anchors, ANCHORS)
              .withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1")
              .groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at", (F.col("n") > hot).alias("hot"))).alias("found")))
    # Both joins are left joins of the same side, so its one shuffle serves both.
    covered = (by_id.join(shared, "doc_id", "left").select("doc_id", "packed", "found")
               .mapInArrow(_surroundings(length, cutter), SURROUNDINGS)
               .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "at")
               .mapInArrow(_covered(length, earlier), "doc_id bigint, start bigint, stop bigint"))
    spans = covered.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return by_id.join(spans, "doc_id", "left")


def merged(spans) -> list[tuple[int, int]]:
    """Maximal runs of a document's spans, in order; touching spans are one run."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans) if spans is not None else ():
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out
