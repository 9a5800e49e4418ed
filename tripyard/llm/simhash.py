"""SimHash near-deduplication through an index of positional bytes.

A fingerprint has eight bytes.  Two fingerprints that differ in at most three
bits differ in at most three bytes, so at least five of their bytes agree, each
at its own position.  Lists of one byte each would hold a 256th of all
fingerprints; the index therefore keeps postings of four positional bytes.  The
fourteen quadruples below form a Steiner system: every three positions lie
together in one of them, and the quadruple's complement is in the system too,
so whichever three bytes differ, some posting of four equal bytes is shared.
Candidates are counted (five equal bytes or more) and then verified bit by bit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.session import scratch_path

SHINGLE_WORDS = 3
MAX_BITS = 3
BYTE_QUADRUPLES = ("0123", "0145", "0167", "0246", "0257", "0347", "0356",
                   "1247", "1256", "1346", "1357", "2345", "2367", "4567")
_WORDS_AT_ONCE = 1 << 17


def fingerprint_of(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, ASCII letters in lower case.

    A bit is set when it is set in over half of the shingles' XXH64 hashes.  A
    text with fewer than ``width`` words is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(width, len(words)) - 1
    starts, ends = starts[:len(words) - last].tolist(), ends[last:].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), _WORDS_AT_ONCE):
        some = slice(at, at + _WORDS_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[some], ends[some])], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """``fingerprint_of`` as a column, in a signed long."""
    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, width) for t in texts], dtype="int64")
    return fingerprints(text)


def _postings(prints: DataFrame) -> DataFrame:
    """Fourteen rows per distinct fingerprint: the quadruple's number and its four bytes."""
    masks = [sum(0xFF << 8 * (7 - int(b)) for b in quadruple) for quadruple in BYTE_QUADRUPLES]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = F.array(*(F.struct(F.lit(n).alias("quadruple"), F.col("print").bitwiseAND(F.lit(m)).alias("bytes"))
                      for n, m in enumerate(signed)))
    return prints.select("print", "first_id", F.inline(lists))


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between different fingerprints of at most ``max_bits`` (three or fewer) differing bits.

    ``prints`` has each distinct ``print`` once with ``first_id``, the smallest
    document carrying it.  Copies never meet here: they share one row.
    """
    if max_bits > 3:
        raise ValueError("the index of byte quadruples is complete for at most 3 differing bits")
    one, other = _postings(prints).alias("one"), _postings(prints).alias("other")
    differing = F.col("one.print").bitwiseXOR(F.col("other.print"))
    equal_bytes = sum(F.when(differing.bitwiseAND(F.shiftleft(F.lit(255).cast("long"), 8 * n)) == 0, 1).otherwise(0)
                      for n in range(8))
    return (one.join(other, (F.col("one.quadruple") == F.col("other.quadruple"))
                     & (F.col("one.bytes") == F.col("other.bytes"))
                     & (F.col("one.first_id") > F.col("other.first_id"))
                     & (equal_bytes >= 8 - max_bits) & (F.bit_count(differing) <= max_bits))
            .select(F.col("one.first_id").alias("node"), F.col("other.first_id").alias("low")).distinct())


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, print, component_id)`` for every document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Null and empty texts have fingerprint 0 and are linked like any other; a
    document without an id keeps a null ``component_id`` unless it has company.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    docs.select("doc_id", fingerprint(F.col("text"), width).alias("print")).write.parquet(path)
    per_doc = spark.read.parquet(path)
    prints = per_doc.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(similar_fingerprints(prints, max_bits))
    rooted = prints.join(roots, prints["first_id"] == roots["node"], "left").select(
        "print", F.coalesce("root", "first_id").alias("component_id"))
    return per_doc.join(rooted, "print").select("doc_id", "print", "component_id")
