"""Byte-level BPE encoding and decoding from a file of ranks.

A text is split into pre-tokens.  A minimal perfect hash over the vocabulary
answers at once for pre-tokens that are tokens themselves; the rest are merged
byte pair by byte pair, lowest rank first, with a heap over a linked list, so a
very long pre-token costs n log n.  The hash answers the rank of every pair too.

Ids are packed as little-endian unsigned 32-bit integers, the layout training
files use.  The only data sent to the executors is the vocabulary.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Callable, Mapping
from functools import cached_property

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The same split for ASCII texts, where Python's own, faster expressions suffice.
ASCII_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+")
REMEMBERED_PIECES = 300_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file of ``base64-token rank`` lines."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    assert [rank for rank, _ in pairs] == list(range(len(pairs))), "ranks must run from 0 without gaps"
    return [token for _, token in pairs]


class VocabularyHash:
    """A minimal perfect hash: each token has a slot of its own among exactly as many slots.

    Tokens fall into buckets; a bucket's displacement is the first that sends
    all its tokens to free slots.  Buckets of one token simply take a free slot.
    """

    def __init__(self, tokens: list[bytes]):
        self.size, self.buckets = len(tokens), max(1, len(tokens) // 3)
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        hashes = [xxhash.xxh3_64_intdigest(t) for t in tokens]
        for rank, h in enumerate(hashes):
            members[h % self.buckets].append(rank)
        self.displacement = [0] * self.buckets
        self.slots: list[tuple[bytes, int] | None] = [None] * self.size
        order = sorted(range(self.buckets), key=lambda b: -len(members[b]))
        for bucket in order:
            own = [hashes[rank] for rank in members[bucket]]
            if len(own) < 2:
                break
            d = 0
            while True:
                slots = [self._slot(h, d) for h in own]
                if len(set(slots)) == len(slots) and all(self.slots[s] is None for s in slots):
                    break
                d += 1
            self.displacement[bucket] = d
            for slot, rank in zip(slots, members[bucket]):
                self.slots[slot] = (tokens[rank], rank)
        free = (s for s in range(self.size) if self.slots[s] is None)
        for bucket in order:
            if len(members[bucket]) == 1:
                slot, rank = next(free), members[bucket][0]
                self.displacement[bucket] = -1 - slot
                self.slots[slot] = (tokens[rank], rank)

    def _slot(self, h: int, d: int) -> int:
        mixed = (h ^ d * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF
        return (mixed >> 32) % self.size

    def rank(self, piece: bytes) -> int | None:
        """The rank of ``piece``, or None if it is no token."""
        h = xxhash.xxh3_64_intdigest(piece)
        d = self.displacement[h % self.buckets]
        held = self.slots[-1 - d if d < 0 else self._slot(h, d)]
        return held[1] if held is not None and held[0] == piece else None


class PartRanks(dict):
    """Ranks of parts of pre-tokens, which come again and again; None for a part that is no token."""

    def __init__(self, rank_of: Callable[[bytes], int | None]):
        self.rank_of = rank_of

    def __missing__(self, part: bytes) -> int | None:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        rank = self.rank_of(part)
        if len(part) <= 64:
            self[part] = rank
        return rank


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int | None]) -> list[int]:
    """Ids of a pre-token: join the neighbouring pair of lowest rank, leftmost first, until none is a token."""
    n = len(piece)
    end = list(range(1, n + 1))  # a part is piece[start:end[start]]; the next part starts at its end
    before = list(range(-1, n))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks[piece[i:i + 2]]) is not None]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if middle <= start or middle >= stop or end[middle] != stop:
            continue  # one of the two parts has been joined to something else
        end[start], end[middle] = stop, -1
        if stop < n:
            before[stop] = start
            if (r := ranks[piece[start:end[stop]]]) is not None:
                heapq.heappush(heap, (r, start, end[stop]))
        if start and (r := ranks[piece[before[start]:stop]]) is not None:
            heapq.heappush(heap, (r, before[start], stop))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


class Codec:
    """Encodes and decodes single texts with one vocabulary.

    The ids of pre-tokens are remembered in two generations: when the younger is
    full it becomes the older, and what is still in use moves up again.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.split_ascii = re.compile(ASCII_PATTERN, re.ASCII).findall
        self.packed: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @cached_property
    def hash(self) -> VocabularyHash:
        return VocabularyHash(self.tokens)

    @cached_property
    def ranks(self) -> PartRanks:
        return PartRanks(self.hash.rank)

    def _pack(self, piece: str) -> bytes:
        raw = piece.encode()
        rank = self.hash.rank(raw)
        return array("I", merge_pairs(raw, self.ranks) if rank is None else [rank]).tobytes()

    def _recall(self, piece: str) -> bytes:
        ids = self.older.get(piece) or self._pack(piece)
        if len(piece) <= 64:
            self.packed[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if len(self.packed) >= REMEMBERED_PIECES:
            self.older, self.packed = self.packed, {}
        known, recall = self.packed.get, self._recall
        return b"".join([known(piece) or recall(piece) for piece in (self.split_ascii if text.isascii() else self.split)(text)])

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


_codecs: dict[str, Codec] = {}


def _codec(file_name: str) -> Codec:
    """The codec of a file sent with ``addFile``, built once per Python worker."""
    if file_name not in _codecs:
        _codecs[file_name] = Codec(read_ranks(SparkFiles.get(file_name)))
    return _codecs[file_name]


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Send the rank file to every executor; returns the name ``encode`` and ``decode`` take."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(text: Column, vocabulary: str) -> Column:
    """Packed ids of each whole text; null counts as empty.  Special tokens are ordinary text."""
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(_codec(vocabulary).encode)
    return encoded(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The UTF-8 bytes that packed ids stand for."""
    @F.pandas_udf("binary")
    def decoded(packed: pd.Series) -> pd.Series:
        return packed.map(_codec(vocabulary).decode)
    return decoded(ids)
