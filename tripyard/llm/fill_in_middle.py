"""Fill-in-the-middle training texts, assembled by a secondary sort.

A text is cut at two line ends into prefix, middle and suffix, and its parts are
put in another order behind markers.  Texts travel as pieces of bounded length,
keyed by document and by position in the output.  Sorting within partitions
brings each document's pieces in order, so they stream through a digest and no
step holds more than one piece.  The same partitions sorted by the original
positions give the text back, without the markers, to prove that nothing was lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PIECE_CHARS = 1 << 16
PARTITION_BYTES = 64 << 20
PLAIN, PSM, SPM = "plain", "psm", "spm"
RESULT = ("doc_id {}, n_lines long, form string, prefix_chars long, middle_chars long, "
          "output_sha256 string, restored_sha256 string")


def draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    """Four numbers below 2**32 that depend on the document's id and the seed alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def line_ends(text: str) -> list[int]:
    """Where the text can be cut: 0 and the end of each line, its newline included."""
    ends = [0]
    while ends[-1] < len(text):
        ends.append(text.find("\n", ends[-1]) + 1 or len(text))
    return ends


def plan(doc_id: int | None, text: str, seed: int, rate: int, spm_share: int) -> tuple[int, str, int, int]:
    """Number of lines, form, and where prefix and middle end."""
    ends, (first, second, chance, order) = line_ends(text), draws(doc_id, seed)
    if not text or chance % 100 >= rate or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends) - 1, PLAIN, 0, 0
    low, high = sorted((first % len(ends), second % len(ends)))
    return len(ends) - 1, SPM if order % 100 < spm_share else PSM, ends[low], ends[high]


def output_parts(text: str, form: str, middle: int, suffix: int) -> list[tuple[str, int, int]]:
    """The output in order, as a marker and the part of the text that follows it."""
    prefix_part, middle_part, suffix_part = (PREFIX, 0, middle), (MIDDLE, middle, suffix), (SUFFIX, suffix, len(text))
    return {PLAIN: [("", 0, len(text))], PSM: [prefix_part, suffix_part, middle_part],
            SPM: [suffix_part, prefix_part, middle_part]}[form]


def _pieces(row: int, doc_id: int | None, text: str, seed: int, rate: int, spm_share: int) -> Iterator[tuple]:
    """``((row, place in the output), (start in the text, marker, piece))``; place 0 describes the document."""
    lines, form, middle, suffix = plan(doc_id, text, seed, rate, spm_share)
    lengths = (None, None) if form == PLAIN else (middle, suffix - middle)
    yield (row, 0), (doc_id, lines, form, *lengths)
    place = 0
    for marker, start, end in output_parts(text, form, middle, suffix):
        for at in range(start, max(end, start + 1), PIECE_CHARS):
            place += 1
            yield (row, place), (at, marker if at == start else "", text[at:min(at + PIECE_CHARS, end)])


def _digest_outputs(pieces: Iterable[tuple]) -> Iterator[tuple]:
    """From pieces in output order, the same keyed by their start in the text, each document's digest before them."""
    for row, own in groupby(pieces, key=lambda piece: piece[0][0]):
        (_, about), output = next(own), sha256()
        for place, (_, (start, marker, piece)) in enumerate(own):
            output.update((marker + piece).encode())
            yield (row, start, place), piece
        yield (row, -1, 0), (*about, output.hexdigest())


def _digest_restored(pieces: Iterable[tuple]) -> Iterator[tuple]:
    """One result per document from its pieces in text order."""
    for _, own in groupby(pieces, key=lambda piece: piece[0][0]):
        (_, result), restored = next(own), sha256()
        for _, piece in own:
            restored.update(piece.encode())
        yield *result, restored.hexdigest()


def _named(pieces: Iterable[tuple]) -> Iterator[tuple]:
    for (row, place), value in pieces:
        if place:
            yield doc_id, row, place, value[1] + value[2]
        else:
            doc_id = value[0]


def _by_row(key: tuple) -> int:
    return key[0]


def partitions_for(docs: DataFrame) -> int:
    """Enough partitions that each sorts about 64 MB of text.  Adaptive execution doesn't size those of an RDD."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES + 1)


def _assembled(docs: DataFrame, seed: int, rate: int, spm_share: int) -> RDD:
    """The pieces of every document's output, each document's together and in order."""
    pieces = docs.select("doc_id", "text").rdd.zipWithUniqueId().flatMap(
        lambda numbered: _pieces(numbered[1], numbered[0][0], numbered[0][1] or "", seed, rate, spm_share))
    return pieces.repartitionAndSortWithinPartitions(partitions_for(docs), _by_row)


def output_pieces(docs: DataFrame, seed: int = 7, rate: int = 100, spm_share: int = 50) -> DataFrame:
    """The rearranged texts: ``doc_id``, ``row`` (unique per document), ``place`` from 1 and ``piece``.

    Rows come in output order, so a writer can append each document's pieces as they arrive.
    """
    found = _assembled(docs, seed, rate, spm_share).mapPartitions(_named)
    return docs.sparkSession.createDataFrame(found, f"doc_id {dict(docs.dtypes)['doc_id']}, row long, place long, piece string")


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_share: int = 50) -> DataFrame:
    """Per document the form, the parts' lengths and the digests of its output and of the text rebuilt from it.

    ``rate`` per cent of the documents are rearranged, ``spm_share`` per cent of those with
    the suffix first.  Empty and null texts, and texts that hold a marker, stay plain; their lengths are null.
    Every row counts for itself, also when ids are null or repeat.  ``docs`` should be a stored table,
    so that a task that runs again reads the same rows.
    """
    outputs = _assembled(docs, seed, rate, spm_share).mapPartitions(_digest_outputs, preservesPartitioning=True)
    # Documents already lie together, so this sort moves nothing between partitions.
    restored = outputs.repartitionAndSortWithinPartitions(outputs.getNumPartitions(), _by_row).mapPartitions(_digest_restored)
    return docs.sparkSession.createDataFrame(restored, RESULT.format(dict(docs.dtypes)["doc_id"]))
