"""A Merkle tree over a dataset, kept as persistent versions.

The rows of a group are the leaves of a tree, in key order; every eight
neighbours share a parent.  The groups' roots are the leaves of a last tree, whose
root stands for the dataset.  A changed leaf makes a new version: it copies the
leaf's ancestors and shares every other node with the tree before.

Leaves lie in aligned blocks of 512, whose nodes one task builds.  The blocks'
tops are the leaves of the next round, until each tree has one node.  The way back
down hands every block the shared nodes beside its path to the root, one row per
block, and with them each version goes on above its block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.numbering import number_rows
from tripyard.session import scratch_path

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS

#: What lies beside a path, level by level: the joined digests left and right of each node.
BESIDE = "array<struct<left: string, right: string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256 over a row's values: ``-`` for null, else the text's length in bytes, a colon and the text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def parent(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def levels_above(leaves: int) -> int:
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


class Block:
    """All nodes over up to 512 consecutive leaves of a tree of ``tree_leaves``."""

    def __init__(self, leaves: list[str], tree_leaves: int):
        self.levels = [leaves]
        for _ in range(min(levels_above(tree_leaves), BLOCK_LEVELS)):
            below = self.levels[-1]
            self.levels.append([parent(*below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])

    def beside(self, place: int) -> list[tuple[str, str]]:
        """The nodes that a version with another leaf at ``place`` shares, left and right of its path."""
        found = []
        for nodes in self.levels[:-1]:
            first = place - place % FANOUT
            found.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + FANOUT])))
            place //= FANOUT
        return found


def copied_path(leaf: str, beside: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version has of its own: the leaf and its ancestors up to the root."""
    path = [leaf]
    for left, right in beside:
        path.append(parent(left, path[-1], right))
    return path


def _in_blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def _block_of(rows: pa.Table) -> tuple[pa.Table, Block]:
    rows = rows.sort_by("place")
    return rows, Block(rows["digest"].to_pylist(), rows["tree_leaves"][0].as_py())


def _upper_path(above: pa.Table) -> list[tuple[str, str]]:
    return [(level["left"], level["right"]) for level in above["beside"][0].as_py()]


def _next_round(nodes: DataFrame) -> DataFrame:
    """The top of each block, as a leaf among the tops of its tree."""
    def top(key: tuple, rows: pa.Table) -> pa.Table:
        rows, block = _block_of(rows)
        return pa.table({"tree": rows["tree"].slice(0, 1), "place": [key[1].as_py()], "digest": block.levels[-1],
                         "tree_leaves": [-(-rows["tree_leaves"][0].as_py() // BLOCK)]})
    kept = nodes.select("tree", "place", "digest", "tree_leaves")
    return _stored(_in_blocks(kept).applyInArrow(top, kept.schema), "block_tops")


def _rounds(leaves: DataFrame) -> list[DataFrame]:
    rounds = [leaves]
    while (rounds[-1].agg(F.max("tree_leaves")).first()[0] or 0) > 1:
        rounds.append(_next_round(rounds[-1]))
    return rounds


def _hand_down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """What lies beside each node's path to the root, given the same for its block."""
    def beside(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows, block = _block_of(rows)
        rest = _upper_path(upper)
        paths = [[{"left": left, "right": right} for left, right in block.beside(i) + rest] for i in range(len(rows))]
        return pa.table({"tree": rows["tree"], "block": rows["place"],
                         "beside": pa.array(paths, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))})
    return _in_blocks(nodes).cogroup(above.groupBy("tree", "block")).applyInArrow(beside, above.schema)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared scratch folder; the next steps read them several times."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _beside_groups(subroots: DataFrame) -> DataFrame:
    """``tree``, ``block`` 0 and ``beside``: the way from each group's root to the root of all."""
    numbered = number_rows(subroots.select(F.lit("all").alias("all"), F.col("tree").alias("group"), "digest"),
                           ["all"], ["group"], "place")
    leaves = _stored(numbered.select(F.col("all").alias("tree"), "place", "digest", "group",
                                     F.col("group_rows").alias("tree_leaves")), "subroots")
    rounds = _rounds(leaves)
    above = rounds[-1].select("tree", F.col("place").alias("block"), F.expr(f"cast(array() as {BESIDE})").alias("beside"))
    for nodes in reversed(rounds[:-1]):
        above = _hand_down(nodes, above)
    return above.join(leaves.select(F.col("place").alias("block"), "group"), "block").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("block"), "beside")


def tree_versions(rows: DataFrame, group: str, key: str, digest: str, changed: str) -> DataFrame:
    """For each row the dataset's tree, and its version in which only this row's digest is the ``changed`` one.

    Returned: ``key``, ``digest``, ``subroot`` (the root of the row's group), ``root``,
    ``proof`` (SHA-256 of the shared nodes beside the row's path, from the leaf up),
    ``copied`` (the version's own nodes, leaf first) and ``version_root``.  A null in
    ``changed`` leaves the row as it is: nothing is copied and the root stays.

    Groups follow each other with null first, then bytewise, rows by key with null
    first; rows with equal keys are ordered by digest.  No rows give no rows.
    """
    numbered = number_rows(rows.select(F.col(group).alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                                       F.col(changed).alias("changed")), ["tree"], ["key", "digest"], "place")
    leaves = numbered.withColumnRenamed("group_rows", "tree_leaves")
    rounds = _rounds(leaves)
    above = _beside_groups(rounds[-1])
    for nodes in reversed(rounds[1:-1]):
        above = _hand_down(nodes, above)

    def versions(own: pa.Table, upper: pa.Table) -> pa.Table:
        own, block = _block_of(own)
        rest, digests, changes = _upper_path(upper), own["digest"].to_pylist(), own["changed"].to_pylist()
        path = copied_path(digests[0], block.beside(0) + rest)
        subroot, root = path[levels_above(own["tree_leaves"][0].as_py())], path[-1]
        besides = [block.beside(i) + rest for i in range(len(own))]
        copied = [copied_path(new, beside) if new else [] for new, beside in zip(changes, besides)]
        return pa.table({
            "key": own["key"], "digest": own["digest"], "subroot": [subroot] * len(own), "root": [root] * len(own),
            "proof": [parent(*(left + right for left, right in beside)) for beside in besides],
            "copied": pa.array(copied, pa.list_(pa.string())), "version_root": [c[-1] if c else root for c in copied]})
    kind = dict(leaves.dtypes)["key"]
    return _in_blocks(leaves).cogroup(above.groupBy("tree", "block")).applyInArrow(
        versions, f"key {kind}, digest string, subroot string, root string, proof string, copied array<string>, version_root string")
