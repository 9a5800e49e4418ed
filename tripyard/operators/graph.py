"""Weighted PageRank of zones over origin-destination trip counts.

Power iteration on DataFrames: each step sends every node's rank along its
out-edges in proportion to edge weight and sums what each node receives.
The mass of nodes without out-edges, and the teleport share, are spread
evenly; both follow from one scalar per step (the total passed along
edges), so a step is a join and an aggregate with no all-pairs expansion.
Lineage is cut with reliable checkpoints in the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.lookups import BROADCAST_MAX_ROWS
from tripyard.session import checkpoint_root

DAMPING = 0.85


def flow_edges(m: DataFrame) -> DataFrame:
    """src, dst, weight: trips per directed zone pair, self-loops included."""
    return (m.groupBy(F.col("pulocationid").alias("src"), F.col("dolocationid").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def weighted_pagerank(spark: SparkSession, edges: DataFrame, nodes: DataFrame, damping: float = DAMPING,
                      tol: float = 1e-11, max_blocks: int = 60, block: int = 6) -> DataFrame:
    """Fixed point of r(v) = (1-d)/n + d·(Σ_u r(u)·w(u,v)/out(u) + Σ_dangling r(u)/n).

    ``nodes`` has column ``node``; ``edges`` has src, dst, weight.  Steps run
    in blocks of ``block``; the last two steps of a block are checkpointed
    and iteration stops when one step changes the ranks by less than ``tol``
    in L1, which bounds the remaining error by tol·d/(1-d).

    Dangling nodes pass their rank to all nodes alike, as the constant term does.
    Leaving them out only scales the ranks, so no step sums over all nodes: one
    sum at the end scales them back.  Without nodes there are no ranks.
    """
    checkpoint_root(spark)
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    norm = (edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
            .checkpoint())
    # The rank vector has one row per node; ship it to the edges when the
    # node count is within the broadcast bound, else shuffle-join.
    ship = F.broadcast if n <= BROADCAST_MAX_ROWS else (lambda df: df)

    def advance(ranks: DataFrame) -> DataFrame:
        passed = (norm.join(ship(ranks.withColumnRenamed("node", "src")), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        rank = (1 - damping) / n + damping * F.coalesce(F.col("c"), F.lit(0.0))
        return nodes.join(passed, "node", "left").select("node", rank.alias("rank"))

    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    for _ in range(max_blocks):
        for _ in range(block - 1):
            ranks = advance(ranks)
        before = ranks.checkpoint()
        ranks = advance(before).checkpoint()
        delta = (ranks.join(before.withColumnRenamed("rank", "old"), "node")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
        if delta < tol:
            total = ranks.agg(F.sum("rank")).first()[0]
            return ranks.select("node", (F.col("rank") / total).alias("rank"))
    raise RuntimeError(f"ranks still change by {delta} after {max_blocks * block} steps")


def zone_flow_rank(spark: SparkSession, m: DataFrame) -> DataFrame:
    edges = flow_edges(m).checkpoint()
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct().checkpoint())
    ranks = weighted_pagerank(spark, edges, nodes)
    return ranks.select(F.col("node").cast("long").alias("location_id"), "rank")
