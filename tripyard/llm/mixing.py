"""Mixing sources to target weights with a tree of budgets.

Every document belongs to a leaf of the tree domain / language / source.  The
token budget flows from the root: a node splits it among its children by weight,
a child never gets more than its subtree can supply, and what it cannot take
goes to its siblings.  As a parent asks for no more than its subtree holds,
shortages are settled among siblings before they reach an ancestor.

Each leaf then supplies whole epochs and a prefix of one more, in an order drawn
from a seeded hash.  The prefix ends at a cut in that order, found from sums over
hash buckets and one bucket's rows, so a source with a third of all documents is
never sorted in one task; choosing documents is a comparison with their leaf's cut.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.texts import WORD_PATTERN
from tripyard.operators.lookups import broadcast_if_small
from tripyard.session import scratch_path

LEVELS = ["domain", "language", "source"]
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _weight(weights: Mapping[str, float], level: int) -> Column:
    """The weight of a node named ``domain``, ``domain/language`` or ``domain/language/source``; 1 if not listed."""
    listed = {path: w for path, w in weights.items() if path.count("/") == level}
    if any(w < 0 for w in listed.values()):
        raise ValueError("weights must not be negative")
    if not listed:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(x) for pair in listed.items() for x in (pair[0], float(pair[1]))))
    return F.coalesce(table[F.concat_ws("/", *LEVELS[:level + 1])], F.lit(1.0))


def _split_budget(children: DataFrame, parent: list[str], weight: Column) -> DataFrame:
    """Give each child ``budget``: the parent's ``parent_budget`` by weight, at most its own ``supply``.

    Children are ranked by supply per weight.  Filling them in that order, the
    level every unfilled child reaches per weight is the highest one seen.
    """
    group = Window.partitionBy(*parent, F.lit(0))
    ranked = group.orderBy(F.col("supply") / F.col("weight"), *LEVELS[:len(parent) + 1])
    earlier = F.coalesce(F.sum("supply").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(ranked.rowsBetween(0, Window.unboundedFollowing))
    return (children.withColumn("weight", weight).where("weight > 0")
            .withColumn("level", (F.col("parent_budget") - earlier) / open_weight)
            .withColumn("budget", F.least(F.col("supply").cast("double"), F.col("weight") * F.max("level").over(group)))
            .drop("weight", "level", "parent_budget"))


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, float], target_tokens: float, max_epochs: int) -> DataFrame:
    """``leaves`` (the three levels and ``tokens``) with the token ``budget`` of each leaf."""
    nodes = None
    for depth in range(len(LEVELS)):
        children = leaves.groupBy(*LEVELS[:depth + 1]).agg((F.sum("tokens") * max_epochs).alias("supply"))
        if nodes is None:
            children = children.withColumn("parent_budget", F.lit(float(target_tokens)))
        else:
            children = children.join(nodes.withColumnRenamed("budget", "parent_budget"), LEVELS[:depth])
        nodes = _split_budget(children, LEVELS[:depth], _weight(weights, depth)).select(*LEVELS[:depth + 1], "budget")
    return leaves.join(nodes, LEVELS)


def _place(seed: int, epoch: str) -> Column:
    """A document's place in the order of an epoch; each epoch has an order of its own."""
    return F.xxhash64(F.lit(seed), F.col(epoch), F.col("doc_id"))


def _cuts(sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Per leaf its whole epochs and the last place in the next epoch's order that still fits the budget."""
    planned = budgets.select(*LEVELS, F.floor(F.col("budget") / F.greatest("tokens", F.lit(1))).alias("whole_epochs"),
                             (F.col("budget") % F.greatest("tokens", F.lit(1))).alias("rest"))
    placed = (sizes.join(broadcast_if_small(planned), LEVELS).withColumn("place", _place(seed, "whole_epochs"))
              .withColumn("bucket", F.shiftright("place", 64 - BUCKET_BITS)))
    in_order = Window.partitionBy(*LEVELS).orderBy("bucket")
    sums = (placed.groupBy(*LEVELS, "bucket").agg(F.sum("n_tokens").alias("tokens"), F.first("rest").alias("rest"))
            .withColumn("through", F.sum("tokens").over(in_order)))
    edge = (sums.where("through > rest").groupBy(*LEVELS)
            .agg(F.min(F.struct("bucket", (F.col("through") - F.col("tokens")).alias("before"))).alias("edge"))
            .select(*LEVELS, "edge.*"))
    within = Window.partitionBy(*LEVELS).orderBy("place", "doc_id")
    last = (placed.join(broadcast_if_small(edge), [*LEVELS, "bucket"])
            .withColumn("through", F.col("before") + F.sum("n_tokens").over(within))
            .where("through <= rest").groupBy(*LEVELS).agg(F.max(F.struct("place", "doc_id")).alias("last")))
    start = F.struct(F.shiftleft("bucket", 64 - BUCKET_BITS).alias("place"), F.lit(None).cast("long").alias("doc_id"))
    return (planned.join(edge, LEVELS, "left").join(last, LEVELS, "left")
            .select(*LEVELS, "whole_epochs", F.coalesce("last", start).alias("last")))


def mix(docs: DataFrame, domain: Column, weights: Mapping[str, float], target_share: float = 1.0,
        max_epochs: int = 1, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """``docs`` drawn to the weights, with the columns ``domain`` and ``epoch`` (any old ones are replaced).

    ``target_share`` is the wanted number of tokens over the number there is; a
    source may be repeated up to ``max_epochs`` times.  A document drawn more
    than once has one row per epoch, counted from 0.  Null languages and sources
    are leaves named ``unknown``.  Documents without tokens take no budget;
    they are kept in each whole epoch and where the prefix reaches them.  A leaf
    without any tokens supplies nothing.
    """
    spark = docs.sparkSession
    named = lambda c: F.coalesce(c.cast("string"), F.lit("unknown"))
    leaf = [named(domain).alias("domain"), named(F.col("lang")).alias("language"), named(F.col("source")).alias("source")]
    path = scratch_path(spark, "token_counts")
    docs.select("doc_id", *leaf, (word_count(F.col("text")) if tokens is None else tokens).alias("n_tokens")).write.parquet(path)
    sizes = spark.read.parquet(path)
    leaves = sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    cuts_path = scratch_path(spark, "mixture")
    _cuts(sizes, leaf_budgets(leaves, weights, target_share * total, max_epochs), seed).write.parquet(cuts_path)
    cuts = spark.read.parquet(cuts_path).select(F.struct(*LEVELS).alias("_leaf"), F.struct("whole_epochs", "last").alias("_cut"))

    in_prefix = F.coalesce(F.struct(_place(seed, "_cut.whole_epochs").alias("place"), F.col("doc_id")) <= F.col("_cut.last"), F.lit(False))
    epochs = F.col("_cut.whole_epochs") + in_prefix.cast("long")
    drawn = docs.withColumn("_leaf", F.struct(*leaf)).join(broadcast_if_small(cuts), "_leaf").where(epochs > 0)
    return (drawn.withColumn("domain", F.col("_leaf.domain"))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), epochs - 1))).select(
                *(c for c in docs.columns if c not in ("domain", "epoch")), "domain", "epoch"))
