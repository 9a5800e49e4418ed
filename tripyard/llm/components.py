"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.session import scratch_path


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relink each node's neighbours to the smallest node it knows.

    The minimum is a grouped aggregate joined back, so a node with very many
    neighbours is combined before it moves and its join can be split.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = links.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("smallest"))
    known = links.join(smallest, "node")
    if larger_only:
        relinked = known.where("low > node").select(F.col("low").alias("node"), F.col("smallest").alias("low"))
    else:
        relinked = (known.select(F.col("low").alias("node"), F.col("smallest").alias("low"))
                    .unionByName(smallest.select("node", F.col("smallest").alias("low"))))
    return relinked.where("node > low").distinct()


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, root)`` for every linked node that is not the smallest of its component.

    ``links`` has columns ``node`` and ``low`` with ``node > low``.  Rounds of
    large-star and small-star steps shorten every path until each node links
    straight to its root; the number of rounds grows with the logarithm of the
    longest path.  Each round is written to the shared scratch folder, which
    cuts the lineage and survives lost executors.
    """
    spark = links.sparkSession
    before = None
    for _ in range(max_rounds):
        path = scratch_path(spark, "components")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return links.select("node", F.col("low").alias("root"))
        before = now
        links = _towards_smallest(_towards_smallest(links, larger_only=True), larger_only=False)
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
