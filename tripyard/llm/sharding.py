"""Shards of nearly equal size, with all copies of a text in one shard.

Groups of equal texts are packed by best fit decreasing: from the largest down,
each enters the shard with the least room that still takes it, found in a balanced
tree.  The capacity is the smallest at which the wanted number of shards holds
everything, so all of them end up nearly full.

Groups above a thousandth of a shard are packed one by one; there are at most a
thousand such groups per shard.  Smaller ones are first gathered into a thousand
parcels per shard by a hash, and a parcel is packed like a group.  However many
documents there are, packing sees at most two thousand sizes per shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.numbering import number_rows
from tripyard.session import scratch_path

PARCELS_PER_SHARD = 1000


def _split(tree: tuple | None, key: tuple) -> tuple:
    """Two trees: the keys below ``key``, and the rest."""
    if tree is None:
        return None, None
    own, rank, low, high = tree
    if own < key:
        below, rest = _split(high, key)
        return (own, rank, low, below), rest
    below, rest = _split(low, key)
    return below, (own, rank, rest, high)


def _join(low: tuple | None, high: tuple | None) -> tuple | None:
    """One tree of two whose keys don't overlap; ranks, which look random, keep it balanced."""
    if low is None or high is None:
        return low or high
    if low[1] > high[1]:
        return *low[:3], _join(low[3], high)
    return *high[:2], _join(low, high[2]), high[3]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each size, for as few shards of ``capacity`` as best fit needs.  ``sizes`` come largest first."""
    rooms, opened, shards = None, 0, []
    for size in sizes:
        tight, fitting = _split(rooms, (size, -1))
        if fitting is None:
            room, shard, opened = capacity, opened, opened + 1
        else:
            least = fitting
            while least[2] is not None:
                least = least[2]
            room, shard = least[0]
            fitting = _split(fitting, (room, shard + 1))[1]
        left = (room - size, shard)
        below, above = _split(_join(tight, fitting), left)
        rooms = _join(_join(below, (left, hash(left), None, None)), above)
        shards.append(shard)
    return shards


def pack(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, so that the fullest shard is as small as best fit decreasing gets it.

    A size above its even share gets a shard of its own, and the others share the rest.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    found, total, alone = [0] * len(sizes), sum(sizes), 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) > total:
        found[order[alone]], total, alone = alone, total - sizes[order[alone]], alone + 1
    rest = order[alone:]
    if rest:
        falling, even = [sizes[i] for i in rest], -(-total // (shards - alone))
        low, high = even, even + falling[0]  # at the upper end everything fits: no shard is full before all hold their share
        while low < high:
            middle = (low + high) // 2
            if max(best_fit_decreasing(falling, middle)) < shards - alone:
                high = middle
            else:
                low = middle + 1
        for i, shard in zip(rest, best_fit_decreasing(falling, high)):
            found[i] = alone + shard
    return found


def pack_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Each document's ``shard`` and its ``slot`` there, gapless from 0 in ``doc_id`` order.

    Also returned: ``doc_id``, ``size`` (bytes of the text plus 1, for its separator) and
    ``text_crc32``.  Null texts count as empty.  Ids may be null or repeat.
    """
    spark = docs.sparkSession
    rows_path, groups_path = scratch_path(spark, "text_sizes"), scratch_path(spark, "text_groups")
    text = F.coalesce("text", F.lit(""))
    docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                F.unhex(F.sha2(text, 256)).alias("digest")).write.parquet(rows_path)
    rows = spark.read.parquet(rows_path).withColumn("parcel", F.pmod(F.xxhash64("digest"), F.lit(shards * PARCELS_PER_SHARD)))
    rows.groupBy("digest", "parcel").agg(F.sum("size").alias("bytes")).write.parquet(groups_path)
    groups = spark.read.parquet(groups_path)
    parcel_bytes = (groups.agg(F.sum("bytes")).first()[0] or 0) // (shards * PARCELS_PER_SHARD)
    is_large = F.col("bytes") > parcel_bytes
    items = (groups.groupBy(F.when(is_large, F.col("digest")).alias("large"), F.when(~is_large, F.col("parcel")).alias("parcel"))
             .agg(F.sum("bytes").alias("bytes")).orderBy("large", "parcel").collect())
    packed = list(zip(items, pack([item["bytes"] for item in items], shards)))
    large = spark.createDataFrame([(item["large"], shard) for item, shard in packed if item["large"]], "digest binary, own_shard int")
    parcels = spark.createDataFrame([(item["parcel"], shard) for item, shard in packed if not item["large"]], "parcel long, shard int")
    placed = (rows.join(F.broadcast(large), "digest", "left").join(F.broadcast(parcels), "parcel", "left")
              .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "shard").alias("shard")))
    return number_rows(placed, ["shard"], ["doc_id"], "slot").drop("group_rows")
