"""Pack documents into shards of equal size without parting equal texts.

Best fit decreasing: groups of equal texts, largest first, each go to the
shard with the least room that still holds them.  A search tree ordered by
the room left finds that shard.  Groups far smaller than a shard are first
put into parcels by a hash of their text, so the number of things to pack
depends on the number of shards, not on the number of documents.
"""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecon.llm.running import running_total
from adrecon.llm.staging import staged

PARCELS_PER_SHARD = 100
ROW_OVERHEAD_BYTES = 16


class RoomTree:
    """Search tree of (room, shard), balanced by random priorities."""

    def __init__(self, entries):
        self._random = random.Random(0)
        self._root = None
        for entry in entries:
            self.add(entry)

    def _split(self, node, entry):
        """Two trees: entries below ``entry``, and the others."""
        if node is None:
            return None, None
        if node[0] < entry:
            low, high = self._split(node[3], entry)
            return [node[0], node[1], node[2], low], high
        low, high = self._split(node[2], entry)
        return low, [node[0], node[1], high, node[3]]

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return [low[0], low[1], low[2], self._join(low[3], high)]
        return [high[0], high[1], self._join(low, high[2]), high[3]]

    def add(self, entry):
        low, high = self._split(self._root, entry)
        self._root = self._join(self._join(low, [entry, self._random.random(), None, None]), high)

    def take_tightest(self, size: int):
        """Remove and return the entry with the least room of ``size`` or
        more; None if there is none."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        entry = node[0]
        self._root = self._join(low, self._split(high, (entry[0], entry[1] + 1))[1])
        return entry


def pack(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """Shard number of each size, by best fit in the given (decreasing)
    order; None once more than ``most`` shards would be needed."""
    tree, shards, chosen = RoomTree([]), 0, []
    for size in sizes:
        room, shard = tree.take_tightest(size) or (capacity, shards)
        if shard == shards:
            shards += 1
            if most is not None and shards > most:
                return None
        chosen.append(shard)
        tree.add((room - size, shard))
    return chosen


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """Shard number of each (decreasing) size, filling ``shards`` shards to
    the smallest capacity that best fit manages with.

    A size above an even share of what is left gets a shard of its own.
    """
    left, alone = sum(sizes), 0
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) > left:
        left -= sizes[alone]
        alone += 1
    rest, open_shards = sizes[alone:], shards - alone
    if not rest:
        return list(range(alone))
    low = max(rest[0], -(-left // open_shards))
    high, best = low, pack(rest, low, open_shards)
    step = max(1, low // 1000)
    while best is None:
        low, high = high, high + step
        best, step = pack(rest, high, open_shards), step * 2
    while high - low > max(1, high // 5000):
        middle = (low + high) // 2
        tried = pack(rest, middle, open_shards)
        if tried is None:
            low = middle
        else:
            high, best = middle, tried
    return list(range(alone)) + [alone + shard for shard in best]


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus ``ROW_OVERHEAD_BYTES``; a null
    text counts as empty.  Equal texts share a shard.  Shards are near equal
    in bytes, but for a group of copies larger than an even share, which has a
    shard to itself.  ``slot`` numbers each shard's rows from 0 without gaps.
    """
    spark = docs.sparkSession
    value = F.coalesce(F.col(text), F.lit(""))
    sized = staged(
        docs.select(
            F.col(key),
            (F.octet_length(value) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
            F.crc32(value.cast("binary")).alias("text_crc32"),
            F.xxhash64(value).alias("text_hash"),
        )
    )
    parcels = PARCELS_PER_SHARD * shards
    total = sized.agg(F.sum("size")).first()[0] or 0
    parcel = F.pmod(F.xxhash64("text_hash"), F.lit(parcels))
    groups = sized.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    # Fewer than `parcels` groups are larger than total / parcels.
    large = F.when(F.col("bytes") * parcels > total, F.col("text_hash"))
    packed = (
        groups.select(large.alias("large"), F.when(large.isNull(), parcel).alias("parcel"), "bytes")
        .groupBy("large", "parcel")
        .agg(F.sum("bytes").alias("bytes"))
        .collect()
    )
    packed.sort(key=lambda row: (-row["bytes"], row["large"] is None, row["large"] or row["parcel"] or 0))
    numbers = pack_evenly([row["bytes"] for row in packed], shards)
    chosen = [(row["large"], row["parcel"], shard) for row, shard in zip(packed, numbers)]
    alone = spark.createDataFrame([(h, s) for h, _, s in chosen if h is not None], "text_hash long, own_shard int")
    shared = spark.createDataFrame([(p, s) for h, p, s in chosen if h is None], "parcel long, parcel_shard int")
    placed = (
        sized.withColumn("parcel", parcel)
        .join(F.broadcast(alone), "text_hash", "left")
        .join(F.broadcast(shared), "parcel", "left")
        .select(key, "size", "text_crc32", F.coalesce("own_shard", "parcel_shard").alias("shard"))
    )
    slots = running_total(placed, "shard", [key, "text_crc32"], F.lit(1), "slot")
    return slots.withColumn("slot", F.col("slot").cast("long"))
