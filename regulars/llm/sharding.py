"""Shards of near-equal size from groups of documents that must stay together.

Best fit decreasing: groups sorted by size enter the fullest bin that still has
room, found in a balanced tree of free room.  The corpus is packed twice.  Each
task first packs its groups into bundles about a thousandth of a shard in size;
the driver then packs the bundles, whose number is bounded, into shards.  Where
shards of a fixed capacity are too many for that, the tasks pack them directly.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.llm.ranks import rank_within
from regulars.session import stored

BUNDLES_PER_SHARD = 1024
MAX_BUNDLES = 100_000
LEAST_BUNDLES_PER_SHARD = 16  # with fewer, bundles would leave much of a shard empty
LEAF = 512


class RoomTree:
    """Bins ordered by free room, in a tree of two levels: leaves of at most
    ``LEAF`` sorted bins, split in half when full, under a sorted root."""

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = []
        self.lasts: list[tuple[int, int]] = []

    def add(self, room: int, bin_id: int) -> None:
        if not self.leaves:
            self.leaves.append([])
            self.lasts.append((room, bin_id))
        i = min(bisect_left(self.lasts, (room, bin_id)), len(self.leaves) - 1)
        leaf = self.leaves[i]
        insort(leaf, (room, bin_id))
        if len(leaf) > LEAF:
            self.leaves[i : i + 1] = [leaf[: LEAF // 2], leaf[LEAF // 2 :]]
            self.lasts[i : i + 1] = [leaf[LEAF // 2 - 1], leaf[-1]]
        else:
            self.lasts[i] = leaf[-1]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that is enough."""
        i = bisect_left(self.lasts, (size, -1))
        if i == len(self.leaves):
            return None
        leaf = self.leaves[i]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.lasts[i] = leaf[-1]
        else:
            del self.leaves[i], self.lasts[i]
        return found


def best_fit(sizes: Iterable[int], capacity: int) -> Iterator[int]:
    """The bin of each size; sizes come in decreasing order.  A size beyond the
    capacity gets a bin of its own."""
    tree, bins = RoomTree(), 0
    for size in sizes:
        room, bin_id = tree.take_tightest(size) or (max(capacity, size), bins)
        bins += bin_id == bins
        tree.add(room - size, bin_id)
        yield bin_id


def fit_into(sizes: list[int], shards: int) -> list[int]:
    """Best fit into at most ``shards`` bins with the smallest capacity that a
    bisection finds.  ``sizes`` come in decreasing order."""
    low = -(-sum(sizes) // shards)
    high = low + max(sizes, default=0)  # then a size always finds room
    while low < high:
        middle = (low + high) // 2
        if max(best_fit(sizes, middle), default=0) < shards:
            high = middle
        else:
            low = middle + 1
    return list(best_fit(sizes, high))


def shard_documents(documents: DataFrame, shards: int | None = None, capacity: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, size, text_crc32, shard, slot)`` for every document.

    Give ``shards`` to spread the corpus evenly, or ``capacity`` in bytes to use
    as few shards of that size as possible.  A document's size is its UTF-8
    length plus one.  Equal texts stay in one shard (null counts as empty), so a
    text that outweighs a shard makes its shard larger.  ``slot`` numbers the
    documents of a shard from 0 without gaps.  Repeated rows have slots of their
    own.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    content = F.coalesce(F.col(text), F.lit(""))
    sizes = stored(
        documents.select(
            F.col(key).alias("key"),
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.struct(F.xxhash64(content).alias("a"), F.xxhash64(F.lit("b"), content).alias("b")).alias("group"),
        ),
        "shard_sizes",
    )
    groups = stored(sizes.groupBy("group").agg(F.sum("size").alias("bytes")), "shard_groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    bundle_bytes = max((capacity or total // shards) // BUNDLES_PER_SHARD, total // MAX_BUNDLES, 1)
    direct = capacity is not None and total // MAX_BUNDLES * LEAST_BUNDLES_PER_SHARD > capacity
    if direct:
        bundle_bytes = capacity

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId() << 40
        groups = pd.concat([pd.DataFrame({"a": [], "b": [], "bytes": []}, dtype="int64"), *batches])
        yield groups.assign(bundle=[task + b for b in best_fit(groups["bytes"].tolist(), bundle_bytes)])

    ordered = groups.select("group.a", "group.b", "bytes").repartition("a", "b").sortWithinPartitions(F.desc("bytes"), "a", "b")
    bundled = stored(ordered.mapInPandas(bundle, "a long, b long, bytes long, bundle long"), "shard_bundles")
    spark = documents.sparkSession
    if direct:  # each bundle is a shard; number them task by task
        task, place = F.shiftright("bundle", 40), F.col("bundle").bitwiseAND((1 << 40) - 1)
        counts = bundled.groupBy(task.alias("task")).agg((F.max(place) + 1).alias("n")).toPandas().sort_values("task")
        firsts = spark.createDataFrame(list(zip(counts["task"].tolist(), (counts["n"].cumsum() - counts["n"]).tolist())), "task long, first long")
        chosen = bundled.join(F.broadcast(firsts), task == F.col("task")).withColumn("shard", (F.col("first") + place).cast("int"))
    else:
        items = bundled.groupBy("bundle").agg(F.sum("bytes").alias("bytes")).toPandas().sort_values(["bytes", "bundle"], ascending=False)
        weights = items["bytes"].tolist()
        items["shard"] = fit_into(weights, shards) if shards else list(best_fit(weights, capacity))
        shard_of = spark.createDataFrame(list(zip(items["bundle"].tolist(), items["shard"].tolist())), "bundle long, shard int")
        chosen = bundled.join(shard_of, "bundle")
    homes = stored(chosen.select(F.struct("a", "b").alias("group"), "shard"), "shard_homes")
    placed = sizes.join(homes, "group").select("key", "size", "text_crc32", "shard")
    return rank_within(placed, "shard", ["key"], "slot").withColumnRenamed("key", key)
