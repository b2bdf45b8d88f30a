"""Seeded, partition-independent stratified sampling.

All three samplers need a row's 0-based position within its class in a
random but seeded order.  A window over a whole class would send every row
of the class through one task, so positions are built in two levels:

1. Each row gets a 64-bit hash of ``seed:purpose:key`` and a bucket taken
   from the hash's top bits.
2. Rows are counted per (class, bucket); a running sum over that small
   table gives each bucket's starting offset within its class.
3. A ``row_number`` within (class, bucket) - a few rows per bucket - plus
   the bucket offset is the position.

The order depends only on the seed, the purpose and the key, never on
partitioning or input order.  Different purposes give independent orders.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.schemas import KEY, LABEL

BUCKET_BITS = 16


def class_positions(df: DataFrame, seed: int, purpose: str, label: str = LABEL, key: str = KEY) -> DataFrame:
    """Add ``position``: the row's 0-based rank within its class in seeded
    hash order."""
    h = F.xxhash64(F.lit(f"{seed}:{purpose}"), F.col(key))
    hashed = df.withColumn("_h", h).withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - BUCKET_BITS))
    counts = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(label, "_bucket", (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_offset"))
    # At most (#classes x 2**BUCKET_BITS) rows: a bounded broadcast.
    joined = hashed.join(F.broadcast(offsets), [label, "_bucket"])
    within = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    return joined.withColumn("position", F.col("_offset") + F.row_number().over(within) - 1).drop(
        "_h", "_bucket", "_offset"
    )


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per class (one small row per class reaches the driver)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def proportional_allocation(counts: dict[int, int], total: int) -> dict[int, int]:
    """Split ``total`` over classes in proportion to their counts: each class
    gets its share rounded down, and the remainder goes to the largest
    fractional parts (ties to the smaller class value)."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (total * k) // n for c, k in counts.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-((total * counts[c]) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(
    df: DataFrame, test_share: float = 0.3, seed: int = 42, label: str = LABEL, key: str = KEY
) -> DataFrame:
    """Add ``split`` ('train' or 'test'): ceil(share x n) test rows shared by
    the classes in proportion, chosen in seeded hash order."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    test_total = math.ceil(round(test_share * n, 9))
    quota = proportional_allocation(counts, test_total)
    pos = class_positions(df, seed, "split", label, key)
    limit = F.coalesce(
        F.element_at(F.create_map(*[x for c, q in quota.items() for x in (F.lit(c), F.lit(q))]), F.col(label)),
        F.lit(0),
    ) if quota else F.lit(0)
    return pos.withColumn("split", F.when(F.col("position") < limit, "test").otherwise("train")).drop("position")


def stratified_folds(df: DataFrame, folds: int = 5, seed: int = 42, label: str = LABEL, key: str = KEY) -> DataFrame:
    """Add ``fold`` 0..folds-1: within each class, fold sizes differ by at
    most one; the order is independent of the split's."""
    pos = class_positions(df, seed, "folds", label, key)
    return pos.withColumn("fold", (F.col("position") % folds).cast("int")).drop("position")


SHARD_FAMILIES = {
    # family: (positives per unit, negatives per unit) -> f = floor(P / a) * b
    "ones": (6, 4),
    "zeros": (4, 6),
}


def shard_size(positives: int, family: str) -> int:
    a, b = SHARD_FAMILIES[family]
    return (positives // a) * b


def undersample_shards(
    train: DataFrame, seed: int = 42, families=("ones", "zeros"), label: str = LABEL, key: str = KEY
) -> DataFrame:
    """``(family, shard, customer_id, label)``: negatives cut into disjoint
    shards of f rows (the last may be shorter), every positive in every
    shard.  Only shards holding a negative are made."""
    counts = class_counts(train, label)
    p, n = counts.get(1, 0), counts.get(0, 0)
    pos = class_positions(train.select(key, label), seed, "shards", label, key)
    parts = []
    for fam in families:
        f = shard_size(p, fam)
        if f == 0:
            raise ValueError(f"family {fam!r}: {p} positives give an empty shard size")
        shards = math.ceil(n / f)
        negatives = pos.where(F.col(label) == 0).select(
            F.lit(fam).alias("family"), F.floor(F.col("position") / f).cast("int").alias("shard"), key, label
        )
        positives = pos.where(F.col(label) == 1).select(
            F.lit(fam).alias("family"),
            F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
            key,
            label,
        ) if shards > 0 else None
        parts.append(negatives if positives is None else negatives.unionByName(positives))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
