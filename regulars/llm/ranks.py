"""Gapless positions within groups of any size."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.session import stored


def rank_within(df: DataFrame, group: str, order: list[str], name: str, buckets: int = 1024) -> DataFrame:
    """Add ``name``: a position from 0, without gaps, within each ``group``.

    A group may hold most rows, so it is never sorted as a whole: rows are dealt
    into hash buckets of ``order``, numbered there, and shifted by the number of
    rows in the group's earlier buckets.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    counts = dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(F.col(group).alias("_group"), F.col("_bucket").alias("_at"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift"))
    numbered = dealt.withColumn("_row", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)))
    joined = numbered.join(shifts, (numbered[group] == shifts["_group"]) & (numbered["_bucket"] == shifts["_at"]))
    return joined.select(*df.columns, (F.col("_shift") + F.col("_row") - 1).cast("long").alias(name))


def positions_in_order(df: DataFrame, order: list[str], name: str, size: str, group: str | None = None) -> DataFrame:
    """Add ``name``, each row's place from 0 in ascending ``order`` (null first)
    within its ``group``, and ``size``, the group's number of rows.

    Rows are sorted in ranges of group and order, so a group may span many tasks.
    Only the number of rows that each range has of each group is compared.
    """
    groups = [group] if group else []
    ranges = df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    rows = stored(ranges.withColumn("_at", F.monotonically_increasing_id()), "sorted").withColumn("_range", F.shiftright("_at", 33))
    counts = rows.groupBy("_range", *groups).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")
    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(["_range", *groups])]
    starts = counts.select(*keys, start.alias("_shift"), F.sum("_n").over(whole).alias(size))
    same = reduce(and_, [rows[c].eqNullSafe(starts[f"_key{i}"]) for i, c in enumerate(["_range", *groups])])
    return rows.join(starts, same).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name), size)
