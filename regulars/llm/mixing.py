"""Mix sources to target weights under a token budget.

Sources are the leaves of a tree (domain, language, source).  The budget flows
down by weight.  A node that cannot use its share, even by repeating its
documents, hands the rest to its siblings; only what a whole branch cannot use
moves to the branch's own siblings.  Each leaf then takes whole passes (epochs)
over its documents and a prefix of one more pass in seeded random order.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.session import stored

BUCKET_BITS = 12


def estimated_tokens(text: str = "text") -> Column:
    """About four bytes per token; null and empty texts have none."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def _weight(levels: Sequence[str], weights: Mapping[tuple, float], tokens: Column, temper: float) -> Column:
    """The given weight of a node, by its path; else its size to a power below
    one, which lifts small sources."""
    given = {path: w for path, w in weights.items() if len(path) == len(levels)}
    rest = F.pow(tokens, F.lit(temper))
    for path, weight in given.items():
        here = F.lit(True)
        for level, value in zip(levels, path):
            here = here & F.col(level).eqNullSafe(F.lit(value))
        rest = F.when(here, F.lit(float(weight))).otherwise(rest)
    return rest


def allocate(leaves: DataFrame, levels: Sequence[str], budget: float, weights: Mapping[tuple, float], max_epochs: int, temper: float) -> DataFrame:
    """Add ``target``, a leaf's share of the budget, to ``leaves(levels, tokens)``.

    Siblings share what their parent has: each gets ``min(capacity, rate *
    weight)`` with one rate for all.  With siblings ordered by capacity per
    weight, the rate is the largest that any suffix of them would have if all
    before it were full.
    """
    shares = None
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumn("capacity", F.col("tokens") * float(max_epochs)).withColumn("weight", _weight(path, weights, F.col("tokens"), temper))
        if shares is None:
            nodes = nodes.withColumn("available", F.lit(float(budget)))
        else:
            above = shares.select(*[F.col(c).alias(f"_{c}") for c in parent], F.col("target").alias("available"))
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parent]
            nodes = nodes.join(above, same).drop(*[f"_{c}" for c in parent])
        full = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.nullif("weight", F.lit(0.0)), *path)
        earlier, onward = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        left = F.col("available") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))
        nodes = nodes.withColumn("rate", left / F.nullif(F.sum("weight").over(onward), F.lit(0.0)))
        rate = F.greatest(F.max("rate").over(Window.partitionBy(*parent)), F.lit(0.0))
        shares = nodes.select(*path, "tokens", F.coalesce(F.least("capacity", rate * F.col("weight")), F.lit(0.0)).alias("target"))
    return shares


def _place(seed: int, epoch: Column, key: Column) -> Column:
    """Position of a document in a leaf's random order: 63 bits of hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, key), 1)


def mix(documents: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float] | None = None, budget: float = 1.0, max_epochs: int = 4, temper: float = 0.7, seed: int = 42, key: str = "doc_id", text: str = "text", epoch: str | None = None) -> DataFrame:
    """Documents drawn to the target mixture, each as often as its leaf needs.

    ``levels`` names the tree's levels from the top and says how to compute them.
    ``weights`` maps paths such as ``("web", "en")`` to weights among siblings.
    ``budget`` is a share of all tokens, so 1.5 asks for half as much again.  All
    columns are kept; ``epoch`` names one to add with the pass (from 0) a row
    belongs to.  Null levels form leaves of their own.  Rows that repeat a key
    are drawn together.  Texts without tokens cost nothing.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    columns = [c.alias(n) for n, c in zip(names, levels.values())]
    sizes = stored(documents.select(F.col(key).alias("key"), *columns, estimated_tokens(text).alias("tokens")), "mix_sizes")
    leaves = stored(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mix_leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shares = allocate(leaves, names, budget * total, weights or {}, max_epochs, temper)
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("target") / F.col("tokens"))).otherwise(0).cast("long")
    plan = stored(shares.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("tokens")).drop("tokens", "target"), "mix_plan")

    def in_leaf(df: DataFrame, leaf: DataFrame) -> DataFrame:
        other = leaf.select(*[F.col(n).alias(f"{n}_") if n in names else F.col(n) for n in leaf.columns])
        return df.join(other, [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names]).drop(*[f"{n}_" for n in names])

    # Where the extra pass ends: find the hash bucket, then the document in it.
    placed = in_leaf(sizes, plan).withColumn("place", _place(seed, F.col("passes"), F.col("key")))
    placed = placed.withColumn("bucket", F.shiftright("place", 63 - BUCKET_BITS))
    buckets = placed.groupBy(*names, "bucket").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    running = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumn("until", F.sum("n").over(running)).where("until > rest AND until - n <= rest")
    last = stored(buckets.select(*names, F.col("bucket").alias("last_bucket"), (F.col("rest") - F.col("until") + F.col("n")).alias("room")), "mix_last_buckets")
    inside = in_leaf(placed, last).where("bucket = last_bucket")
    used = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    ends = inside.withColumn("used", used).groupBy(*names).agg(
        F.coalesce(F.max(F.when(F.col("used") <= F.col("room"), F.col("place"))), F.shiftleft(F.first("last_bucket"), 63 - BUCKET_BITS) - 1).alias("end")
    )
    # A leaf without an end has no tokens to run out of.
    ends = ends.select(*[F.col(n).alias(f"{n}_end") for n in names], "end")
    plan = plan.join(ends, [F.col(n).eqNullSafe(F.col(f"{n}_end")) for n in names], "left")
    plan = stored(plan.select(*names, "passes", F.coalesce("end", F.lit((1 << 63) - 1)).alias("end")), "mix_draws")

    drawn = in_leaf(documents.select(F.struct(*documents.columns).alias("_row"), *columns), plan)
    extra = (_place(seed, F.col("passes"), F.col("_row")[key]) <= F.col("end")).cast("long")
    times = F.col("passes") + extra
    rows = drawn.where(times > 0).select("_row", F.explode(F.sequence(F.lit(0).cast("long"), times - 1)).alias("_epoch"))
    return rows.select("_row.*", *([F.col("_epoch").alias(epoch)] if epoch else []))
