"""Random forests on undersampled shards, pooled by soft vote.

* Tuning draws seeded settings from the search space and scores each by
  k-fold accuracy over the seeded stratified folds; all (setting, fold) fits
  are independent Spark jobs run from one pool of concurrent fits.
* A tree-count sweep pools small forests of the chosen setting and keeps the
  smallest size with the best rounded holdout accuracy.
* One forest is fitted per shard; pooling adds the members' raw
  predictions (each the sum of its trees' class probabilities), which is
  exactly an equal-weight average over every tree of every member.
"""

from __future__ import annotations

import json
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.models.scoring import Nodes, class_votes, forest_nodes
from regulars.operators.metrics import hard_roc_auc, rank_candidates
from regulars.schemas import KEY, LABEL

# MLlib's deepest tree; stands for "unlimited" depth.
UNLIMITED_DEPTH = 30

# The search space: depth 3 or unlimited, 1-7 features per split, a minimum
# leaf of 2-7 rows, with or without bootstrap, gini or entropy.
SEARCH_SPACE = {
    "max_depth": [3, None],
    "max_features": list(range(1, 8)),
    "min_samples_leaf": list(range(2, 8)),
    "bootstrap": [True, False],
    "criterion": ["gini", "entropy"],
}
SEARCH_TREES = 20
TREE_COUNTS = list(range(25, 301, 25))


@dataclass(frozen=True)
class Setting:
    max_depth: int | None
    max_features: int
    min_samples_leaf: int
    bootstrap: bool
    criterion: str


def draw_settings(n: int = 20, seed: int = 42) -> list[Setting]:
    """``n`` settings drawn independently from the search space (seeded)."""
    rng = random.Random(seed)
    return [Setting(**{k: rng.choice(v) for k, v in SEARCH_SPACE.items()}) for _ in range(n)]


MISSING = -1.0


def classifier(setting: Setting, trees: int, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features",
        labelCol=LABEL,
        numTrees=trees,
        maxDepth=setting.max_depth if setting.max_depth is not None else UNLIMITED_DEPTH,
        featureSubsetStrategy=str(setting.max_features),
        minInstancesPerNode=setting.min_samples_leaf,
        bootstrap=setting.bootstrap,
        impurity=setting.criterion,
        seed=seed,
        # Deep trees grow level by level, one job per group of nodes: a larger
        # node group and cached node ids cut the number of passes over the data.
        maxMemoryInMB=2048,
        cacheNodeIds=True,
    )


def to_vectors(assembled: DataFrame) -> DataFrame:
    """Array features to MLlib vectors (JVM-side); rows with a NaN recency
    (the last entry) are rejected with an error rather than scored.

    Other missing features become ``MISSING``, in training as in scoring: below
    nearly all real values, so trees can tell them apart."""
    bad = assembled.where(F.isnan(F.element_at("features", -1))).limit(1).count()
    if bad:
        raise ValueError("recency_score is missing for some customers; they cannot be scored")
    filled = F.transform("features", lambda x: F.when(F.isnan(x), MISSING).otherwise(x))
    return assembled.withColumn("features", array_to_vector(filled))


def with_choices(df: DataFrame, forests: list[Nodes]) -> DataFrame:
    """Add ``choices``: the class that each forest alone predicts."""
    n = len(forests)
    against, votes = F.slice("choices", 1, n), F.slice("choices", n + 1, n)
    return df.withColumn("choices", class_votes(forests)).withColumn(
        "choices", F.zip_with(votes, against, lambda a, b: (a > b).cast("int"))
    )


def cv_accuracies(data: DataFrame, candidates: list[tuple[Setting, int]], folds: int = 5, seed: int = 42,
                  parallelism: int = 8, limit: int = 2_000) -> list[float]:
    """Mean k-fold accuracy of each (setting, trees) candidate; ``data``
    carries a ``fold`` column.  Every (candidate, fold) fit is an independent
    Spark job, so all of them share one pool of concurrent fits (MLlib's
    CrossValidator runs the folds one after another).  Forests are fitted on at
    most ``limit`` customers.  All those of a fold score the whole fold in one pass."""
    fitted = [fit_rows(data.where(F.col("fold") != k), limit, seed).persist() for k in range(folds)]

    def fit(task):
        k, (setting, trees) = task
        # Forests wait for the last fit, so only their compact nodes are kept.
        return forest_nodes(classifier(setting, trees, seed).fit(fitted[k]))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        nodes = list(pool.map(fit, [(k, c) for k in range(folds) for c in candidates]))
    for rows in fitted:
        rows.unpersist()
    sums = [0.0] * len(candidates)
    for k in range(folds):
        chosen = with_choices(data.where(F.col("fold") == k), nodes[k * len(candidates) : (k + 1) * len(candidates)])
        right = [F.avg((F.get("choices", F.lit(i)) == F.col(LABEL)).cast("double")) for i in range(len(candidates))]
        sums = [x + (float("nan") if acc is None else acc) for x, acc in zip(sums, chosen.agg(*right).first())]
    return [x / folds for x in sums]


def search_table(spark: SparkSession, settings: list[Setting], scores: list[float]) -> DataFrame:
    """Candidates with settings, mean score, competition rank and the winner."""
    rows = [(i + 1, *asdict(s).values(), float(sc)) for i, (s, sc) in enumerate(zip(settings, scores))]
    df = spark.createDataFrame(
        rows,
        "candidate int, max_depth int, max_features int, min_samples_leaf int, bootstrap boolean, "
        "criterion string, mean_test_score double",
    )
    ranked = rank_candidates(df, "mean_test_score")
    return ranked.withColumnRenamed("rank", "rank_test_score").withColumn(
        "rank_test_score", F.col("rank_test_score").cast("int")
    )


def tree_count_sweep(train: DataFrame, test: DataFrame, setting: Setting, counts=TREE_COUNTS, seed: int = 42,
                     parallelism: int = 8) -> list[float]:
    """Holdout accuracy of the setting for each forest size.

    ``counts`` are multiples of the first.  That many trees are fitted at a time,
    each time with another seed, and a forest of ``n`` trees is the pool of the
    first ones.  So all sizes together cost as many trees as the largest.
    """
    step = counts[0]
    if list(counts) != list(range(step, step * len(counts) + 1, step)):
        raise ValueError("tree counts must be the multiples of the first, without gaps")
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        members = list(pool.map(lambda k: classifier(setting, step, seed + k).fit(train), range(len(counts))))
    votes = PooledForest(members).votes(test)
    right = [
        F.avg(((F.aggregate(F.slice("votes", 1, k), F.lit(0.0), lambda a, v: a + v) > k * step / 2).cast("int") == F.col(LABEL)).cast("double"))
        for k in range(1, len(counts) + 1)
    ]
    return list(votes.agg(*right).first())


def hard_auc(predictions: DataFrame) -> float:
    row = hard_roc_auc(predictions).first()
    return row["auc"]


@dataclass
class ShardResult:
    """A shard's forest.  Counts are those of the whole shard."""

    family: str
    shard: int
    model: RandomForestClassificationModel
    train_rows: int
    positives: int
    negatives: int
    holdout_auc: float


def fit_rows(data: DataFrame, limit: int, seed: int = 42) -> DataFrame:
    """At most ``limit`` customers in seeded random order, the same ones whatever
    the partitioning.  Forests grow one level of nodes per job, so a table of this
    size is fitted fastest in one partition."""
    return data.orderBy(F.xxhash64(F.lit(seed), KEY), KEY).limit(limit).coalesce(1)


FIRST_BITS = 12  # customers are counted in 2**12 ranges of their random order


def first_rows(data: DataFrame, group: list[str], limit: int, seed: int = 42) -> DataFrame:
    """Each group's first ``limit`` customers in the order of ``fit_rows``, and few more.

    One pass counts the customers of each range of the order, a second keeps the ranges
    that begin within the limit.  So no group is sorted, however many there are."""
    ranged = data.withColumn("_range", F.shiftright(F.xxhash64(F.lit(seed), KEY), 64 - FIRST_BITS))
    counts = ranged.groupBy(*group, "_range").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    kept = starts.where(F.col("_start") < limit).select(*group, "_range")
    return ranged.join(F.broadcast(kept), [*group, "_range"]).select(*data.columns)


class PooledForest:
    """Several fitted forests voting as one: the class-1 probability is the
    mean over every tree of every member, each tree weighted equally."""

    def __init__(self, members: list[RandomForestClassificationModel]):
        if not members:
            raise ValueError("a pool needs at least one forest")
        self.members = members

    @property
    def total_trees(self) -> int:
        return sum(m.getNumTrees for m in self.members)

    @cached_property
    def nodes(self) -> list[Nodes]:
        with ThreadPoolExecutor(max_workers=8) as pool:
            return list(pool.map(forest_nodes, self.members))

    def votes(self, df: DataFrame) -> DataFrame:
        """Add ``votes``: each member's summed class-1 shares of its trees."""
        n = len(self.members)
        return df.withColumn("votes", class_votes(self.nodes)).withColumn("votes", F.slice("votes", n + 1, n))

    def choices(self, df: DataFrame) -> DataFrame:
        """Add ``choices``: the class that each member alone predicts."""
        return with_choices(df, self.nodes)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (pooled class-1 share) and ``prediction``
        (1 when it exceeds 0.5; a tie gives 0)."""
        total = F.aggregate("votes", F.lit(0.0), lambda a, v: a + v)
        scored = self.votes(df).withColumn("probability", total / float(self.total_trees)).drop("votes")
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def save_pool(spark: SparkSession, results: list[ShardResult], path: str, feature_names: list[str]) -> None:
    """Store each shard forest under ``path`` with a manifest holding its
    family, shard, tree count and the input and output schema."""
    manifest = []
    for r in results:
        where = f"{path}/forests/{r.family}_{r.shard}"
        r.model.write().overwrite().save(where)
        manifest.append(
            {
                "family": r.family,
                "shard": r.shard,
                "path": where,
                "trees": r.model.getNumTrees,
                "input": json.dumps({"features": feature_names, "key": KEY}),
                "output": json.dumps({"probability": "double", "prediction": "int"}),
            }
        )
    spark.createDataFrame(manifest).coalesce(1).write.mode("overwrite").json(f"{path}/manifest")


def load_pool(spark: SparkSession, path: str, feature_names: list[str] | None = None) -> tuple[PooledForest, list[str]]:
    """Reload stored forests; with ``feature_names`` the stored input schema
    must match them, in order."""
    rows = spark.read.json(f"{path}/manifest").orderBy("family", "shard").collect()
    stored = json.loads(rows[0]["input"])["features"]
    if feature_names is not None and list(feature_names) != stored:
        raise ValueError(f"stored forests expect features {stored}, got {list(feature_names)}")
    members = [RandomForestClassificationModel.load(r["path"]) for r in rows]
    return PooledForest(members), stored
