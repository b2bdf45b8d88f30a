"""The training job and its parts: tuning, tree-count sweep, shard forests,
pooling, storing and scoring.

The parts of a training run are computed when first asked for and kept with the
run, so a job that reports on one part does no later ones.  Jobs of a session
share a run as long as the tables hold the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from regulars.models import forests
from regulars.operators import cleaning, customers, metrics, sampling, selection
from regulars.plans.customer_jobs import stored_features
from regulars.plans.feed_jobs import ingest_label_files, refreshed_features, with_landed_orders
from regulars.schemas import KEY, LABEL
from regulars.session import run_folder, shared_root, stored
from regulars.sources.sinks import write_csv
from regulars.sources.tables import read_feed, read_labels, read_orders

SEED = 42


@dataclass(frozen=True)
class Budget:
    """How much work a run does; the defaults are the full protocol.

    ``fit_rows`` bounds the labelled customers that any one forest is fitted on.
    It changes neither the split, the folds and the shards nor who is scored.
    """

    settings: int = 20
    folds: int = 5
    search_trees: int = forests.SEARCH_TREES
    tree_counts: tuple[int, ...] = tuple(forests.TREE_COUNTS)
    shard_folds: int = 5
    parallelism: int = 8
    fit_rows: int = 2_000


def model_table(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """``(customer_id, features, is_returning_customer, split)`` with the
    variance-selected predictors plus recency as a vector, checkpointed."""
    feats = stored_features(spark, folder)
    names = [*selection.top_variance_names(feats), "recency_score"]
    assembled = forests.to_vectors(selection.assemble(feats, names))
    split = sampling.stratified_split(feats.select(KEY, LABEL), 0.3, SEED).select(KEY, "split")
    return assembled.join(split, KEY).checkpoint(), names


@dataclass
class TrainingRun:
    """``tuned`` is a setting and a number of trees to use instead of searching."""

    data: DataFrame
    feature_names: list[str]
    budget: Budget
    tuned: tuple[forests.Setting, int] | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    recorded: set[str] = field(default_factory=set)

    def _fitting(self, df: DataFrame) -> DataFrame:
        return forests.fit_rows(df, self.budget.fit_rows, SEED).persist()

    @cached_property
    def train(self) -> DataFrame:
        return self.data.where(F.col("split") == "train")

    @cached_property
    def test(self) -> DataFrame:
        return self.data.where(F.col("split") == "test")

    @cached_property
    def settings(self) -> list[forests.Setting]:
        return forests.draw_settings(self.budget.settings, SEED)

    @cached_property
    def scores(self) -> list[float]:
        """Mean accuracy of each setting over the folds."""
        b = self.budget
        folded = sampling.stratified_folds(self.train, b.folds, SEED).checkpoint()
        return forests.cv_accuracies(folded, [(s, b.search_trees) for s in self.settings], b.folds, SEED, b.parallelism, b.fit_rows)

    @property
    def chosen(self) -> forests.Setting:
        return self.tuned[0] if self.tuned else self.settings[self.scores.index(max(self.scores))]

    @cached_property
    def sweep(self) -> list[tuple[int, float]]:
        """Holdout accuracy by number of trees."""
        rows = self._fitting(self.train)
        found = forests.tree_count_sweep(rows, self.test, self.chosen, self.budget.tree_counts, SEED, self.budget.parallelism)
        rows.unpersist()
        return list(zip(self.budget.tree_counts, found))

    @property
    def trees(self) -> int:
        if self.tuned:
            return self.tuned[1]
        top = max(round(a, 4) for _, a in self.sweep)
        return min(n for n, a in self.sweep if round(a, 4) == top)

    @cached_property
    def members(self) -> DataFrame:
        """The customers of every shard."""
        shards = sampling.undersample_shards(self.train.select(KEY, LABEL), SEED).select("family", "shard", KEY)
        return stored(shards.join(self.data.select(KEY, LABEL), KEY), "shard_members")

    def _with_features(self, members: DataFrame) -> DataFrame:
        return members.join(self.data.select(KEY, LABEL, "features"), [KEY, LABEL])

    @cached_property
    def fitted_members(self) -> DataFrame:
        """Those customers of every shard that its forest may be fitted on, with their
        features.  They are chosen for all shards at once: there may be dozens, and all
        of them hold the same positives."""
        return self._with_features(forests.first_rows(self.members, ["family", "shard"], self.budget.fit_rows, SEED)).checkpoint()

    @cached_property
    def shard_counts(self) -> list:
        """One row per shard: a handful, bounded by the ratio of negatives to positives."""
        counts = self.members.groupBy("family", "shard").agg(F.count("*").alias("n"), F.sum(LABEL).alias("positives"))
        return counts.orderBy("family", "shard").collect()

    @cached_property
    def validated_members(self) -> DataFrame:
        """The customers of every shard with their features, for cross-validation."""
        return self._with_features(self.members).checkpoint()

    @staticmethod
    def _shard(members: DataFrame, row) -> DataFrame:
        return members.where((F.col("family") == row["family"]) & (F.col("shard") == row["shard"]))

    def fit_shards(self, setting: forests.Setting, trees: int) -> list:
        """One forest per shard, in the order of ``shard_counts``; the fits are
        independent and run side by side."""

        members = self.fitted_members

        def fit(row):
            rows = self._fitting(self._shard(members, row))
            model = forests.classifier(setting, trees, SEED).fit(rows)
            rows.unpersist()
            return model

        with ThreadPoolExecutor(self.budget.parallelism) as pool:
            return list(pool.map(fit, self.shard_counts))

    @cached_property
    def shards(self) -> list[forests.ShardResult]:
        """The tuned forest of every shard with its holdout AUC."""
        models = self.fit_shards(self.chosen, self.trees)
        chosen = forests.PooledForest(models).choices(self.test).select(LABEL, "choices").checkpoint()
        aucs = [forests.hard_auc(chosen.select(LABEL, F.get("choices", F.lit(i)).alias("prediction"))) for i in range(len(models))]
        return [
            forests.ShardResult(r["family"], r["shard"], m, r["n"], r["positives"], r["n"] - r["positives"], auc)
            for r, m, auc in zip(self.shard_counts, models, aucs)
        ]

    @cached_property
    def shard_accuracies(self) -> list[tuple[str, int, float]]:
        """Cross-validated accuracy of the tuned forest within each shard."""
        b, candidate = self.budget, (self.chosen, self.trees)

        members = self.validated_members

        def validate(row) -> tuple[str, int, float]:
            folded = sampling.stratified_folds(self._shard(members, row), b.shard_folds, SEED).checkpoint()
            return row["family"], row["shard"], forests.cv_accuracies(folded, [candidate], b.shard_folds, SEED, b.shard_folds, b.fit_rows)[0]

        with ThreadPoolExecutor(max(1, b.parallelism // b.shard_folds + 1)) as pool:
            return list(pool.map(validate, self.shard_counts))

    @property
    def pool(self) -> forests.PooledForest:
        return forests.PooledForest([r.model for r in self.shards])


_RUNS: dict[tuple, TrainingRun] = {}


def _content(df: DataFrame) -> tuple:
    """Changes when the rows of a table do."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns) % 1_000_003)).first())


def training_run(spark: SparkSession, folder: str, budget: Budget = Budget()) -> TrainingRun:
    """The session's run over the present content of a folder."""
    tables = (_content(read_orders(spark, folder)), _content(read_labels(spark, folder)))
    key = (spark.sparkContext.applicationId, folder, budget, tables)
    if key not in _RUNS:
        _RUNS[key] = TrainingRun(*model_table(spark, folder), budget)
    return _RUNS[key]


def random_search(spark: SparkSession, folder: str, budget: Budget = Budget()) -> DataFrame:
    """Twenty seeded settings scored by five-fold accuracy on the training customers."""
    run = training_run(spark, folder, budget)
    return forests.search_table(spark, run.settings, run.scores).select(
        "candidate", "max_depth", "max_features", "min_samples_leaf", "bootstrap", "criterion",
        "mean_test_score", "rank_test_score", "chosen",
    )


def tree_count_sweep(spark: SparkSession, folder: str, budget: Budget = Budget()) -> DataFrame:
    """Holdout accuracy of the chosen setting for 25 to 300 trees."""
    run = training_run(spark, folder, budget)
    rows = [(n, a, round(a, 4), n == run.trees) for n, a in run.sweep]
    return spark.createDataFrame(rows, "n_trees int, accuracy double, rounded_accuracy double, chosen boolean")


def train_shard_forests(spark: SparkSession, folder: str, budget: Budget = Budget()) -> DataFrame:
    """One tuned forest per shard of both families, with its holdout AUC."""
    run = training_run(spark, folder, budget)
    rows = [(r.family, r.shard, r.train_rows, r.positives, r.negatives, r.holdout_auc) for r in run.shards]
    return spark.createDataFrame(
        rows, "family string, shard int, train_rows bigint, positives bigint, negatives bigint, holdout_auc double"
    )


def shard_cv_accuracy(spark: SparkSession, folder: str, budget: Budget = Budget()) -> DataFrame:
    """Five-fold cross-validated accuracy within each shard."""
    run = training_run(spark, folder, budget)
    rows = [(family, shard, budget.shard_folds, accuracy) for family, shard, accuracy in run.shard_accuracies]
    return spark.createDataFrame(rows, "family string, shard int, folds int, cv_accuracy double")


def metrics_table_path(spark: SparkSession) -> str:
    """The stored shard-metrics table, shared by every training run."""
    return f"{shared_root(spark)}/regulars/shard_metrics"


def shard_metrics(spark: SparkSession, folder: str, table: str | None = None, budget: Budget = Budget()) -> DataFrame:
    """This run's per-shard AUC and CV accuracy, appended to the stored metrics
    table under the run's id unless they are there; other runs' rows stay."""
    run = training_run(spark, folder, budget)
    table = table or metrics_table_path(spark)
    rows = [(run.run_id, r.family, r.shard, r.holdout_auc, a) for r, (*_, a) in zip(run.shards, run.shard_accuracies)]
    if table not in run.recorded:
        df = spark.createDataFrame(rows, "run_id string, family string, shard int, auc double, cv_score double")
        df.coalesce(1).write.mode("append").parquet(table)
        run.recorded.add(table)
    return spark.read.parquet(table).where(F.col("run_id") == run.run_id)


def pool_forests(spark: SparkSession, folder: str, budget: Budget = Budget()) -> DataFrame:
    """Every customer scored by the pool of all shard forests (soft vote)."""
    run = training_run(spark, folder, budget)
    scored = run.pool.transform(run.data)
    return scored.select(KEY, "split", LABEL, F.col("prediction").cast("int"), "probability")


def save_load_forests(spark: SparkSession, folder: str, path: str | None = None, budget: Budget = Budget()) -> DataFrame:
    """Store the shard forests with their schema, reload them, and report
    per forest whether the reloaded copy predicts exactly as the original."""
    run = training_run(spark, folder, budget)
    path = path or run_folder(spark, "forests")
    forests.save_pool(spark, run.shards, path, run.feature_names)
    pool, stored = forests.load_pool(spark, path, run.feature_names)
    shards = sorted(run.shards, key=lambda x: (x.family, x.shard))
    scored, same = pool.votes(run.data), []
    for i, r in enumerate(shards):
        # The originals answer for themselves, beside their copies.
        own = r.model.copy().setRawPredictionCol(f"own_{i}").setProbabilityCol(f"probability_{i}").setPredictionCol(f"prediction_{i}")
        scored = own.transform(scored).drop(f"probability_{i}", f"prediction_{i}")
        same.append(F.count_if(F.get("votes", F.lit(i)) != vector_to_array(f"own_{i}")[1]) == 0)
    rows = [
        (r.family, r.shard, path, loaded.getNumTrees, ",".join(stored), equal)
        for r, loaded, equal in zip(shards, pool.members, scored.agg(*same).first())
    ]
    return spark.createDataFrame(
        rows, "family string, shard int, path string, trees int, input_features string, reload_matches boolean"
    )


def retention_model(spark: SparkSession, folder: str, output: str | None = None, budget: Budget = Budget()) -> DataFrame:
    """The whole training job: features, split, tuning, shard forests,
    pooled scores for every customer, stored forests, appended shard
    metrics, a predictions CSV and the confusion matrix."""
    run = training_run(spark, folder, budget)
    out = output or run_folder(spark, "retention_model")
    forests.save_pool(spark, run.shards, f"{out}/forests", run.feature_names)
    shard_metrics(spark, folder, budget=budget)
    scored = run.pool.transform(run.data).select(
        KEY, "split", LABEL, F.col("prediction").cast("int").alias("prediction"), "probability"
    )
    scored = scored.checkpoint()
    write_csv(scored.select(KEY, "prediction"), f"{out}/predictions")
    write_csv(metrics.confusion_matrix(scored), f"{out}/confusion_matrix")
    return scored


def _stored_forests(spark: SparkSession, folder: str, budget: Budget) -> str:
    """Store the shard forests of this session's training run; returns the path."""
    run = training_run(spark, folder, budget)
    path = run_folder(spark, "forests")
    forests.save_pool(spark, run.shards, path, run.feature_names)
    return path


def _scored(feats: DataFrame, forests_path: str) -> DataFrame:
    """Predictions of the forests stored at a path, checkpointed.  Features that the
    forests expect and the table lacks are an error."""
    spark = feats.sparkSession
    pool, names = forests.load_pool(spark, forests_path)
    missing = sorted(set(names) - set(feats.columns))
    if missing:
        raise ValueError(f"the stored forests expect features that the table lacks: {missing}")
    # Spread the per-customer table over the cores: scoring is map-only.
    table = forests.to_vectors(selection.assemble(feats, names)).repartition(spark.sparkContext.defaultParallelism)
    return pool.transform(table).select(KEY, F.col("prediction").cast("int").alias("prediction"), "probability").checkpoint()


def score_customers(spark: SparkSession, folder: str, forests_path: str | None = None, output: str | None = None,
                    budget: Budget = Budget()) -> DataFrame:
    """Score every customer with stored shard forests (soft vote) and write
    one predicted label per customer as CSV.

    Without a path, the forests of this session's training run are stored
    first and then reloaded, so scoring always goes through the stored form.
    """
    scored = _scored(stored_features(spark, folder), forests_path or _stored_forests(spark, folder, budget))
    out = output or run_folder(spark, "scores")
    write_csv(scored, f"{out}/predictions")
    return scored


def score_drift(spark: SparkSession, folder: str, forests_path: str | None = None, output: str | None = None,
                budget: Budget = Budget()) -> DataFrame:
    """How many customers' predicted label changes once newly landed orders count.

    The same stored forests score the features before and after; both sets of
    predictions are written below ``output``.
    """
    forests_path = forests_path or _stored_forests(spark, folder, budget)
    out = output or run_folder(spark, "score_drift")
    before = _scored(stored_features(spark, folder), forests_path)
    after = _scored(refreshed_features(spark, folder, f"{out}/state"), forests_path)
    write_csv(before, f"{out}/before")
    write_csv(after, f"{out}/after")
    return metrics.prediction_changes(before, after)


def feature_importance(spark: SparkSession, folder: str, budget: Budget = Budget()) -> DataFrame:
    """How much the pool's holdout AUC falls when one feature's values are dealt
    anew among the holdout customers, for each feature."""
    run = training_run(spark, folder, budget)
    names = run.feature_names
    test = run.test.select(KEY, LABEL, vector_to_array("features").alias("own"), F.lit(0).alias("all"))
    # Two seeded orders of the same customers: whoever has a place in the first takes
    # the value of whoever has it in the second.
    takers = sampling.class_positions(test, SEED, "takers", "all")
    givers = sampling.class_positions(test, SEED, "givers", "all").select("position", F.col("own").alias("other"))
    versions = takers.join(givers, "position").withColumn("changed", F.explode(F.sequence(F.lit(0), F.lit(len(names)))))
    mixed = F.transform("own", lambda v, i: F.when(i + 1 == F.col("changed"), F.get("other", i)).otherwise(v))
    scored = run.pool.transform(versions.select("changed", LABEL, array_to_vector(mixed).alias("features")))
    right = [F.avg(F.when(F.col(LABEL) == k, (F.col("prediction") == k).cast("double"))) for k in (0, 1)]
    auc = scored.groupBy("changed").agg(((right[0] + right[1]) / 2).alias("auc")).checkpoint()
    baseline = auc.where("changed = 0").select("auc").scalar()
    feature = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("changed"))
    # One row per feature.
    table = auc.where("changed > 0").select(
        feature.alias("feature"), baseline.alias("baseline_auc"), F.col("auc").alias("shuffled_auc"), (baseline - F.col("auc")).alias("importance")
    )
    return table.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))


def nightly_scoring(spark: SparkSession, folder: str, forests_path: str | None = None, state: str | None = None,
                    output: str | None = None, budget: Budget = Budget()) -> DataFrame:
    """A fresh prediction for every customer with orders, labelled or not, once new
    order files have landed.

    ``state`` keeps what earlier nights loaded, so a night reads only new files.
    Malformed lines are kept in its quarantine.  Predictions replace those of the
    night before at ``output``.
    """
    forests_path = forests_path or _stored_forests(spark, folder, budget)
    landed = read_feed(spark, folder, "order_feed").unionByName(read_feed(spark, folder, "order_drops"))
    orders = with_landed_orders(spark, read_orders(spark, folder), landed, state or run_folder(spark, "nightly_orders"))
    feats = customers.all_customer_features(orders)
    labelled = read_labels(spark, folder).select(KEY).distinct().withColumn("has_label", F.lit(1))
    scored = feats.select(KEY, "order_count", "last_order_date").join(_scored(feats, forests_path), KEY).join(labelled, KEY, "left")
    result = scored.fillna(0, ["has_label"]).select(
        KEY, "has_label", "order_count", "last_order_date", "prediction", "probability"
    ).checkpoint()
    write_csv(result, f"{output or run_folder(spark, 'nightly_scoring')}/predictions")
    return result


def forests_in_use(spark: SparkSession, state: str) -> str | None:
    """Where the forests lie that scoring uses now; none before the first training."""
    try:
        promoted = spark.read.schema("number int, path string").parquet(f"{state}/in_use")
    except AnalysisException:
        return None
    return promoted.agg(F.max_by("path", "number")).first()[0]


def _put_in_use(spark: SparkSession, state: str, path: str) -> None:
    number = 0 if forests_in_use(spark, state) is None else spark.read.parquet(f"{state}/in_use").count()
    spark.createDataFrame([(number, path)], "number int, path string").coalesce(1).write.mode("append").parquet(f"{state}/in_use")


def retrain_and_promote(spark: SparkSession, folder: str, state: str | None = None, budget: Budget = Budget()) -> DataFrame:
    """Train a new model on the labels revised since, and put it into use only if it
    predicts held-out customers better than the present one.

    The customers held out by the training job are never fitted on, and both models
    are measured on them with their new labels.  The new model takes over the tuned
    setting.  ``state`` keeps merged labels, forests, all measures and the list of
    models put into use, whose last one scoring should take.
    """
    state = state or run_folder(spark, "retention_models")
    run = training_run(spark, folder, budget)
    current = forests_in_use(spark, state)
    if current is None:
        current = f"{state}/forests/{run.run_id}"
        forests.save_pool(spark, run.shards, current, run.feature_names)
        _put_in_use(spark, state, current)

    labels = ingest_label_files(spark, folder, f"{state}/labels")
    feats = customers.stored_customer_features(read_orders(spark, folder), labels)
    held_out = run.test.select(KEY)
    names = [*selection.top_variance_names(feats), "recency_score"]
    split = F.when(F.col("held_out").isNull(), "train").otherwise("test").alias("split")
    vectors = forests.to_vectors(selection.assemble(feats, names)).join(held_out.withColumn("held_out", F.lit(1)), KEY, "left")
    data = vectors.select(KEY, "features", LABEL, split).checkpoint()
    retrained = TrainingRun(data, names, budget, tuned=(run.chosen, run.trees))
    new = f"{state}/forests/{retrained.run_id}"
    forests.save_pool(spark, retrained.shards, new, names)

    measured = feats.join(held_out, KEY, "left_semi").checkpoint()
    rows = []
    for model, path in (("current", current), ("new", new)):
        scored = _scored(measured, path).join(measured.select(KEY, LABEL), KEY)
        right = metrics.accuracy(scored).first()
        rows.append((model, right["customers"], right["accuracy"], metrics.hard_roc_auc(scored).first()["auc"], path))
    better = None not in (rows[0][3], rows[1][3]) and rows[1][3] > rows[0][3]
    if better:
        _put_in_use(spark, state, new)
    table = spark.createDataFrame([(*r[:4], int((r[0] == "new") == better), r[4]) for r in rows], "model string, customers bigint, accuracy double, roc_auc double, in_use int, path string")
    table.coalesce(1).write.mode("append").parquet(f"{state}/measures")
    return table.drop("path")


CUTOFFS = (dt.date(2016, 7, 3), dt.date(2016, 10, 31))
# Days within which a customer has to order again to count as returned.
RETURN_DAYS = 120
# The backtest compares dates, not settings, so it does not tune.
BACKTEST_SETTING = forests.Setting(max_depth=None, max_features=5, min_samples_leaf=5, bootstrap=True, criterion="gini")


def customers_on(orders: DataFrame, day: dt.date) -> DataFrame:
    """Features from the orders up to a day; the label tells whether the customer
    ordered again in the ``RETURN_DAYS`` days after it."""
    later = orders.where((F.col("order_date") > F.lit(day)) & (F.col("order_date") <= F.lit(day + dt.timedelta(RETURN_DAYS))))
    returned = cleaning.clean_orders(later).select(KEY).distinct().withColumn(LABEL, F.lit(1))
    known = customers.all_customer_features(orders.where(F.col("order_date") <= F.lit(day)))
    return known.drop(LABEL).join(returned, KEY, "left").fillna(0, [LABEL])


def retention_backtest(spark: SparkSession, folder: str, cutoffs: tuple[dt.date, ...] = CUTOFFS, trees: int = 50,
                       output: str | None = None, budget: Budget = Budget()) -> DataFrame:
    """Predict at past dates who orders again, and compare with what they did.

    The model of a date learns from the customers as they were ``RETURN_DAYS`` days
    earlier, whose outcome was known by then.  Accuracy and ROC AUC of each date are
    written as CSV to ``metrics`` below ``output``.
    """
    orders = read_orders(spark, folder)
    results, reports = [], []
    for day in cutoffs:
        past = customers_on(orders, day - dt.timedelta(RETURN_DAYS)).checkpoint()
        names = [*selection.top_variance_names(past), "recency_score"]
        training = forests.to_vectors(selection.assemble(past, names)).withColumn("split", F.lit("train")).checkpoint()
        pool = forests.PooledForest(TrainingRun(training, names, budget).fit_shards(BACKTEST_SETTING, trees))
        present = customers_on(orders, day).checkpoint()
        scored = pool.transform(forests.to_vectors(selection.assemble(present, names))).select(KEY, "prediction", "probability")
        result = present.select(KEY, "order_count", "last_order_date", F.col(LABEL).alias("returned")).join(scored, KEY).select(
            F.lit(day).alias("cutoff_date"), KEY, "order_count", "last_order_date", "returned", "prediction", "probability"
        ).checkpoint()
        results.append(result)
        accuracy, auc = metrics.accuracy(result, "returned"), metrics.hard_roc_auc(result, "returned")
        # One row each.
        reports.append(accuracy.select(F.lit(day).alias("cutoff_date"), "customers", "accuracy", auc.select("auc").scalar().alias("auc")))
    write_csv(reduce(DataFrame.unionByName, reports), f"{output or run_folder(spark, 'retention_backtest')}/metrics")
    return reduce(DataFrame.unionByName, results)
