"""Pooled-forest invariants on a small table with a planted signal (made up
for the test): the label is 1 exactly when the first feature exceeds 0.5."""

import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from regulars.models import forests

SETTING = forests.Setting(max_depth=3, max_features=2, min_samples_leaf=2, bootstrap=True, criterion="gini")


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        x = [rng.random() for _ in range(3)]
        rows.append((f"c{i:04d}", x, int(x[0] > 0.5)))
    df = spark.createDataFrame(rows, "customer_id string, features array<double>, is_returning_customer int")
    return df.withColumn("features", array_to_vector("features")).cache()


@pytest.fixture(scope="module")
def models(table):
    return [forests.classifier(SETTING, n, seed=s).fit(table) for n, s in ((5, 1), (9, 2))]


def test_pool_of_one_equals_the_forest(table, models):
    pooled = forests.PooledForest([models[0]]).transform(table).select("customer_id", "probability", "prediction")
    own = models[0].transform(table).select(
        "customer_id", F.col("probability").alias("p"), F.col("prediction").cast("int").alias("q")
    )
    joined = pooled.join(own, "customer_id").collect()
    assert all(abs(r.probability - r.p.toArray()[1]) < 1e-12 and r.prediction == r.q for r in joined)


def test_pooled_probability_is_mean_over_all_trees(table, models):
    pooled = {r.customer_id: r.probability for r in forests.PooledForest(models).transform(table).collect()}
    per_tree = []
    for m in models:
        for tree in m.trees:
            per_tree.append({r.customer_id: r.probability.toArray()[1] for r in tree.transform(table).collect()})
    for key, value in pooled.items():
        assert abs(value - sum(t[key] for t in per_tree) / len(per_tree)) < 1e-9


def test_planted_signal_is_recovered(table, models):
    scored = forests.PooledForest(models).transform(table)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("is_returning_customer")).cast("double"))).first()[0]
    assert acc > 0.9


def test_save_and_reload_predict_the_same(spark, table, models, tmp_path):
    results = [
        forests.ShardResult("ones", i, m, 400, 0, 0, 0.0) for i, m in enumerate(models)
    ]
    path = str(tmp_path / "forests")
    forests.save_pool(spark, results, path, ["a", "b", "c"])
    pool, names = forests.load_pool(spark, path, ["a", "b", "c"])
    assert names == ["a", "b", "c"]
    a = {r.customer_id: r.probability for r in forests.PooledForest(models).transform(table).collect()}
    b = {r.customer_id: r.probability for r in pool.transform(table).collect()}
    assert a == b
    with pytest.raises(ValueError):
        forests.load_pool(spark, path, ["a", "c", "b"])


def test_draw_settings_is_seeded():
    assert forests.draw_settings(20, 3) == forests.draw_settings(20, 3)
    assert all(1 <= s.max_features <= 7 and 2 <= s.min_samples_leaf <= 7 for s in forests.draw_settings(50, 1))


def test_missing_features_are_filled_alike_in_training_and_scoring(spark):
    nan = float("nan")
    rows = [(f"c{i}", [nan if i % 2 else 3.0 + i, 0.5], i % 2) for i in range(40)]
    vectors = forests.to_vectors(spark.createDataFrame(rows, "customer_id string, features array<double>, is_returning_customer int"))
    scored = forests.classifier(SETTING, 5).fit(vectors).transform(vectors).collect()
    assert all(r.prediction == r.is_returning_customer for r in scored)
    with pytest.raises(ValueError):
        forests.to_vectors(spark.createDataFrame([("a", [1.0, nan], 0)], "customer_id string, features array<double>, is_returning_customer int"))


def test_scoring_does_not_walk_trees_customer_by_customer(table, models):
    """Thousands of trees over millions of customers need a plan with one scoring step."""
    plan = forests.PooledForest(models * 5).transform(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_first_customers_of_all_groups_at_once(spark):
    """The same customers as when each group is sorted, and not many more."""
    rows = spark.range(30_000).select(F.concat(F.lit("c"), "id").alias("customer_id"), F.when(F.col("id") < 50, 0).otherwise(F.col("id") % 3).alias("part"))
    first = forests.first_rows(rows, ["part"], 100)
    assert first.count() < 3 * 130
    for part in range(3):
        own = F.col("part") == part
        assert forests.fit_rows(first.where(own), 100).collect() == forests.fit_rows(rows.where(own), 100).collect()
