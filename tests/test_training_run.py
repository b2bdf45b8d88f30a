"""The training job end to end with a small tuning budget."""

import pytest
from pyspark.sql import functions as F

from regulars.operators import metrics
from regulars.plans import model_jobs
from tests.frames import scale_dir

SMALL = model_jobs.Budget(settings=3, folds=2, search_trees=3, tree_counts=(3, 6), shard_folds=2, parallelism=4, fit_rows=300)


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.001")


def test_search_winner_has_best_score(spark, folder):
    rows = model_jobs.random_search(spark, folder, SMALL).collect()
    assert len(rows) == 3
    best = max(r.mean_test_score for r in rows)
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].mean_test_score == best and chosen[0].rank_test_score == 1
    sweep = model_jobs.tree_count_sweep(spark, folder, SMALL).collect()
    assert sum(r.chosen for r in sweep) == 1


def test_one_prediction_per_customer(spark, folder, tmp_path):
    scored = model_jobs.retention_model(spark, folder, output=str(tmp_path / "model"), budget=SMALL)
    rows = scored.collect()
    assert len(rows) == len({r.customer_id for r in rows})
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == int(r.probability > 0.5) for r in rows)
    assert {r.split for r in rows} == {"train", "test"}


def test_metrics_are_stored_once_per_run(spark, folder, tmp_path):
    table = str(tmp_path / "metrics")
    first = model_jobs.shard_metrics(spark, folder, table=table, budget=SMALL).collect()
    assert sorted(map(tuple, model_jobs.shard_metrics(spark, folder, table=table, budget=SMALL).collect())) == sorted(map(tuple, first))
    other = model_jobs.Budget(**{**vars(SMALL), "settings": 2})
    model_jobs.shard_metrics(spark, folder, table=table, budget=other)
    stored = spark.read.parquet(table)
    assert stored.select("run_id").distinct().count() == 2 and stored.count() == 2 * len(first)


def test_shards_and_their_accuracy(spark, folder):
    forests = model_jobs.train_shard_forests(spark, folder, SMALL).collect()
    accuracy = model_jobs.shard_cv_accuracy(spark, folder, SMALL).collect()
    assert [(r.family, r.shard) for r in forests] == [(r.family, r.shard) for r in accuracy]
    assert all(r.folds == 2 and 0 <= r.cv_accuracy <= 1 for r in accuracy)
    train = model_jobs.training_run(spark, folder, SMALL).train
    positives = train.where("is_returning_customer = 1").count()
    for family in ("ones", "zeros"):  # all positives in each shard, each negative in one
        own = [r for r in forests if r.family == family]
        assert all(r.positives == positives and r.train_rows == r.positives + r.negatives for r in own)
        assert sum(r.negatives for r in own) == train.count() - positives


def test_stored_forests_score_like_the_pool(spark, folder, tmp_path):
    pooled = {r.customer_id: r.probability for r in model_jobs.pool_forests(spark, folder, SMALL).collect()}
    path = str(tmp_path / "forests")
    reloaded = model_jobs.save_load_forests(spark, folder, path=path, budget=SMALL).collect()
    assert all(r.reload_matches for r in reloaded)
    scored = {r.customer_id: r.probability for r in model_jobs.score_customers(
        spark, folder, forests_path=path, output=str(tmp_path / "scores"), budget=SMALL).collect()}
    assert scored.keys() == pooled.keys()
    assert all(abs(scored[k] - pooled[k]) < 1e-12 for k in scored)


def test_importance_and_drift(spark, folder, tmp_path):
    rows = model_jobs.feature_importance(spark, folder, SMALL).collect()
    names = model_jobs.training_run(spark, folder, SMALL).feature_names
    assert sorted(r.feature for r in rows) == sorted(names) and sorted(r["rank"] for r in rows) == list(range(1, len(names) + 1))
    assert len({r.baseline_auc for r in rows}) == 1 and max(r.importance for r in rows) > 0
    pooled = model_jobs.pool_forests(spark, folder, SMALL).where("split = 'test'")
    assert abs(metrics.hard_roc_auc(pooled).first().auc - rows[0].baseline_auc) < 1e-12
    drift = model_jobs.score_drift(spark, folder, output=str(tmp_path / "drift"), budget=SMALL).first()
    assert drift.customers > 0 and drift.changed == drift.to_returning + drift.to_not_returning <= drift.customers
