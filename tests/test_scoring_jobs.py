"""Nightly scoring of all customers and the backtest at past dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regulars.models import forests
from regulars.operators import cleaning
from regulars.plans import model_jobs
from regulars.sources.tables import  read_orders
from tests.test_training_run import SMALL


def test_missing_model_inputs_are_an_error(spark, sf_small, tmp_path):
    run = model_jobs.training_run(spark, sf_small, SMALL)
    forests.save_pool(spark, run.shards, str(tmp_path), ["no_such_feature", *run.feature_names[1:]])
    with pytest.raises(ValueError, match="no_such_feature"):
        model_jobs.score_customers(spark, sf_small, str(tmp_path))


def test_backtest_predictions_ignore_later_orders(spark, sf_small, tmp_path, monkeypatch):
    day = dt.date(2016, 7, 3)
    rows = model_jobs.retention_backtest(spark, sf_small, (day,), 5, str(tmp_path), SMALL).collect()
    orders = cleaning.clean_orders(read_orders(spark, sf_small)).select("customer_id", "order_date").collect()
    known = {r.customer_id for r in orders if r.order_date <= day}
    later = {r.customer_id for r in orders if day < r.order_date <= day + dt.timedelta(120)}
    assert sorted(r.customer_id for r in rows) == sorted(known)
    assert all(r.returned == (r.customer_id in later) and r.last_order_date <= day for r in rows)
    report = spark.read.option("header", True).csv(f"{tmp_path}/metrics").collect()
    right = sum(r.returned == r.prediction for r in rows) / len(rows)
    assert len(report) == 1 and abs(float(report[0].accuracy) - right) < 1e-12

    earlier = read_orders(spark, sf_small).where(F.col("order_date") <= F.lit(day))
    monkeypatch.setattr(model_jobs, "read_orders", lambda *_: earlier)
    blind = model_jobs.retention_backtest(spark, sf_small, (day,), 5, str(tmp_path), SMALL).collect()
    assert {(r.customer_id, r.probability) for r in blind} == {(r.customer_id, r.probability) for r in rows}
    assert not any(r.returned for r in blind)


def test_retrained_model_is_used_only_if_better(spark, sf_small, tmp_path):
    state = str(tmp_path / "models")
    run = model_jobs.training_run(spark, sf_small, SMALL)
    rows = {r.model: r for r in model_jobs.retrain_and_promote(spark, sf_small, state, SMALL).collect()}
    assert rows["current"].customers == rows["new"].customers == run.test.count()
    better = rows["new"].roc_auc > rows["current"].roc_auc
    assert (rows["new"].in_use, rows["current"].in_use) == (int(better), int(not better))
    paths = {r.model: r.path for r in spark.read.parquet(f"{state}/measures").collect()}
    assert model_jobs.forests_in_use(spark, state) == paths["new" if better else "current"]
