"""Jobs over the feature table aggregate the orders a single time."""

import datetime as dt
import random

import pytest

from regulars.operators import customers
from regulars.schemas import LABEL_SCHEMA, ORDER_SCHEMA


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(3), str(tmp_path_factory.mktemp("tables"))
    days = [dt.date(2015, 1, 1) + dt.timedelta(rng.randrange(780)) for _ in range(200)]
    rows = [(f"c{i % 40}", day, i % 24, float(i), i % 2, 0.0, 1.0, i / 7, i % 5, 1, 1, 1, 1) for i, day in enumerate(days)]
    spark.createDataFrame(rows, ORDER_SCHEMA).write.parquet(f"{path}/order_history.parquet")
    spark.createDataFrame([(f"c{i}", i % 2) for i in range(39)], LABEL_SCHEMA).write.parquet(f"{path}/customer_labels.parquet")
    return path


def test_stored_features_equal_lazy_ones(spark, folder):
    orders, labels = spark.read.parquet(f"{folder}/order_history.parquet"), spark.read.parquet(f"{folder}/customer_labels.parquet")
    lazy, stored = (build(orders, labels).orderBy("customer_id") for build in (customers.customer_features, customers.stored_customer_features))
    assert stored.columns == lazy.columns and stored.collect() == lazy.collect()
