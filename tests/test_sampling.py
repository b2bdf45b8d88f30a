"""Properties of the seeded stratified split, folds and shards."""

import math

from pyspark.sql import functions as F

from regulars.operators import sampling


def _customers(spark, n=1003, every=5):
    return spark.createDataFrame([(f"c{i:05d}", int(i % every == 0)) for i in range(n)], "customer_id string, is_returning_customer int")


def test_split_sizes_and_independence_from_partitioning(spark):
    df = _customers(spark)
    a = sampling.stratified_split(df, 0.3, 7)
    b = sampling.stratified_split(df.repartition(5).orderBy(F.rand(3)), 0.3, 7)
    rows_a = {r.customer_id: r.split for r in a.collect()}
    rows_b = {r.customer_id: r.split for r in b.collect()}
    assert rows_a == rows_b
    assert sum(1 for s in rows_a.values() if s == "test") == math.ceil(0.3 * 1003)
    counts = {r.is_returning_customer: r["count"] for r in a.where("split = 'test'").groupBy("is_returning_customer").count().collect()}
    positives = sum(1 for i in range(1003) if i % 5 == 0)
    exact = math.ceil(0.3 * 1003) * positives / 1003
    assert math.floor(exact) <= counts[1] <= math.ceil(exact)


def test_folds_balanced_within_class(spark):
    folds = sampling.stratified_folds(_customers(spark), 5, 3)
    sizes = folds.groupBy("is_returning_customer", "fold").count().collect()
    for label in (0, 1):
        s = [r["count"] for r in sizes if r.is_returning_customer == label]
        assert len(s) == 5 and max(s) - min(s) <= 1


def test_shards(spark):
    df = _customers(spark, 600, 4)
    shards = sampling.undersample_shards(df, 11).cache()
    p, n = 150, 450
    for fam in ("ones", "zeros"):
        f = sampling.shard_size(p, fam)
        part = shards.where(F.col("family") == fam)
        neg = part.where("is_returning_customer = 0")
        assert neg.count() == n and neg.select("customer_id").distinct().count() == n
        k = math.ceil(n / f)
        assert part.select("shard").distinct().count() == k
        assert part.where("is_returning_customer = 1").groupBy("shard").count().where(f"count != {p}").count() == 0
        assert neg.groupBy("shard").count().where(f"count > {f}").count() == 0


def test_proportional_allocation():
    assert sampling.proportional_allocation({0: 7, 1: 3}, 3) == {0: 2, 1: 1}
    assert sum(sampling.proportional_allocation({0: 5, 1: 5}, 3).values()) == 3
