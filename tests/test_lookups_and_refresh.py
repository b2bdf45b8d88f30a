"""Customer lookup and incremental refresh on the smallest tables."""

from pyspark.sql import functions as F

from regulars.operators import customers
from regulars.plans import customer_jobs
from regulars.sources.tables import  read_orders
from tests.frames import scale_dir


def test_lookup_by_id(spark):
    folder = scale_dir("sf0.001")
    orders = read_orders(spark, folder)
    some = orders.select("customer_id").where(F.col("customer_id").isNotNull()).first().customer_id
    got = customer_jobs.customer_orders(spark, folder, some)
    assert got.count() == orders.where(F.col("customer_id") == some).count() > 0
    assert customer_jobs.customer_orders(spark, folder, some.upper() + " ").count() == 0
    top = customer_jobs.customer_orders(spark, folder)
    assert top.select("customer_id").distinct().count() == 1
