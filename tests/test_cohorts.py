"""Cohorts: stored by last-order year, ranked and split for training.  The tables
of the feature job are read back from their files."""

import os

import pytest
from pyspark.sql import functions as F
from regulars.plans import exploration_jobs
from tests.frames import scale_dir


def test_one_month_fills_several_partitions(spark):
    ordered = exploration_jobs.orders_by_period(spark, scale_dir("sf0.01"))
    months = [r.month for r in ordered.select("month").collect()]
    assert months == sorted(months)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions would be joined again
    try:
        one_day = ordered.where(F.col("order_date") == ordered.select(F.mode("order_date")).first()[0])
        assert one_day.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
