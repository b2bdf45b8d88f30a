"""Read the stored tables with their declared types.

Each table is one Parquet dataset under a folder: ``<folder>/<name>.parquet``.
Columns are selected and cast explicitly so a later change in the stored
physical types cannot change the meaning of a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.schemas import FEED_SCHEMA, LABEL_FIELDS, ORDER_FIELDS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, fields) -> DataFrame:
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in fields])


def read_orders(spark: SparkSession, folder: str, name: str = "order_history") -> DataFrame:
    """The order history: one row per order attempt, no order id."""
    return _typed(spark.read.parquet(table_path(folder, name)), ORDER_FIELDS)


def read_labels(spark: SparkSession, folder: str, name: str = "customer_labels") -> DataFrame:
    """Customer labels as stored (repeated rows kept)."""
    return _typed(spark.read.parquet(table_path(folder, name)), LABEL_FIELDS)


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of landed CSV lines (``order_feed`` or ``label_feed``)."""
    fields = [(f.name, f.dataType) for f in FEED_SCHEMA.fields]
    return _typed(spark.read.parquet(table_path(folder, name)), fields)
