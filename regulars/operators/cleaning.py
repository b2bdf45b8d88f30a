"""Duplicate and missing-value handling for orders and labels.

The order table has no order id and two genuine orders can be identical, so
the cleaning rule is blunt: a row value that occurs more than once
is dropped with every copy.  Spark's ``dropDuplicates`` would keep one copy,
so the rule is written as a grouped count instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regulars.functions.columns import is_missing, nan_to_null
from regulars.schemas import KEY, LABEL


def drop_all_duplicates(df: DataFrame) -> DataFrame:
    """Keep only rows whose full value occurs exactly once.

    Rows are compared on every column, nulls equal nulls and NaN equals NaN
    (Spark normalises floating keys when grouping).  The grouping shuffles on
    a hash of the whole row, so a customer with a huge share of the rows is
    still spread over every task; the map-side partial count already folds
    copies that sit in the same input split.
    """
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).where("_copies = 1").select(*cols)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """The surplus copies: n - 1 rows for a value seen n times (a bag)."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    # sequence(2, n) has n - 1 elements; each yields one surplus copy.
    return counted.select(*cols, F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_copy")).select(*cols)


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows with a NULL (or a NaN in a double column) in any column."""
    conds = [is_missing(f.name, isinstance(f.dataType, (T.DoubleType, T.FloatType))) for f in df.schema.fields]
    return df.where(reduce(lambda a, b: a | b, conds))


def missing_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column, so NaN counts as missing."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def distinct_labels(labels: DataFrame) -> DataFrame:
    """Labels with identical repeated rows counted once.

    Grouping by the key alone (instead of ``distinct()`` over both columns)
    leaves the result hash-partitioned by ``customer_id``, so a later join on
    the key needs no further exchange.  A customer listed with two different
    labels keeps both rows, as a plain distinct would.
    """
    return (
        labels.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.collect_set(LABEL).alias("_labels"))
        .select(KEY, F.explode("_labels").alias(LABEL))
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """The cleaning used by every customer-level job: drop all repeated rows,
    then treat NaN as missing.  Rows without a customer key are dropped."""
    return missing_as_null(drop_all_duplicates(orders)).where(F.col(KEY).isNotNull())
