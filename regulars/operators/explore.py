"""Exploratory aggregates over orders, labels and the customer features.

Every operator is one grouped aggregation (or a union of one-row ones);
several distributions share one scan by exploding each row into the
groups it belongs to before a single ``groupBy``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.columns import calendar_month, hour_class
from regulars.schemas import KEY, LABEL


def monthly_order_volume(clean: DataFrame) -> DataFrame:
    """Orders per year-month (``yyyy-MM``), failed orders included."""
    return clean.groupBy(calendar_month("order_date").alias("month")).agg(F.count(F.lit(1)).alias("orders"))


def period_ordinals(clean: DataFrame) -> DataFrame:
    """Year-months numbered 1, 2, ... chronologically, with their volume.

    The window runs over the monthly aggregate, whose size is bounded by the
    calendar span (one row per month), never over orders or customers.
    """
    monthly = clean.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month_of_year")
    ).agg(F.count(F.lit(1)).alias("orders"))
    ordered = Window.orderBy("year", "month_of_year")
    return monthly.select(
        F.format_string("%04d-%02d", "year", "month_of_year").alias("month"),
        F.row_number().over(ordered).alias("ordinal"),
        "year",
        "month_of_year",
        "orders",
    )


def distinct_values(clean: DataFrame) -> DataFrame:
    """Distinct customers, hour classes and year-month periods, as (kind, value)."""
    entries = F.array(
        F.struct(F.lit("customer").alias("kind"), F.col(KEY).alias("value")),
        F.struct(F.lit("hour_class").alias("kind"), hour_class("order_hour").alias("value")),
        F.struct(F.lit("period").alias("kind"), calendar_month("order_date").alias("value")),
    )
    return (
        clean.select(F.explode(entries).alias("e"))
        .select("e.kind", "e.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )


def value_counts(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Rows per non-null value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def date_range(df: DataFrame, column: str = "order_date") -> DataFrame:
    return df.agg(F.min(column).alias("first_order_date"), F.max(column).alias("last_order_date"))


def returning_total(labels_distinct: DataFrame) -> DataFrame:
    """Distinct labelled customers, how many return, and the share."""
    return labels_distinct.agg(
        F.countDistinct(KEY).alias("labelled"),
        F.countDistinct(F.when(F.col(LABEL) == 1, F.col(KEY))).alias("returning"),
    ).withColumn("returning_rate", F.try_divide(F.col("returning").cast("double"), F.col("labelled").cast("double")))


def label_failure_crosstab(clean_orders: DataFrame, labels_distinct: DataFrame) -> DataFrame:
    """Order counts by customer label (rows) and failure flag (columns).

    Orders are first folded to ``(customer, is_failed) -> n`` so the join
    with labels moves one row per customer and flag, not one per order.
    """
    per_customer = clean_orders.groupBy(KEY).agg(
        F.count(F.when(F.col("is_failed") == 0, 1)).alias("not_failed"),
        F.count(F.when(F.col("is_failed") == 1, 1)).alias("failed"),
    )
    joined = per_customer.join(labels_distinct, KEY, "inner")
    return joined.groupBy(LABEL).agg(
        F.sum("not_failed").cast("bigint").alias("not_failed"), F.sum("failed").cast("bigint").alias("failed")
    )


def returning_date_range(features: DataFrame) -> DataFrame:
    ret = features.where(F.col(LABEL) == 1)
    return ret.agg(
        F.min("first_order_date").alias("min_first_order_date"),
        F.max("first_order_date").alias("max_first_order_date"),
        F.min("last_order_date").alias("min_last_order_date"),
        F.max("last_order_date").alias("max_last_order_date"),
        F.countDistinct("last_order_date").alias("distinct_last_dates"),
    )


def equal_width_histogram(values: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of a numeric column: ``(bin, lower, upper, n)``.

    Bin b covers [lower, upper); the last bin also holds the maximum.  Empty
    bins are kept with n = 0.  With equal bounds there is one bin whose
    edges are both the single value.  The bounds are one scalar subquery;
    the bin domain (``bins`` rows) is generated, never collected.
    """
    spark = values.sparkSession
    v = F.col(column).cast("double")
    clean = values.select(v.alias("v")).where(F.col("v").isNotNull())
    bounds = clean.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    span = hi - lo
    raw_bin = F.floor((F.col("v") - lo) * F.lit(bins) / span).cast("int") + 1
    binned = clean.select(F.when(span == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    domain = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    domain = domain.where((F.col("bin") == 1) | (span != 0)).where(lo.isNotNull())
    width = span / F.lit(bins)
    out = domain.join(counts, "bin", "left").select(
        "bin",
        F.when(span == 0, lo).otherwise(lo + (F.col("bin") - 1) * width).alias("lower"),
        F.when(span == 0, lo).otherwise(lo + F.col("bin") * width).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )
    return out


def last_order_histogram(features: DataFrame, bins: int = 10) -> DataFrame:
    """Ten equal-width bins over returning customers' distinct last-order
    dates, as day numbers since 1970-01-01."""
    days = (
        features.where(F.col(LABEL) == 1)
        .select(F.unix_date("last_order_date").alias("day"))
        .distinct()
    )
    return equal_width_histogram(days, "day", bins)


def customers_by_period(features: DataFrame) -> DataFrame:
    """Nine customer distributions in one aggregation.

    Each customer is exploded into the (population, date kind, grain,
    period) cells it falls in: 'all' and, when returning, 'returning'; first
    and last order; month of year and year; plus returning by last date.
    """
    def cell(pop, kind, grain, period):
        return F.struct(F.lit(pop).alias("population"), F.lit(kind).alias("date_kind"),
                        F.lit(grain).alias("grain"), period.cast("string").alias("period"))

    cells = []
    for pop in ("all", "returning"):
        for kind, col in (("first", "first_order_date"), ("last", "last_order_date")):
            cells.append((pop, cell(pop, kind, "month", F.month(col))))
            cells.append((pop, cell(pop, kind, "year", F.year(col))))
    cells.append(("returning", cell("returning", "last", "date", F.date_format("last_order_date", "yyyy-MM-dd"))))
    is_ret = F.col(LABEL) == 1
    arr = F.array(*[F.when(is_ret, c) if pop == "returning" else c for pop, c in cells])
    exploded = features.select(F.explode(arr).alias("c")).where(F.col("c").isNotNull()).select("c.*")
    return exploded.where(F.col("period").isNotNull()).groupBy("population", "date_kind", "grain", "period").agg(
        F.count(F.lit(1)).alias("customers")
    )


def return_rate_by_segment(features: DataFrame) -> DataFrame:
    """Customers, returning customers and return rate by last-order year and
    by whether any order rank is missing; one aggregation for both kinds."""
    segs = F.array(
        F.struct(F.lit("last_order_year").alias("kind"), F.col("last_order_year").cast("string").alias("segment")),
        F.struct(
            F.lit("null_rank").alias("kind"),
            F.when(F.col("is_null_rank_sum") > 0, F.lit("some_null")).otherwise(F.lit("no_null")).alias("segment"),
        ),
    )
    rows = features.select(F.explode(segs).alias("s"), LABEL).select("s.kind", "s.segment", LABEL)
    agg = rows.groupBy("kind", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col(LABEL) == 1, 1)).alias("returning"),
    )
    return agg.withColumn("rate", F.col("returning") / F.col("customers"))


def segment_members(features: DataFrame, segments: dict, carry: list[str]) -> DataFrame:
    """Rows of each named segment (name -> boolean column), with ``carry``."""
    parts = [features.where(cond).select(F.lit(name).alias("segment"), KEY, *carry) for name, cond in segments.items()]
    return reduce(DataFrame.unionByName, parts)


def shape(df: DataFrame, stage: str) -> DataFrame:
    """One row: stage name, row count and column count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(stage).alias("stage"), "rows", F.lit(len(df.columns)).alias("columns")
    )
