"""Order-level derived columns: calendar parts, hour class and flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.columns import calendar_month, hour_class, month_label, week_day
from regulars.schemas import DEFAULT_YEARS, HOUR_CLASSES


def year_flag_columns(years: Sequence[int]) -> list[str]:
    """Year flag names, newest year first (the feature table's order)."""
    return [f"is_{y}" for y in sorted(years, reverse=True)]


def enrich_orders(clean: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Add the derived columns the customer features are built from.

    Expects NaN already turned into NULL.  Adds: ``is_null_rank``,
    ``has_voucher`` (voucher above 0), ``year``, ``month`` (yyyy-MM),
    ``week_number`` (ISO week), ``week_day`` (English name), ``month_label``
    (e.g. June-2015), ``hour_class`` and its three 0/1 columns, and one
    0/1 flag per tracked year.  One projection, no shuffle.
    """
    hc = hour_class("order_hour")
    year = F.year("order_date")
    out = clean.select(
        "*",
        F.col("customer_order_rank").isNull().cast("int").alias("is_null_rank"),
        F.coalesce((F.col("voucher_amount") > 0).cast("int"), F.lit(0)).alias("has_voucher"),
        year.alias("year"),
        calendar_month("order_date").alias("month"),
        F.weekofyear("order_date").alias("week_number"),
        week_day("order_date").alias("week_day"),
        month_label("order_date").alias("month_label"),
        hc.alias("hour_class"),
        *[F.coalesce((hc == v).cast("int"), F.lit(0)).alias(f"hour_class_{v}") for v in HOUR_CLASSES],
        *[F.coalesce((year == y).cast("int"), F.lit(0)).alias(f"is_{y}") for y in sorted(years, reverse=True)],
    )
    return out


ENRICHED_OUTPUT = [
    "customer_id", "order_date", "order_hour", "is_null_rank", "has_voucher", "year", "month",
    "week_number", "week_day", "month_label", "hour_class", "hour_class_day", "hour_class_evening",
    "hour_class_night",
]
