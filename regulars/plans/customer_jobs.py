"""Customer-level jobs: cleaning, enrichment, aggregates and the feature table.

Each job reads ``order_history`` (and ``customer_labels`` where it needs
labels) from a folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.operators import cleaning, customers
from regulars.operators.orders import ENRICHED_OUTPUT, enrich_orders, year_flag_columns
from regulars.plans.reference_sql import CLEAN_ORDERS_CTE, FEATURES_CTE, SUMMARY_SELECT
from regulars.schemas import ID_COLUMNS, KEY, LABEL, MEASURE_COLUMNS, ORDER_COLUMNS
from regulars.sources.tables import read_labels, read_orders

_ORDER_LIST = ", ".join(ORDER_COLUMNS)


def features(spark: SparkSession, folder: str) -> DataFrame:
    """The 50-column feature table for the tables in ``folder``."""
    return customers.customer_features(read_orders(spark, folder), read_labels(spark, folder))


def stored_features(spark: SparkSession, folder: str) -> DataFrame:
    """The same table for jobs that read it more than once."""
    return customers.stored_customer_features(read_orders(spark, folder), read_labels(spark, folder))


def summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_summary(read_orders(spark, folder), read_labels(spark, folder))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_orders(read_orders(spark, folder))


def aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_aggregates(read_orders(spark, folder), customers.hot_customers(read_orders(spark, folder)))


# --- order-level -----------------------------------------------------------

def drop_all_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows whose full value occurs exactly once."""
    return cleaning.drop_all_duplicates(read_orders(spark, folder))


DROP_ALL_DUPLICATES_SQL = f"""
SELECT {_ORDER_LIST} FROM (
  SELECT {_ORDER_LIST}, count(*) AS copies FROM order_history GROUP BY ALL
) WHERE copies = 1"""


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The surplus copies of repeated order rows."""
    return cleaning.duplicate_rows(read_orders(spark, folder))


DUPLICATE_ROWS_SQL = f"""
SELECT {_ORDER_LIST} FROM (
  SELECT {_ORDER_LIST}, unnest(range(1, copies)) AS surplus FROM (
    SELECT {_ORDER_LIST}, count(*) AS copies FROM order_history GROUP BY ALL))"""


def rows_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows with a missing value in any column."""
    return cleaning.rows_with_nulls(read_orders(spark, folder))


ROWS_WITH_NULLS_SQL = """
SELECT * FROM order_history
WHERE customer_id IS NULL OR order_date IS NULL OR order_hour IS NULL
   OR customer_order_rank IS NULL OR (customer_order_rank::VARCHAR ILIKE '%nan%') OR is_failed IS NULL
   OR voucher_amount IS NULL OR (voucher_amount::VARCHAR ILIKE '%nan%') OR delivery_fee IS NULL OR (delivery_fee::VARCHAR ILIKE '%nan%')
   OR amount_paid IS NULL OR (amount_paid::VARCHAR ILIKE '%nan%') OR restaurant_id IS NULL OR city_id IS NULL
   OR payment_id IS NULL OR platform_id IS NULL OR transmission_id IS NULL"""


def enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders with calendar, hour-class, voucher, null-rank and year flags."""
    out = enrich_orders(clean(spark, folder))
    return out.select(*ENRICHED_OUTPUT, *year_flag_columns((2015, 2016, 2017)))


ENRICHED_ORDERS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT customer_id, order_date, order_hour, is_null_rank, has_voucher, yr::INT AS year,
       strftime(order_date, '%Y-%m') AS month, weekofyear(order_date)::INT AS week_number,
       dayname(order_date) AS week_day, monthname(order_date) || '-' || yr::VARCHAR AS month_label,
       hour_class,
       CASE WHEN hour_class = 'day' THEN 1 ELSE 0 END AS hour_class_day,
       CASE WHEN hour_class = 'evening' THEN 1 ELSE 0 END AS hour_class_evening,
       CASE WHEN hour_class = 'night' THEN 1 ELSE 0 END AS hour_class_night,
       CASE WHEN yr = 2017 THEN 1 ELSE 0 END AS is_2017,
       CASE WHEN yr = 2016 THEN 1 ELSE 0 END AS is_2016,
       CASE WHEN yr = 2015 THEN 1 ELSE 0 END AS is_2015
FROM enriched"""


def customer_orders(spark: SparkSession, folder: str, customer_id: str | None = None) -> DataFrame:
    """All raw orders of one customer (every copy kept).

    Without an explicit id, looks up the customer with the most order rows,
    found by a partially-aggregated count and a top-1 (no collect of rows).
    """
    orders = read_orders(spark, folder)
    if customer_id is None:
        top = orders.groupBy(KEY).count().orderBy(F.desc("count"), KEY).limit(1)
        return orders.join(top.select(KEY), KEY, "left_semi")
    return orders.where(F.col(KEY) == F.lit(customer_id))


CUSTOMER_ORDERS_SQL = """
SELECT * FROM order_history WHERE customer_id = (
  SELECT customer_id FROM order_history GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1)"""


LABEL_COPIES = 64


def labelled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned order with its customer's label.

    The orders of hot customers are dealt to ``LABEL_COPIES`` parts, each of
    which meets its own copy of the customer's label.
    """
    orders = read_orders(spark, folder)
    hot = customers.hot_customers(orders).withColumn("_hot", F.lit(True))
    part = F.when(F.col("_hot"), F.pmod(F.xxhash64(*ORDER_COLUMNS), F.lit(LABEL_COPIES)).cast("int")).otherwise(0)
    parts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(LABEL_COPIES - 1))).otherwise(F.array(F.lit(0)))
    dealt = cleaning.drop_all_duplicates(orders).join(hot, KEY, "left").withColumn("_part", part).drop("_hot")
    labels = cleaning.distinct_labels(read_labels(spark, folder)).join(hot, KEY, "left").withColumn("_part", F.explode(parts)).drop("_hot")
    return dealt.join(labels, [KEY, "_part"]).select(*ORDER_COLUMNS, LABEL)


LABELLED_ORDERS_SQL = f"""
WITH d AS (SELECT {_ORDER_LIST} FROM (
  SELECT {_ORDER_LIST}, count(*) AS copies FROM order_history GROUP BY ALL) WHERE copies = 1),
labels AS (SELECT DISTINCT customer_id, is_returning_customer FROM customer_labels)
SELECT d.*, labels.is_returning_customer FROM d JOIN labels USING (customer_id)"""


# --- per-customer aggregates ----------------------------------------------

def customer_min_max_median(spark: SparkSession, folder: str) -> DataFrame:
    aggs = aggregates(spark, folder)
    return aggs.select(KEY, *customers.MIN_MAX_MEDIAN_COLUMNS)


CUSTOMER_MIN_MAX_MEDIAN_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, s AS ({SUMMARY_SELECT})
SELECT customer_id, {", ".join(f"{c}_{a}" for c in MEASURE_COLUMNS for a in ("min", "max", "median"))} FROM s"""


def customer_first_last_order(spark: SparkSession, folder: str) -> DataFrame:
    return (
        clean(spark, folder)
        .groupBy(KEY)
        .agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    )


CUSTOMER_FIRST_LAST_ORDER_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM clean GROUP BY customer_id"""


def customer_sums(spark: SparkSession, folder: str) -> DataFrame:
    adds = customers.additive_aggregates(enrich_orders(clean(spark, folder)))
    return adds.select(KEY, *[f"{c}_sum" for c in customers.sum_columns()])


CUSTOMER_SUMS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, s AS ({SUMMARY_SELECT})
SELECT customer_id, {", ".join(f"{c}_sum" for c in customers.sum_columns())} FROM s"""


def customer_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    aggs = aggregates(spark, folder)
    return aggs.select(KEY, *customers.DISTINCT_COUNT_COLUMNS)


CUSTOMER_DISTINCT_COUNTS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, s AS ({SUMMARY_SELECT})
SELECT customer_id, {", ".join(customers.DISTINCT_COUNT_COLUMNS)} FROM s"""


def customer_order_count(spark: SparkSession, folder: str) -> DataFrame:
    return clean(spark, folder).groupBy(KEY).agg(F.count(F.lit(1)).alias("order_count"))


CUSTOMER_ORDER_COUNT_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT customer_id, count(*) AS order_count FROM clean GROUP BY customer_id"""


def customer_non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, raw rows carrying each of the five ids (copies kept)."""
    orders = read_orders(spark, folder)
    return orders.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*[F.count(c).alias(c) for c in ID_COLUMNS])


CUSTOMER_NON_NULL_COUNTS_SQL = f"""
SELECT customer_id, {", ".join(f"count({c}) AS {c}" for c in ID_COLUMNS)}
FROM order_history WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary(spark, folder)


CUSTOMER_SUMMARY_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, s AS ({SUMMARY_SELECT})
SELECT s.*, labels.is_returning_customer FROM s JOIN labels USING (customer_id)"""


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labelled customers with at least one raw order.

    The order side is reduced to distinct keys before the semi join, so a
    customer with millions of orders costs one row per input split.
    """
    keys = read_orders(spark, folder).select(KEY).distinct()
    return cleaning.distinct_labels(read_labels(spark, folder)).join(keys, KEY, "left_semi")


LABEL_COVERAGE_SQL = """
SELECT DISTINCT customer_id, is_returning_customer FROM customer_labels
WHERE customer_id IN (SELECT customer_id FROM order_history)"""


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 50-column per-customer feature table."""
    return features(spark, folder)


CUSTOMER_FEATURES_SQL = f"""
WITH {CLEAN_ORDERS_CTE}{FEATURES_CTE}
SELECT * FROM features"""


def recency_score(spark: SparkSession, folder: str) -> DataFrame:
    return features(spark, folder).select(KEY, "last_order_date", "recency_score")


RECENCY_SCORE_SQL = f"""
WITH {CLEAN_ORDERS_CTE}{FEATURES_CTE}
SELECT customer_id, last_order_date, recency_score FROM features"""


def order_day_flags(spark: SparkSession, folder: str) -> DataFrame:
    return features(spark, folder).select(
        KEY, "tenure_days", "all_orders_same_day", "has_multi_order_day", "is_repeat_buyer"
    )


ORDER_DAY_FLAGS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}{FEATURES_CTE}
SELECT customer_id, tenure_days, all_orders_same_day, has_multi_order_day, is_repeat_buyer FROM features"""


def active_years_label(spark: SparkSession, folder: str) -> DataFrame:
    return features(spark, folder).select(
        KEY, "active_2015", "active_2016", "active_2017", "active_years", "first_order_year", "last_order_year"
    )


ACTIVE_YEARS_LABEL_SQL = f"""
WITH {CLEAN_ORDERS_CTE}{FEATURES_CTE}
SELECT customer_id, active_2015, active_2016, active_2017, active_years, first_order_year, last_order_year
FROM features"""
