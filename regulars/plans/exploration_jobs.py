"""Exploration jobs: volumes, ranges, segments and distributions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.operators import cleaning, explore
from regulars.plans.customer_jobs import clean, features, summary
from regulars.plans.reference_sql import CLEAN_ORDERS_CTE, FEATURES_CTE
from regulars.schemas import KEY, LABEL, ORDER_COLUMNS
from regulars.sources.tables import read_labels, read_orders

_FEATURES = f"WITH {CLEAN_ORDERS_CTE}{FEATURES_CTE}\n"


def monthly_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    return explore.monthly_order_volume(clean(spark, folder))


MONTHLY_ORDER_VOLUME_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders FROM clean GROUP BY 1"""


def period_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    return explore.period_ordinals(clean(spark, folder))


PERIOD_ORDINALS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT strftime(order_date, '%Y-%m') AS month,
       dense_rank() OVER (ORDER BY strftime(order_date, '%Y-%m'))::INT AS ordinal,
       year(order_date)::INT AS year, month(order_date)::INT AS month_of_year, count(*) AS orders
FROM clean GROUP BY 1, 3, 4"""


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return explore.distinct_values(clean(spark, folder))


DISTINCT_VALUES_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT DISTINCT 'customer' AS kind, customer_id AS value FROM clean
UNION ALL SELECT DISTINCT 'hour_class', hour_class FROM enriched WHERE hour_class IS NOT NULL
UNION ALL SELECT DISTINCT 'period', strftime(order_date, '%Y-%m') FROM clean"""


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per value of the failure flag in the raw orders."""
    return explore.value_counts(read_orders(spark, folder), "is_failed")


VALUE_COUNTS_SQL = """
SELECT is_failed, count(*) AS n FROM order_history WHERE is_failed IS NOT NULL GROUP BY is_failed"""


def order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return explore.date_range(clean(spark, folder))


ORDER_DATE_RANGE_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM clean"""


def returning_total(spark: SparkSession, folder: str) -> DataFrame:
    return explore.returning_total(cleaning.distinct_labels(read_labels(spark, folder)))


RETURNING_TOTAL_SQL = """
WITH l AS (SELECT DISTINCT customer_id, is_returning_customer FROM customer_labels)
SELECT count(DISTINCT customer_id) AS labelled,
       count(DISTINCT CASE WHEN is_returning_customer = 1 THEN customer_id END) AS returning,
       count(DISTINCT CASE WHEN is_returning_customer = 1 THEN customer_id END)::DOUBLE
         / count(DISTINCT customer_id) AS returning_rate
FROM l"""


def label_failure_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    orders = cleaning.drop_all_duplicates(read_orders(spark, folder))
    return explore.label_failure_crosstab(orders, cleaning.distinct_labels(read_labels(spark, folder)))


LABEL_FAILURE_CROSSTAB_SQL = """
WITH d AS (SELECT * FROM (SELECT *, count(*) AS copies FROM order_history GROUP BY ALL) WHERE copies = 1),
l AS (SELECT DISTINCT customer_id, is_returning_customer FROM customer_labels)
SELECT is_returning_customer, count(*) FILTER (WHERE is_failed = 0) AS not_failed,
       count(*) FILTER (WHERE is_failed = 1) AS failed
FROM d JOIN l USING (customer_id) GROUP BY is_returning_customer"""


def returning_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return explore.returning_date_range(features(spark, folder))


RETURNING_DATE_RANGE_SQL = _FEATURES + """
SELECT min(first_order_date) AS min_first_order_date, max(first_order_date) AS max_first_order_date,
       min(last_order_date) AS min_last_order_date, max(last_order_date) AS max_last_order_date,
       count(DISTINCT last_order_date) AS distinct_last_dates
FROM features WHERE is_returning_customer = 1"""


def last_order_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return explore.last_order_histogram(features(spark, folder))


LAST_ORDER_HISTOGRAM_SQL = _FEATURES + """
, d AS (SELECT DISTINCT (last_order_date - DATE '1970-01-01')::BIGINT AS day FROM features
        WHERE is_returning_customer = 1),
b AS (SELECT min(day)::DOUBLE AS lo, max(day)::DOUBLE AS hi FROM d),
bins AS (SELECT i::INT AS bin FROM range(1, 11) t(i), b WHERE hi > lo OR i = 1),
assigned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((day - lo) * 10 / (hi - lo))::INT + 1, 10) END AS bin
             FROM d, b)
SELECT bins.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bins.bin - 1) * (hi - lo) / 10 END AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + bins.bin * (hi - lo) / 10 END AS upper,
       (SELECT count(*) FROM assigned a WHERE a.bin = bins.bin) AS n
FROM bins, b"""


def customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return explore.customers_by_period(features(spark, folder))


CUSTOMERS_BY_PERIOD_SQL = _FEATURES + """
, cells AS (
  SELECT 'all' AS population, 'first' AS date_kind, 'month' AS grain, month(first_order_date)::VARCHAR AS period FROM features
  UNION ALL SELECT 'all', 'first', 'year', year(first_order_date)::VARCHAR FROM features
  UNION ALL SELECT 'all', 'last', 'month', month(last_order_date)::VARCHAR FROM features
  UNION ALL SELECT 'all', 'last', 'year', year(last_order_date)::VARCHAR FROM features
  UNION ALL SELECT 'returning', 'first', 'month', month(first_order_date)::VARCHAR FROM features WHERE is_returning_customer = 1
  UNION ALL SELECT 'returning', 'first', 'year', year(first_order_date)::VARCHAR FROM features WHERE is_returning_customer = 1
  UNION ALL SELECT 'returning', 'last', 'month', month(last_order_date)::VARCHAR FROM features WHERE is_returning_customer = 1
  UNION ALL SELECT 'returning', 'last', 'year', year(last_order_date)::VARCHAR FROM features WHERE is_returning_customer = 1
  UNION ALL SELECT 'returning', 'last', 'date', strftime(last_order_date, '%Y-%m-%d') FROM features WHERE is_returning_customer = 1)
SELECT population, date_kind, grain, period, count(*) AS customers FROM cells GROUP BY ALL"""


def return_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return explore.return_rate_by_segment(features(spark, folder))


RETURN_RATE_BY_SEGMENT_SQL = _FEATURES + """
, segs AS (
  SELECT 'last_order_year' AS kind, last_order_year::VARCHAR AS segment, is_returning_customer FROM features
  UNION ALL
  SELECT 'null_rank', CASE WHEN is_null_rank_sum > 0 THEN 'some_null' ELSE 'no_null' END, is_returning_customer
  FROM features)
SELECT kind, segment, count(*) AS customers, count(*) FILTER (WHERE is_returning_customer = 1) AS returning,
       (count(*) FILTER (WHERE is_returning_customer = 1))::DOUBLE / count(*) AS rate
FROM segs GROUP BY kind, segment"""


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five customers with the smallest key (a top-k, not a full sort)."""
    return (
        features(spark, folder)
        .select(KEY, "order_count", "amount_paid_sum", "last_order_date", LABEL)
        .orderBy(KEY)
        .limit(5)
    )


PREVIEW_ROWS_SQL = _FEATURES + """
SELECT customer_id, order_count, amount_paid_sum, last_order_date, is_returning_customer
FROM features ORDER BY customer_id LIMIT 5"""


def returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    return (
        features(spark, folder)
        .where(F.col(LABEL) == 1)
        .select(KEY, "order_count", "first_order_date", "last_order_date", "recency_score")
    )


RETURNING_CUSTOMERS_SQL = _FEATURES + """
SELECT customer_id, order_count, first_order_date, last_order_date, recency_score
FROM features WHERE is_returning_customer = 1"""


def same_day_customers(spark: SparkSession, folder: str) -> DataFrame:
    f = features(spark, folder)
    return explore.segment_members(
        f,
        {"same_day": F.col("all_orders_same_day") == 1, "multi_order_day": F.col("has_multi_order_day") == 1},
        ["order_count", "order_date_nunique"],
    )


SAME_DAY_CUSTOMERS_SQL = _FEATURES + """
SELECT 'same_day' AS segment, customer_id, order_count, order_date_nunique FROM features WHERE all_orders_same_day = 1
UNION ALL
SELECT 'multi_order_day', customer_id, order_count, order_date_nunique FROM features WHERE has_multi_order_day = 1"""


def null_rank_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of customers with missing ranks, before ranks are filled."""
    s = summary(spark, folder)
    only_null = F.col("customer_order_rank_min").isNull()
    return explore.segment_members(
        s,
        {
            "any_null_rank": F.col("is_null_rank_sum") > 0,
            "only_null_rank_multi": only_null & (F.col("order_count") > 1),
            "only_null_rank_returning": only_null & (F.col(LABEL) == 1),
        },
        ["is_null_rank_sum", "order_count", LABEL],
    )


NULL_RANK_CUSTOMERS_SQL = _FEATURES + """
SELECT 'any_null_rank' AS segment, customer_id, is_null_rank_sum, order_count, is_returning_customer
FROM summary WHERE is_null_rank_sum > 0
UNION ALL SELECT 'only_null_rank_multi', customer_id, is_null_rank_sum, order_count, is_returning_customer
FROM summary WHERE customer_order_rank_min IS NULL AND order_count > 1
UNION ALL SELECT 'only_null_rank_returning', customer_id, is_null_rank_sum, order_count, is_returning_customer
FROM summary WHERE customer_order_rank_min IS NULL AND is_returning_customer = 1"""


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts at each cleaning stage."""
    orders = read_orders(spark, folder)
    labels = read_labels(spark, folder)
    feats = features(spark, folder)
    keys = orders.select(KEY).distinct()
    stages = [
        explore.shape(labels, "labels"),
        explore.shape(orders, "orders"),
        explore.shape(cleaning.distinct_labels(labels).join(keys, KEY, "left_semi"), "labels_with_orders"),
        explore.shape(cleaning.rows_with_nulls(orders), "rows_with_nulls"),
        explore.shape(cleaning.drop_all_duplicates(orders), "clean_orders"),
        explore.shape(feats, "customer_features"),
        explore.shape(feats.where(F.col(LABEL) == 1), "returning_customers"),
    ]
    return reduce(DataFrame.unionByName, stages)


TABLE_SHAPES_SQL = _FEATURES + """
SELECT 'labels' AS stage, count(*) AS rows, 2 AS columns FROM customer_labels
UNION ALL SELECT 'orders', count(*), 13 FROM order_history
UNION ALL SELECT 'labels_with_orders', count(*), 2 FROM (SELECT DISTINCT customer_id, is_returning_customer
  FROM customer_labels WHERE customer_id IN (SELECT customer_id FROM order_history))
UNION ALL SELECT 'rows_with_nulls', count(*), 13 FROM order_history
  WHERE customer_id IS NULL OR order_date IS NULL OR order_hour IS NULL OR customer_order_rank IS NULL
     OR (customer_order_rank::VARCHAR ILIKE '%nan%') OR is_failed IS NULL OR voucher_amount IS NULL
     OR (voucher_amount::VARCHAR ILIKE '%nan%') OR delivery_fee IS NULL OR (delivery_fee::VARCHAR ILIKE '%nan%')
     OR amount_paid IS NULL OR (amount_paid::VARCHAR ILIKE '%nan%') OR restaurant_id IS NULL OR city_id IS NULL
     OR payment_id IS NULL OR platform_id IS NULL OR transmission_id IS NULL
UNION ALL SELECT 'clean_orders', count(*), 13 FROM counted WHERE copies = 1
UNION ALL SELECT 'customer_features', count(*), 50 FROM features
UNION ALL SELECT 'returning_customers', count(*), 50 FROM features WHERE is_returning_customer = 1"""


def orders_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned order history sorted by year and month, oldest first.

    Days and a hash of the row sort further, so that a month, or one busy day, is
    spread over many tasks."""
    orders = cleaning.drop_all_duplicates(read_orders(spark, folder))
    months = orders.select(F.date_format("order_date", "yyyy-MM").alias("month"), *ORDER_COLUMNS)
    return months.orderBy("order_date", F.xxhash64(*ORDER_COLUMNS))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered again in
    each later month, also where none did."""
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    months = cleaning.drop_all_duplicates(read_orders(spark, folder)).select(KEY, number.alias("month")).distinct()
    first = months.groupBy(KEY).agg(F.min("month").alias("first"), F.collect_set("month").alias("months"))
    active = first.select("first", F.explode("months").alias("month")).groupBy("first", "month").agg(F.count("*").alias("active"))
    latest = active.agg(F.max("month").alias("latest")).scalar()
    sizes = active.where("month = first").select("first", F.col("active").alias("cohort_size"))
    grid = sizes.withColumn("month", F.explode(F.sequence("first", latest)))
    cohort = F.date_format(F.make_date((F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)), "yyyy-MM")
    counted = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(active, ["first", "month"], "left").select(
        cohort.alias("cohort"), (F.col("month") - F.col("first")).alias("months_since"), "cohort_size",
        counted.alias("active_customers"), (counted / F.col("cohort_size")).alias("retention"),
    )


_DISTINCT_ORDERS = "SELECT * EXCLUDE (copies) FROM (SELECT *, count(*) AS copies FROM order_history GROUP BY ALL) WHERE copies = 1"

ORDERS_BY_PERIOD_SQL = f"SELECT strftime(order_date, '%Y-%m') AS month, * FROM ({_DISTINCT_ORDERS}) ORDER BY month"

COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM ({_DISTINCT_ORDERS})),
f AS (SELECT customer_id, min(month) AS first FROM m GROUP BY customer_id),
sizes AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY first),
active AS (SELECT first, month, count(*) AS n FROM m JOIN f USING (customer_id) GROUP BY ALL),
grid AS (SELECT first, cohort_size, unnest(generate_series(first, (SELECT max(month) FROM m), INTERVAL 1 MONTH))::DATE AS month FROM sizes)
SELECT strftime(g.first, '%Y-%m') AS cohort, datediff('month', g.first, g.month)::INT AS months_since, cohort_size,
       coalesce(n, 0) AS active_customers, coalesce(n, 0) / cohort_size AS retention
FROM grid g LEFT JOIN active a ON a.first = g.first AND a.month = g.month"""
