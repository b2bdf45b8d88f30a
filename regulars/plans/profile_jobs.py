"""Profiling jobs over the order history (and the customer summary)."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.columns import calendar_month
from regulars.operators import cleaning, profile
from regulars.operators.customers import summary_columns
from regulars.plans.customer_jobs import clean, summary
from regulars.plans.reference_sql import CLEAN_ORDERS_CTE, SUMMARY_SELECT
from regulars.schemas import DOUBLE_COLUMNS, KEY, NUMERIC_ORDER_COLUMNS, ORDER_COLUMNS
from regulars.sources.tables import read_orders

APPROX_QUANTILE_LEVELS = (0.01, 0.25, 0.5, 0.75, 0.99)


def _duck_value(c: str) -> str:
    """A DuckDB expression for a numeric order column as double, NaN as NULL."""
    if c in DOUBLE_COLUMNS:
        return f"(CASE WHEN ({c}::VARCHAR ILIKE '%nan%') THEN NULL ELSE {c} END)"
    return f"{c}::DOUBLE"


def _duck_missing(c: str) -> str:
    return f"({c} IS NULL OR ({c}::VARCHAR ILIKE '%nan%'))" if c in DOUBLE_COLUMNS else f"({c} IS NULL)"


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric order column."""
    return profile.describe_numeric(read_orders(spark, folder), NUMERIC_ORDER_COLUMNS)


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT {_duck_value(c)} AS v FROM order_history)"""
    for c in NUMERIC_ORDER_COLUMNS
)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per order column (NaN counts), and whether any."""
    return profile.null_counts(read_orders(spark, folder))


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_duck_missing(c)}) AS nulls,
       count(*) FILTER (WHERE {_duck_missing(c)}) > 0 AS has_nulls FROM order_history"""
    for c in ORDER_COLUMNS
)


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_columns(read_orders(spark, folder))


def _profile_column_sql(c: str) -> str:
    if c in NUMERIC_ORDER_COLUMNS:
        v = _duck_value(c)
        return f"""SELECT '{c}' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE v IS NULL) AS missing,
       count(DISTINCT v) AS distinct, count(*) FILTER (WHERE v = 0) AS zeros, min(v) AS min, max(v) AS max,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
       CASE WHEN count(v) >= 3 AND stddev_pop(v) > 0 THEN skewness(v) END AS skewness,
       CASE WHEN count(v) >= 4 AND stddev_pop(v) > 0 THEN kurtosis(v) END AS kurtosis
FROM (SELECT {v} AS v FROM order_history)"""
    kind = "text" if c == KEY else "date"
    return f"""SELECT '{c}' AS column_name, '{kind}' AS kind, count(*) FILTER (WHERE {c} IS NULL) AS missing,
       count(DISTINCT {c}) AS distinct, NULL::BIGINT AS zeros, NULL::DOUBLE AS min, NULL::DOUBLE AS max,
       NULL::DOUBLE AS iqr, NULL::DOUBLE AS skewness, NULL::DOUBLE AS kurtosis FROM order_history"""


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(_profile_column_sql(c) for c in ORDER_COLUMNS)


def profile_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Shape, missing cells and duplicate rows of the raw orders, the rows
    with nulls, the surplus copies and the customer summary."""
    orders = read_orders(spark, folder)
    return profile.profile_overview(
        {
            "orders": orders,
            "rows_with_nulls": cleaning.rows_with_nulls(orders),
            "duplicate_rows": cleaning.duplicate_rows(orders),
            "customer_summary": summary(spark, folder),
        }
    )


def _overview_sql(name: str, source: str, cols: list[str], doubles: set[str]) -> str:
    def miss(c):
        return f"({c} IS NULL OR ({c}::VARCHAR ILIKE '%nan%'))" if c in doubles else f"({c} IS NULL)"

    missing = " + ".join(f"({miss(c)})::INT" for c in cols)
    n = len(cols)
    return f"""SELECT '{name}' AS table_name, count(*) AS rows, {n} AS columns,
       coalesce(sum({missing}), 0)::BIGINT AS missing_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})) AS duplicate_rows,
       CASE WHEN count(*) > 0 THEN coalesce(sum({missing}), 0) / (count(*) * {n}) END AS missing_share
FROM {source}"""


_ORDER_LIST = ", ".join(ORDER_COLUMNS)
PROFILE_OVERVIEW_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, s AS ({SUMMARY_SELECT}),
customer_summary AS (SELECT s.*, labels.is_returning_customer FROM s JOIN labels USING (customer_id)),
nulls AS (SELECT * FROM order_history WHERE {" OR ".join(_duck_missing(c) for c in ORDER_COLUMNS)}),
dups AS (SELECT {_ORDER_LIST} FROM (SELECT {_ORDER_LIST}, unnest(range(1, copies)) AS surplus FROM counted))
{_overview_sql("orders", "order_history", ORDER_COLUMNS, set(DOUBLE_COLUMNS))}
UNION ALL {_overview_sql("rows_with_nulls", "nulls", ORDER_COLUMNS, set(DOUBLE_COLUMNS))}
UNION ALL {_overview_sql("duplicate_rows", "dups", ORDER_COLUMNS, set(DOUBLE_COLUMNS))}
UNION ALL {_overview_sql("customer_summary", "customer_summary", summary_columns(), set())}
"""


def profile_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent values of every order column and ten-bin histograms
    of every numeric one."""
    return profile.profile_distributions(read_orders(spark, folder), NUMERIC_ORDER_COLUMNS)


def _top_sql(c: str) -> str:
    if c in NUMERIC_ORDER_COLUMNS:
        text, num = "NULL::VARCHAR", _duck_value(c)
    elif c == "order_date":
        text, num = "strftime(order_date, '%Y-%m-%d')", "NULL::DOUBLE"
    else:
        text, num = f"{c}", "NULL::DOUBLE"
    return f"""SELECT '{c}' AS column_name, 'top' AS part,
  row_number() OVER (ORDER BY count(*) DESC, vn ASC NULLS LAST, vt ASC NULLS LAST)::INT AS position,
  vt AS value_text, vn AS value_num, NULL::DOUBLE AS lower, NULL::DOUBLE AS upper, count(*) AS n
FROM (SELECT {text} AS vt, {num} AS vn FROM order_history) WHERE vt IS NOT NULL OR vn IS NOT NULL
GROUP BY vt, vn QUALIFY position <= 10"""


def _hist_sql(c: str) -> str:
    v = _duck_value(c)
    return f"""SELECT '{c}' AS column_name, 'hist' AS part, bins.b::INT AS position, NULL::VARCHAR, NULL::DOUBLE,
  CASE WHEN hi = lo THEN lo ELSE lo + (bins.b - 1) * (hi - lo) / 10 END,
  CASE WHEN hi = lo THEN lo ELSE lo + bins.b * (hi - lo) / 10 END,
  (SELECT count(*) FROM (SELECT {v} AS v FROM order_history) x
   WHERE x.v IS NOT NULL AND (CASE WHEN hi = lo THEN 1
     WHEN x.v >= lo + 9 * (hi - lo) / 10 THEN 10
     ELSE (SELECT max(k) FROM range(1, 11) kk(k) WHERE x.v >= lo + (k - 1) * (hi - lo) / 10) END) = bins.b)
FROM (SELECT min({v}) AS lo, max({v}) AS hi FROM order_history) bounds, range(1, 11) bins(b)
WHERE lo IS NOT NULL AND (hi > lo OR bins.b = 1)"""


PROFILE_DISTRIBUTIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT * FROM ({_top_sql(c)})" for c in ORDER_COLUMNS] + [_hist_sql(c) for c in NUMERIC_ORDER_COLUMNS]
)


def profile_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson and Spearman correlation of every pair of numeric order columns."""
    return profile.correlations(read_orders(spark, folder), NUMERIC_ORDER_COLUMNS)


def _corr_sql(a: str, b: str) -> str:
    return f"""SELECT '{a}' AS column_name_a, '{b}' AS column_name_b,
  CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS pearson,
  CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(rx, ry) END AS spearman
FROM (SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
      FROM (SELECT {_duck_value(a)} AS x, {_duck_value(b)} AS y FROM order_history)
      WHERE x IS NOT NULL AND y IS NOT NULL)"""


PROFILE_CORRELATIONS_SQL = (
    "SELECT column_name_a AS column_a, column_name_b AS column_b, pearson, spearman FROM (\n"
    + "\nUNION ALL\n".join(_corr_sql(a, b) for a, b in combinations(sorted(NUMERIC_ORDER_COLUMNS), 2))
    + ")"
)


def approx_order_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of each numeric
    order column (rank error well under 1% of the row count)."""
    return profile.approx_quantiles(read_orders(spark, folder), NUMERIC_ORDER_COLUMNS, APPROX_QUANTILE_LEVELS)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct ordering customers per year-month (HyperLogLog++,
    about 1% relative error), at least 1 for every month present."""
    c = clean(spark, folder)
    return c.groupBy(calendar_month("order_date").alias("month")).agg(
        F.greatest(F.lit(1), F.approx_count_distinct(KEY, 0.01)).cast("bigint").alias("approx_customers")
    )
