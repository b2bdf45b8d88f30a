"""Per-customer aggregation: the customer summary and the feature table.

Scale design
------------
One customer (the guest account) can hold a large share of all orders, so
no step may send one customer's rows to one task.  Customers are split by
size before the non-additive statistics (exact medians, distinct counts):

* An exact, partially-aggregated row count per customer finds the hot
  ones, those with more than ``HOT_ROWS`` orders.  The bound does not grow
  with the table, and the list of hot customers may have any length.
* Ordinary customers get one ``groupBy``: min, max, sums and counts plus
  ``median`` and ``size(collect_set)``, whose buffers hold one customer's
  rows (below the threshold).  Their orders are shuffled once, as plain rows.
* Hot customers go through value counts: ``(customer, column, value) -> n``
  is shuffled on the value too, so a hot customer spreads over every task;
  a running count in value order (a window over the four measures only)
  locates the middle values, and the distinct counts are rows per column.
  What reaches one task is bounded by a column's distinct values.
* The labels are grouped on the key, and the recency bounds are a scalar
  subquery over each customer's last order date, never a window over all
  customers and never a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.columns import active_years_text
from regulars.operators.cleaning import clean_orders, distinct_labels
from regulars.operators.orders import enrich_orders
from regulars.schemas import DEFAULT_YEARS, ID_COLUMNS, KEY, LABEL, MEASURE_COLUMNS
from regulars.session import stored

# Kinds of values in the long value-count table: the four measures (for the
# median), then the five ids, the order date and its year, year-month and
# weekday (for distinct counts).
_MEDIAN_KINDS = MEASURE_COLUMNS
_DISTINCT_KINDS = ID_COLUMNS + ["order_date", "year", "month", "week_day"]
_VALUE_KINDS = _MEDIAN_KINDS + _DISTINCT_KINDS
_KIND_CODE = {name: i for i, name in enumerate(_VALUE_KINDS)}
_NUNIQUE_NAME = {c: f"{c}_nunique" for c in _DISTINCT_KINDS}


def sum_columns(years: Sequence[int] = DEFAULT_YEARS) -> list[str]:
    """The 13 summed order columns, in feature-table order."""
    return (
        ["customer_order_rank", "is_null_rank"]
        + [f"is_{y}" for y in sorted(years, reverse=True)]
        + ["is_failed", "has_voucher", "voucher_amount", "amount_paid", "delivery_fee"]
        + ["hour_class_day", "hour_class_evening", "hour_class_night"]
    )


MIN_MAX_MEDIAN_COLUMNS = [f"{c}_{a}" for c in MEASURE_COLUMNS for a in ("min", "max", "median")]
DISTINCT_COUNT_COLUMNS = [f"{c}_nunique" for c in ID_COLUMNS] + [
    "year_nunique", "week_day_nunique", "month_nunique", "order_date_nunique",
]


def summary_columns(years: Sequence[int] = DEFAULT_YEARS) -> list[str]:
    """The 39 customer-summary columns in order."""
    return (
        [KEY]
        + MIN_MAX_MEDIAN_COLUMNS
        + ["first_order_date", "last_order_date"]
        + [f"{c}_sum" for c in sum_columns(years)]
        + DISTINCT_COUNT_COLUMNS
        + ["order_count", LABEL]
    )


def feature_columns(years: Sequence[int] = DEFAULT_YEARS) -> list[str]:
    """The 50 customer-feature columns in order."""
    ys = sorted(years, reverse=True)
    return (
        summary_columns(years)
        + ["tenure_days", "all_orders_same_day", "has_multi_order_day", "recency_score"]
        + [f"active_{y}" for y in ys]
        + ["active_years", "is_repeat_buyer", "last_order_year", "first_order_year"]
    )


def additive_aggregates(enriched: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Min and max of the measures, first and last date, the 13 sums and the
    row count, in one partially-aggregated ``groupBy``."""
    return enriched.groupBy(KEY).agg(*_additive_exprs(years))


def value_counts_long(clean: DataFrame) -> DataFrame:
    """``(customer_id, kind, value, n)``: how often each non-null value of the
    measures, ids and calendar parts occurs per customer.

    Values are carried as doubles: ids are exact below 2**53, dates are day
    numbers, months are ``year * 12 + month``, weekdays 1..7.  The shuffle is
    keyed on the value as well as the customer.
    """
    d = F.col("order_date")
    sources = {
        **{c: F.col(c) for c in MEASURE_COLUMNS + ID_COLUMNS},
        "order_date": F.unix_date(d),
        "year": F.year(d),
        "month": F.year(d) * 12 + F.month(d),
        "week_day": F.dayofweek(d),
    }
    entries = [
        F.struct(F.lit(_KIND_CODE[name]).cast("tinyint").alias("kind"), sources[name].cast("double").alias("value"))
        for name in _VALUE_KINDS
    ]
    exploded = clean.select(KEY, F.inline(F.array(*entries)))
    return exploded.where(F.col("value").isNotNull()).groupBy(KEY, "kind", "value").agg(F.count(F.lit(1)).alias("n"))


def median_and_distinct(clean: DataFrame) -> DataFrame:
    """Exact medians of the four measures and the nine distinct counts.

    The value counts are hash-partitioned on the customer once; a running
    count over each (customer, kind) in value order locates the middle
    element(s), and one aggregation per customer reads off the medians
    (mean of the two middle values for an even count) and counts the
    distinct values of each kind.  All built-in, code-generated operators.
    """
    vc = value_counts_long(clean).repartition(KEY)
    kind = F.col("kind")
    # Only the four measures need values in order; the distinct counts are
    # rows per kind.  Both branches read the same customer-partitioned
    # exchange, and their per-customer results join without a shuffle.
    measures = vc.where(kind < len(_MEDIAN_KINDS))
    ordered = Window.partitionBy(KEY, "kind").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(KEY, "kind")
    with_pos = measures.select(
        KEY, "kind", "value", "n",
        F.sum("n").over(ordered).alias("_upto"),
        F.sum("n").over(whole).alias("_total"),
    )
    first = F.col("_upto") - F.col("n")
    lower_idx = F.floor((F.col("_total") - 1) / 2)
    upper_idx = F.floor(F.col("_total") / 2)
    holds_lower = (first <= lower_idx) & (lower_idx < F.col("_upto"))
    holds_upper = (first <= upper_idx) & (upper_idx < F.col("_upto"))
    medians = []
    for name in _MEDIAN_KINDS:
        sel = kind == _KIND_CODE[name]
        low = F.max(F.when(sel & holds_lower, F.col("value")))
        high = F.max(F.when(sel & holds_upper, F.col("value")))
        medians.append((low + (high - low) * F.lit(0.5)).alias(f"{name}_median"))
    # Counting rows with n > 0 (all of them) keeps ``n`` in this branch, so
    # both branches share one value-count exchange instead of computing it twice.
    distinct = vc.where(kind >= len(_MEDIAN_KINDS)).groupBy(KEY).agg(
        *[F.count_if((kind == _KIND_CODE[name]) & (F.col("n") > 0)).alias(_NUNIQUE_NAME[name]) for name in _DISTINCT_KINDS]
    )
    return distinct.join(with_pos.groupBy(KEY).agg(*medians), KEY, "left")


# Customers with more orders than this are hot: too large for one task.
HOT_ROWS = 100_000


def direct_aggregates(enriched: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """All 37 aggregates in one ``groupBy`` over the rows of ordinary
    customers: exact ``median`` and ``size(collect_set)`` hold at most one
    customer's rows per group, which the hot-key split keeps bounded."""
    d = F.col("order_date")
    holistic = [F.median(c).alias(f"{c}_median") for c in MEASURE_COLUMNS]
    sets = {
        **{c: F.col(c) for c in ID_COLUMNS},
        "year": F.year(d),
        "week_day": F.dayofweek(d),
        "month": F.year(d) * 12 + F.month(d),
        "order_date": d,
    }
    holistic += [F.size(F.collect_set(sets[c])).cast("bigint").alias(_NUNIQUE_NAME[c]) for c in _DISTINCT_KINDS]
    cols = [c for c in summary_columns(years) if c != LABEL]
    return enriched.groupBy(KEY).agg(*_additive_exprs(years), *holistic).select(*cols)


def _additive_exprs(years: Sequence[int]) -> list[Column]:
    aggs: list[Column] = []
    for c in MEASURE_COLUMNS:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    aggs += [F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")]
    for c in sum_columns(years):
        zero = F.lit(0.0) if c in MEASURE_COLUMNS else F.lit(0).cast("bigint")
        aggs.append(F.coalesce(F.sum(c), zero).alias(f"{c}_sum"))
    aggs.append(F.count(F.lit(1)).alias("order_count"))
    return aggs


def hot_customers(orders: DataFrame, rows: int | None = None) -> DataFrame:
    """Keys of customers with more than ``rows`` orders (``HOT_ROWS`` if not
    given), stored so that joins know how few or many they are.  Raw orders do:
    only the key is read, and repeated rows can only add a customer."""
    counts = orders.groupBy(KEY).agg(F.count(F.lit(1)).alias("_rows"))
    return stored(counts.where(F.col("_rows") > (HOT_ROWS if rows is None else rows)).select(KEY), "hot_customers")


def value_count_aggregates(clean: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """All 37 aggregates through ``(customer, kind, value) -> n`` counts: the
    path for customers too large for one group (see module notes)."""
    additive = additive_aggregates(enrich_orders(clean, years), years)
    holistic = median_and_distinct(clean)
    joined = additive.join(holistic, KEY, "left")
    fill = {c: 0 for c in DISTINCT_COUNT_COLUMNS}
    cols = [c for c in summary_columns(years) if c != LABEL]
    return joined.fillna(fill).select(*cols)


def clean_by_size(orders: DataFrame, hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cleaned orders of ordinary customers, and those of the customers in ``hot``.

    Orders of ordinary customers are shuffled once, by customer.  Repeated rows meet
    there too, so neither the cleaning nor a later ``groupBy`` moves them again."""
    known = orders.where(F.col(KEY).isNotNull())
    ordinary = known.join(hot, KEY, "left_anti").repartition(KEY)
    return clean_orders(ordinary), clean_orders(known.join(hot, KEY, "left_semi"))


def customer_aggregates(orders: DataFrame, hot: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """All 37 per-customer aggregates (summary without the label), one row per
    customer with an order left after cleaning.  NULL medians and ranks are left as is.

    Customers are split by size: ordinary ones are aggregated directly (one
    shuffled row per order), those in ``hot`` (see ``hot_customers``)
    through value counts, which spread a customer over every task.
    """
    ordinary, heavy = clean_by_size(orders, hot)
    return direct_aggregates(enrich_orders(ordinary, years), years).unionByName(value_count_aggregates(heavy, years))


def customer_summary(
    orders: DataFrame, labels: DataFrame, years: Sequence[int] = DEFAULT_YEARS, hot: DataFrame | None = None
) -> DataFrame:
    """One labelled row per customer: the 37 aggregates plus the label.

    Repeated order rows are dropped with every copy; identical label rows
    count once; customers missing on either side are dropped.
    """
    aggs = customer_aggregates(orders, hot_customers(orders) if hot is None else hot, years)
    return aggs.join(distinct_labels(labels), KEY, "inner").select(*summary_columns(years))


def add_day_flags(df: DataFrame) -> DataFrame:
    """Tenure, same-day, multi-order-day and repeat-buyer flags."""
    n, d = F.col("order_count"), F.col("order_date_nunique")
    return df.withColumns(
        {
            "tenure_days": F.datediff("last_order_date", "first_order_date"),
            "all_orders_same_day": ((d == 1) & (n > 1)).cast("int"),
            "has_multi_order_day": (d < n).cast("int"),
            "is_repeat_buyer": (n > 1).cast("int"),
        }
    )


def add_recency(df: DataFrame, last_orders: DataFrame) -> DataFrame:
    """``recency_score = 1 - (hi - last) / (hi - lo)`` in whole days.

    ``lo`` and ``hi`` are the extremes of ``last_order_date`` over
    ``last_orders``, taken as one scalar subquery, which Spark leaves out of jobs
    that do not use the score.  Equal bounds give NULL.
    """
    bounds = last_orders.agg(
        F.struct(F.min("last_order_date").alias("lo"), F.max("last_order_date").alias("hi")).alias("b")
    ).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    span = F.datediff(hi, lo).cast("double")
    gap = F.datediff(hi, F.col("last_order_date")).cast("double")
    return df.withColumn("recency_score", F.lit(1.0) - F.try_divide(gap, F.when(span != 0, span)))


def add_year_features(df: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Active-year flags and label, and first and last order year."""
    flags = {f"active_{y}": (F.col(f"is_{y}_sum") > 0).cast("int") for y in years}
    out = df.withColumns(flags)
    return out.withColumns(
        {
            "active_years": active_years_text([(y, F.col(f"active_{y}")) for y in years]),
            "last_order_year": F.year("last_order_date"),
            "first_order_year": F.year("first_order_date"),
        }
    )


def fill_missing_ranks(df: DataFrame) -> DataFrame:
    """Rank min, max and median become 0 when all of a customer's ranks are null."""
    return df.fillna(0.0, subset=[f"customer_order_rank_{a}" for a in ("min", "max", "median")])


def features_from_summary(
    summary: DataFrame, years: Sequence[int] = DEFAULT_YEARS, last_orders: DataFrame | None = None
) -> DataFrame:
    """Derive the 11 customer-level columns from the summary (50 columns).

    ``last_orders`` has the ``last_order_date`` of every summarised customer, for
    the bounds of the recency score; the summary itself will do if it is stored.
    """
    flagged = add_day_flags(fill_missing_ranks(summary))
    out = add_year_features(add_recency(flagged, summary if last_orders is None else last_orders), years)
    return out.select(*feature_columns(years))


def customer_features(orders: DataFrame, labels: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Orders and labels to the 50-column customer feature table.

    Nothing is stored on the way, so a job that selects a few columns computes
    only what they need."""
    known = distinct_labels(labels).select(KEY).distinct()
    hot = hot_customers(orders)
    last = [part.groupBy(KEY).agg(F.max("order_date").alias("last_order_date")) for part in clean_by_size(orders, hot)]
    last_orders = last[0].unionByName(last[1]).join(known, KEY, "left_semi")
    return features_from_summary(customer_summary(orders, labels, years, hot), years, last_orders)


def stored_customer_features(orders: DataFrame, labels: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """The rows of ``customer_features`` for jobs that read most columns or read them
    more than once.  The summary is stored, so orders are aggregated a single time; the
    recency bounds come from it too."""
    return features_from_summary(stored(customer_summary(orders, labels, years), "customer_summary"), years)


def all_customer_features(orders: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """The feature table of every customer with an order left after cleaning, with a
    null label.  Recency bounds come from all of them.  The aggregates are stored."""
    summary = stored(customer_aggregates(orders, hot_customers(orders), years), "all_customers")
    return features_from_summary(summary.withColumn(LABEL, F.lit(None).cast("int")), years)
