"""Table profiling: shape, missing values, column statistics, frequent
values, histograms, correlations and approximate summaries.

Scale notes
-----------
* Per-column statistics that are additive (counts, min, max, moments) come
  from one wide aggregate per table, which Spark partially aggregates on
  every task; the result is unpivoted into one row per column.
* Exact quantiles and ranks come from ``(column, value) -> n`` counts cut into
  sorted ranges.  A range adds the rows of the ranges before it to its own running
  sum, so no task holds all values of a column.
* Frequent values use a row-number filter, which Spark turns into a
  per-task top-k before the shuffle (``WindowGroupLimit``).
* Approximate quantiles and distinct counts use fixed-size sketches.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regulars.functions.columns import is_missing, nan_to_null
from regulars.session import stored

QUARTILES = (0.25, 0.5, 0.75)


def _is_double(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, name: str) -> Column:
    return is_missing(name, _is_double(df, name))


def _value(df: DataFrame, name: str) -> Column:
    """The column as double, NaN as NULL."""
    c = F.col(name).cast("double")
    return nan_to_null(c) if _is_double(df, name) else c


def unpivot_stats(wide: DataFrame, columns: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Turn ``<column>__<stat>`` fields of a one-row frame into one row per column."""
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{s}").alias(s) for s in stats]) for c in columns]
    )
    return wide.select(F.inline(rows))


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every non-missing numeric cell."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), _value(df, c).alias("value")) for c in columns])
    return df.select(F.inline(entries)).where(F.col("value").isNotNull())


def with_rows_before(counts: DataFrame, group: str, value: str) -> DataFrame:
    """Add ``before``: how many rows of the group have a smaller value.

    ``counts`` has one row per group and value with its number of rows ``n``.  It
    is stored in sorted ranges, since ranges cut anew could differ between reads.
    """
    ranges = stored(counts.repartitionByRange(group, value).withColumn("_range", F.spark_partition_id()), "value_ranges")
    rows = Window.unboundedPreceding, Window.currentRow
    earlier = F.sum("_size").over(Window.partitionBy(group).orderBy("_range").rowsBetween(*rows)) - F.col("_size")
    # One row per group and range: bounded by the number of shuffle partitions.
    offsets = ranges.groupBy(group, "_range").agg(F.sum("n").alias("_size")).select(group, "_range", earlier.alias("_offset"))
    within = F.sum("n").over(Window.partitionBy(group, "_range").orderBy(value).rowsBetween(*rows)) - F.col("n")
    return ranges.join(F.broadcast(offsets), [group, "_range"]).withColumn("before", F.col("_offset") + within).drop("_range", "_offset")


def numeric_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n, before)`` for every distinct numeric value."""
    counts = long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return with_rows_before(counts, "column_name", "value")


def exact_quantiles(counts: DataFrame, qs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles per column: ``(column_name, quantiles)``,
    from the table of :func:`numeric_value_counts`."""
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_total"))
    # One row per column: a bounded broadcast.
    placed = counts.join(F.broadcast(totals), "column_name")

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("before") <= rank) & (rank < F.col("before") + F.col("n")), F.col("value")))

    found = []
    for q in qs:
        position = F.lit(float(q)) * (F.col("_total") - 1)
        share = F.max(position - F.floor(position))
        found.append((1 - share) * value_at(F.floor(position)) + share * value_at(F.ceil(position)))
    return placed.groupBy("column_name").agg(F.array(*found).alias("quantiles"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric column."""
    aggs = []
    for c in columns:
        v = _value(df, c)
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    moments = unpivot_stats(df.agg(*aggs), columns, ["count", "mean", "std", "min", "max"])
    quarts = exact_quantiles(numeric_value_counts(df, columns), QUARTILES)
    out = moments.join(F.broadcast(quarts), "column_name", "left")
    return out.select(
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))],
        "max",
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts for doubles), and whether any."""
    cols = df.columns
    wide = df.agg(*[F.count_if(_missing(df, c)).alias(f"{c}__nulls") for c in cols])
    return unpivot_stats(wide, cols, ["nulls"]).withColumn("has_nulls", F.col("nulls") > 0)


def _kind(df: DataFrame, name: str) -> str:
    t = df.schema[name].dataType
    if isinstance(t, T.StringType):
        return "text"
    if isinstance(t, (T.DateType, T.TimestampType)):
        return "date"
    return "numeric"


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: kind, missing, distinct; for numbers also zeros, range,
    IQR and bias-corrected sample skewness (G1) and excess kurtosis (G2).

    The raw rows feed only two small aggregates (missing counts; distinct
    counts of the text and date columns).  Every numeric statistic comes from
    the ``(column, value) -> n`` counts: range, zeros and quartiles directly,
    the moments in two weighted passes (mean first, then centred sums).
    """
    cols = df.columns
    numeric = [c for c in cols if _kind(df, c) == "numeric"]
    others = [c for c in cols if c not in numeric]
    missing = unpivot_stats(df.agg(*[F.count_if(_missing(df, c)).alias(f"{c}__missing") for c in cols]), cols, ["missing"])
    if others:
        counts = df.agg(*[F.count_distinct(F.col(c)).alias(f"{c}__distinct") for c in others])
        other_distinct = unpivot_stats(counts, others, ["distinct"]).withColumnRenamed("distinct", "text_distinct")
    else:
        other_distinct = df.sparkSession.createDataFrame([], "column_name string, text_distinct bigint")
    vc = numeric_value_counts(df, numeric)
    v, n = F.col("value"), F.col("n")
    first = vc.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("num_distinct"),
        F.sum(n).alias("_n"),
        (F.sum(v * n) / F.sum(n)).alias("_mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.coalesce(F.sum(F.when(v == 0, n)), F.lit(0)).alias("zeros"),
    ).join(F.broadcast(exact_quantiles(vc, (0.25, 0.75))), "column_name")
    # One row per numeric column: a bounded broadcast.
    d = F.col("value") - F.col("_mean")
    centred = vc.join(F.broadcast(first.select("column_name", "_mean")), "column_name").groupBy("column_name").agg(
        F.sum(n * d * d).alias("_s2"), F.sum(n * d * d * d).alias("_s3"), F.sum(n * d * d * d * d).alias("_s4")
    )
    numeric_stats = first.join(centred, "column_name")
    joined = (
        missing.join(F.broadcast(numeric_stats), "column_name", "left")
        .join(F.broadcast(other_distinct), "column_name", "left")
    )
    cnt = F.col("_n").cast("double")
    m2, m3, m4 = F.col("_s2") / cnt, F.col("_s3") / cnt, F.col("_s4") / cnt
    # A constant column can have a sum of squares just above zero, by rounding.
    varying = F.col("min") < F.col("max")
    g1 = m3 / F.pow(m2, 1.5)
    g2 = m4 / (m2 * m2) - 3.0
    skew = F.when((cnt >= 3) & varying, g1 * F.sqrt(cnt * (cnt - 1)) / (cnt - 2))
    kurt = F.when((cnt >= 4) & varying, ((cnt + 1) * g2 + 6) * (cnt - 1) / ((cnt - 2) * (cnt - 3)))
    kinds = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(_kind(df, c)))])
    is_num = kinds[F.col("column_name")] == "numeric"
    return joined.select(
        "column_name",
        kinds[F.col("column_name")].alias("kind"),
        F.col("missing").cast("bigint").alias("missing"),
        F.coalesce(F.col("num_distinct"), F.col("text_distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        F.when(is_num, F.coalesce(F.col("zeros"), F.lit(0))).cast("bigint").alias("zeros"),
        F.when(is_num, F.col("min")).cast("double").alias("min"),
        F.when(is_num, F.col("max")).cast("double").alias("max"),
        F.when(is_num, F.col("quantiles")[1] - F.col("quantiles")[0]).alias("iqr"),
        F.when(is_num, skew).alias("skewness"),
        F.when(is_num, kurt).alias("kurtosis"),
    )


def profile_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows of each named table.

    One grouping by the full row per table gives both the distinct-row count
    and (weighted by copies) the missing-cell count.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        missing_in_row = sum((_missing(df, c).cast("int") for c in cols), F.lit(0))
        grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        one = grouped.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("_distinct"),
            F.coalesce(F.sum(F.col("_copies") * missing_in_row), F.lit(0)).cast("bigint").alias("missing_cells"),
        )
        parts.append(
            one.select(
                F.lit(name).alias("table_name"),
                "rows",
                F.lit(len(cols)).alias("columns"),
                "missing_cells",
                (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
                F.when(F.col("rows") > 0, F.col("missing_cells") / (F.col("rows") * F.lit(len(cols)))).alias(
                    "missing_share"
                ),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bin_of(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin (1..bins) of v in [lo, hi]; [lower, upper) per bin with
    the last bin closed; one bin when lo = hi.  The estimate from the ratio is
    corrected against the same edge formula that reports the bins."""
    span = hi - lo
    width = span / F.lit(bins)
    est = F.least(F.greatest(F.floor((v - lo) * F.lit(bins) / span).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower = lo + (est - 1) * width
    upper = lo + est * width
    fixed = F.when(v < lower, est - 1).when((v >= upper) & (est < bins), est + 1).otherwise(est)
    return F.when(span == 0, F.lit(1)).otherwise(fixed)


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """``(column_name, position, lower, upper, n)``: equal-width bins of each
    numeric column between its min and max; empty bins kept with n = 0."""
    longv = long_values(df, columns)
    bounds = longv.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    # One row per column: safe to broadcast.
    binned = longv.join(F.broadcast(bounds), "column_name").select(
        "column_name", bin_of(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("position")
    )
    counts = binned.groupBy("column_name", "position").agg(F.count(F.lit(1)).alias("n"))
    domain = bounds.select(
        "column_name",
        "lo",
        "hi",
        F.explode(F.sequence(F.lit(1), F.when(F.col("hi") == F.col("lo"), 1).otherwise(bins))).alias("position"),
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return domain.join(counts, ["column_name", "position"], "left").select(
        "column_name",
        F.col("position").cast("int").alias("position"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("position") - 1) * width).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("position") * width).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def top_values(df: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-missing values of every column.

    ``(column_name, position, value_text, value_num, n)``; ties go to the
    smaller value.  Text and dates (yyyy-MM-dd) fill value_text, numbers
    value_num.
    """
    entries = []
    for c in df.columns:
        kind = _kind(df, c)
        if kind == "numeric":
            text, num = F.lit(None).cast("string"), _value(df, c)
        elif kind == "date":
            text, num = F.date_format(F.col(c), "yyyy-MM-dd"), F.lit(None).cast("double")
        else:
            text, num = F.col(c).cast("string"), F.lit(None).cast("double")
        entries.append(F.struct(F.lit(c).alias("column_name"), text.alias("value_text"), num.alias("value_num")))
    cells = df.select(F.inline(F.array(*entries))).where(F.col("value_text").isNotNull() | F.col("value_num").isNotNull())
    counted = cells.groupBy("column_name", "value_text", "value_num").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value_num"), F.asc("value_text"))
    return counted.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)


def profile_distributions(df: DataFrame, numeric: Sequence[str], k: int = 10, bins: int = 10) -> DataFrame:
    top = top_values(df, k).select(
        "column_name",
        F.lit("top").alias("part"),
        F.col("position").cast("int").alias("position"),
        "value_text",
        "value_num",
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
        "n",
    )
    hist = histograms(df, numeric, bins).select(
        "column_name",
        F.lit("hist").alias("part"),
        "position",
        F.lit(None).cast("string").alias("value_text"),
        F.lit(None).cast("double").alias("value_num"),
        "lower",
        "upper",
        "n",
    )
    return top.unionByName(hist)


def _ranks_and_means(rows: DataFrame, among: Sequence[str]) -> tuple[DataFrame, dict[tuple[int, int], tuple[float, float]]]:
    """Average rank of every value of every column, ties sharing their mean rank.

    Ranks depend on which rows count.  ``r0`` is the rank among all rows that have a
    value, and ``r1``, ``r2``, ... among those that also have the first, second, ...
    column of ``among``.  Also returns, by column and rank, the mean value and the mean rank.
    """
    kinds = range(len(among) + 1)
    cells = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(rows.columns)])
    shown = F.array(F.lit(True), *[F.col(c).isNotNull() for c in among])
    long = rows.select(shown.alias("shown"), F.inline(cells)).where(F.col("value").isNotNull())
    counts = stored(long.groupBy("column", "value").agg(*[F.count_if(F.get("shown", F.lit(k))).alias(f"n{k}") for k in kinds]), "value_counts")
    means = counts.groupBy("column").agg(
        *[F.struct(F.try_divide(F.sum(F.col("value") * F.col(f"n{k}")), F.sum(f"n{k}")), (F.sum(f"n{k}") + 1) / 2).alias(f"m{k}") for k in kinds]
    )
    # One row per column.
    found = {(r["column"], k): tuple(r[f"m{k}"]) for r in means.collect() for k in kinds}
    by_kind = counts.select("column", "value", F.posexplode(F.array(*[f"n{k}" for k in kinds])).alias("kind", "n")).where("n > 0")
    placed = with_rows_before(by_kind.withColumn("series", F.col("column") * len(kinds) + F.col("kind")), "series", "value")
    rank = F.col("before") + (F.col("n") + 1) / 2
    ranks = placed.groupBy("column", "value").agg(*[F.max(F.when(F.col("kind") == k, rank)).alias(f"r{k}") for k in kinds])
    return stored(ranks, "value_ranks"), found


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson and Spearman correlation for every unordered pair of columns,
    each pair over the rows where both are present.

    Each row gets the ranks of its values by joins with the distinct values of each
    column.  One pass then sums products around the means for all pairs, so a row is
    never multiplied by the number of pairs.
    """
    names = sorted(columns)
    rows = df.select(*[_value(df, c).alias(c) for c in names])
    missing = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names]).first()
    among = [c for c in names if missing[c]]
    ranks, means = _ranks_and_means(rows, among)
    kind = {i: among.index(c) + 1 if c in among else 0 for i, c in enumerate(names)}
    for i, c in enumerate(names):
        own = ranks.where(F.col("column") == i).select(F.col("value").alias(c), *[F.col(f"r{k}").alias(f"{i}_{k}") for k in range(len(among) + 1)])
        rows = rows.join(own, c, "left")
    pairs = list(combinations(range(len(names)), 2))

    def sums(batches):
        for batch in batches:
            out = []
            for a, b in pairs:
                x, y = batch[names[a]].to_numpy(float), batch[names[b]].to_numpy(float)
                both = ~(np.isnan(x) | np.isnan(y))
                if both.any():
                    (mx, mu), (my, mv) = means[a, kind[b]], means[b, kind[a]]
                    x, y = x[both] - mx, y[both] - my
                    u = batch[f"{a}_{kind[b]}"].to_numpy(float)[both] - mu
                    v = batch[f"{b}_{kind[a]}"].to_numpy(float)[both] - mv
                    out.append((names[a], names[b], x @ x, y @ y, x @ y, u @ u, v @ v, u @ v))
            yield pd.DataFrame(out, columns=["column_a", "column_b", "xx", "yy", "xy", "uu", "vv", "uv"])

    schema = "column_a string, column_b string, xx double, yy double, xy double, uu double, vv double, uv double"
    total = rows.mapInPandas(sums, schema).groupBy("column_a", "column_b").agg(*[F.sum(c).alias(c) for c in ("xx", "yy", "xy", "uu", "vv", "uv")])

    def coefficient(a: str, b: str, ab: str) -> Column:
        r = F.col(ab) / (F.sqrt(a) * F.sqrt(b))
        # Ranks are exact, so those of a constant column do not vary at all.
        return F.when((F.col("uu") > 0) & (F.col("vv") > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))

    every = df.sparkSession.createDataFrame([(names[a], names[b]) for a, b in pairs], "column_a string, column_b string")
    return every.join(total, ["column_a", "column_b"], "left").select(
        "column_a", "column_b", coefficient("xx", "yy", "xy").alias("pearson"), coefficient("uu", "vv", "uv").alias("spearman")
    )


def approx_quantiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per column from mergeable sketches.

    With ``accuracy`` a the rank error is at most n / a, so the default
    stays well inside 1% of n.  One global aggregate; every task sends one
    bounded sketch per column.
    """
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    wide = df.agg(*[F.percentile_approx(_value(df, c), q_arr, accuracy).alias(f"{c}__v") for c in columns])
    per_col = unpivot_stats(wide, columns, ["v"])
    # A column with no values has a NULL sketch result: still one row per q.
    values = F.coalesce(F.col("v").cast("array<double>"), F.array_repeat(F.lit(None).cast("double"), len(qs)))
    return per_col.select(
        "column_name", F.inline(F.arrays_zip(q_arr.alias("q"), values.alias("value")))
    ).select("column_name", F.col("q").cast("double"), F.col("value").cast("double"))
