"""Feature selection by variance and the long (customer, feature, value) form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regulars.schemas import KEY, LABEL

RECENCY = "recency_score"


def candidate_features(features: DataFrame) -> list[str]:
    """Numeric feature columns other than the label and recency (44 for the
    standard table); dates, text and the key drop out."""
    numeric = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
    return [
        f.name
        for f in features.schema.fields
        if isinstance(f.dataType, numeric) and f.name not in (LABEL, RECENCY, KEY)
    ]


def feature_variances(features: DataFrame, candidates: Sequence[str] | None = None) -> DataFrame:
    """``(feature, variance, rank)``: sample variance of each candidate over
    the rows of ``features``, ranked descending with ties by name and NULL
    variances last.  One partially-aggregated pass; the ranking runs on the
    one-row-per-feature result."""
    cands = list(candidates) if candidates is not None else candidate_features(features)
    wide = features.agg(*[F.var_samp(F.col(c).cast("double")).alias(c) for c in cands])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("variance")) for c in cands])
    long = wide.select(F.inline(rows))
    order = Window.orderBy(F.col("variance").desc_nulls_last(), F.col("feature").asc())
    return long.withColumn("rank", F.row_number().over(order))


def top_variance_names(features: DataFrame, k: int | None = None, candidates: Sequence[str] | None = None) -> list[str]:
    """Names of the k best-ranked candidates (default: half, rounded down).

    Brings one row per candidate column to the driver, which is needed to
    shape the selected table; no data rows are collected.
    """
    cands = list(candidates) if candidates is not None else candidate_features(features)
    k = len(cands) // 2 if k is None else k
    ranked = feature_variances(features, cands).where(F.col("rank") <= k).orderBy("rank")
    return [r["feature"] for r in ranked.select("feature").collect()]


def selected_positions(names: Sequence[str]) -> list[tuple[int, str]]:
    """Model input columns with positions: the selected names, then recency
    and the label."""
    out = [(i + 1, n) for i, n in enumerate(names)]
    return out + [(len(names) + 1, RECENCY), (len(names) + 2, LABEL)]


def long_features(features: DataFrame, positions: Sequence[tuple[int, str]]) -> DataFrame:
    """``(customer_id, feature, rank, value)``: one row per customer and
    listed column, values as doubles (NULL stays NULL)."""
    cells = F.array(
        *[
            F.struct(F.lit(n).alias("feature"), F.lit(r).alias("rank"), F.col(n).cast("double").alias("value"))
            for r, n in positions
        ]
    )
    return features.select(KEY, F.inline(cells))


def select_top_variance(spark, names: Sequence[str]) -> DataFrame:
    """The selection as a table ``(position, feature)``."""
    return spark.createDataFrame(selected_positions(names), "position int, feature string")


def assemble(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(customer_id, features, label)``: the listed columns as one ordered
    array of doubles, NULL as NaN."""
    vec = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in columns])
    return features.select(KEY, vec.alias("features"), LABEL)
