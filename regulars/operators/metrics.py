"""Classification metrics and the selection rules used while tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.schemas import KEY, LABEL


def accuracy(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: customers, correct predictions and their share."""
    return df.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("customers").cast("double")))


def hard_roc_auc(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """ROC AUC of 0/1 predictions, which equals (TPR + TNR) / 2.

    TPR (TNR) is NULL when no row has label 1 (0)."""
    agg = df.agg(
        F.count_if(F.col(label) == 1).alias("_p"),
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 1)).alias("_tp"),
        F.count_if(F.col(label) == 0).alias("_n"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 0)).alias("_tn"),
    )
    tpr = F.try_divide(F.col("_tp").cast("double"), F.when(F.col("_p") > 0, F.col("_p").cast("double")))
    tnr = F.try_divide(F.col("_tn").cast("double"), F.when(F.col("_n") > 0, F.col("_n").cast("double")))
    return agg.select(tpr.alias("tpr"), tnr.alias("tnr"), ((tpr + tnr) / 2).alias("auc"))


def confusion_matrix(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Counts with predictions as rows and true labels as columns; empty
    cells are 0."""
    return df.groupBy(prediction).agg(
        F.count_if(F.col(label) == 0).alias("actual_0"), F.count_if(F.col(label) == 1).alias("actual_1")
    )


def rank_candidates(scores: DataFrame, score: str, candidate: str = "candidate", keep: int | None = None) -> DataFrame:
    """Competition rank by score (1 + number of strictly better candidates);
    ``chosen`` marks the lowest-numbered candidate of rank 1.  The window runs
    over the candidate table (a handful of rows)."""
    by_score = Window.orderBy(F.desc(score))
    ranked = scores.withColumn("rank", F.rank().over(by_score))
    first = Window.orderBy(F.col("rank"), F.col(candidate))
    ranked = ranked.withColumn("chosen", F.row_number().over(first) == 1)
    return ranked if keep is None else ranked.where(F.col("rank") <= keep)


def best_tree_count(scores: DataFrame, trees: str = "n_trees", score: str = "accuracy", places: int = 4) -> DataFrame:
    """The smallest tree count among those whose score, rounded to
    ``places`` decimals, is the best: one row (n_trees, rounded score)."""
    rounded = scores.select(trees, F.round(F.col(score), places).alias(score))
    return rounded.orderBy(F.desc(score), F.asc(trees)).limit(1)


def prediction_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: customers scored in both runs or in one only, and how many of the
    former changed their predicted label, by direction."""
    both = before.select(KEY, F.col("prediction").alias("a")).join(after.select(KEY, F.col("prediction").alias("b")), KEY, "full")
    a, b = F.col("a"), F.col("b")
    counts = both.agg(
        F.count_if(a.isNotNull() & b.isNotNull()).alias("customers"),
        F.count_if(b.isNull()).alias("only_first"),
        F.count_if(a.isNull()).alias("only_second"),
        F.count_if((a == 0) & (b == 1)).alias("to_returning"),
        F.count_if((a == 1) & (b == 0)).alias("to_not_returning"),
    ).withColumn("changed", F.col("to_returning") + F.col("to_not_returning"))
    return counts.withColumn("changed_share", F.try_divide(F.col("changed").cast("double"), F.col("customers").cast("double")))
