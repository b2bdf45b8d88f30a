"""Boilerplate lines: lines that many different sites repeat.

The number of distinct sites that carry a line is estimated with a HyperLogLog
sketch per line, built where texts are read and merged by aggregation.  Lines
whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from regulars.session import stored

RELATIVE_ERROR = 0.1  # of the sketches
NEAR = 4  # errors within which a line is counted exactly


def _lines(documents: DataFrame, key: str, site: str, text: str) -> DataFrame:
    """``(key, site, at, a, b)``: the position and 128-bit hash of every line
    that is not blank.  White space around a line does not count."""
    named = F.coalesce(F.concat(F.lit("site "), F.col(site).cast("string")), F.lit("")).alias("site")
    lines = documents.select(F.col(key).alias("key"), named, F.posexplode(F.split(text, "\n")).alias("at", "line"))
    lines = lines.withColumn("line", F.trim("line", F.lit(" \t\n\x0b\x0c\r")))
    return lines.where(F.col("line") != "").select("key", "site", "at", F.xxhash64("line").alias("a"), F.xxhash64(F.lit("b"), "line").alias("b"))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``(a, b, sites, first)``: lines found on ``min_sites`` sites or more, with
    that number (estimated where far above) and the smallest key that has them."""
    spread = lines.groupBy("a", "b").agg(F.approx_count_distinct("site", RELATIVE_ERROR).alias("sites"), F.min("key").alias("first"), F.count("*").alias("n"))
    margin = NEAR * RELATIVE_ERROR
    # A line on so many sites has at least as many occurrences.
    candidates = stored(spread.where((F.col("n") >= min_sites) & (F.col("sites") >= min_sites * (1 - margin))), "line_spread")
    sure = candidates.where(F.col("sites") >= min_sites * (1 + margin)).select("a", "b", "sites", "first")
    near = candidates.where(F.col("sites") < min_sites * (1 + margin)).select("a", "b", "first")
    pairs = lines.join(near, ["a", "b"]).groupBy("a", "b", "first", "site").count()
    exact = pairs.groupBy("a", "b", "first").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites)
    return stored(sure.unionByName(exact.select("a", "b", "sites", "first")), "boilerplate")


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(value: str | None, at) -> str | None:
        if value is None or at is None:
            return value
        gone = set(at)
        return "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)

    return pd.Series([cut(t, r) for t, r in zip(text, removed)], dtype=object)


def drop_boilerplate(documents: DataFrame, min_sites: int = 10, key: str = "doc_id", text: str = "text", site: str = "source", removed: str | None = None) -> DataFrame:
    """The documents with boilerplate lines cut out of ``text``.

    A line that ``min_sites`` distinct sites carry, however short, stays only in
    the document with the smallest key, so nothing is lost from the corpus.  Blank
    lines stay, as they part paragraphs.  Null texts stay null; a null site is a
    site of its own; rows that repeat a key are treated as one document.  All
    columns are kept; ``removed`` names a column to add with the number of lines cut.
    """
    lines = _lines(documents, key, site, text)
    common = boilerplate_lines(lines, min_sites)
    found = lines.join(common, ["a", "b"]).where(F.col("key") > F.col("first"))
    cuts = stored(found.groupBy(F.col("key").alias("_cut_key")).agg(F.collect_set("at").alias("_cut")), "line_cuts")
    joined = documents.join(cuts, documents[key] == cuts["_cut_key"], "left")
    cut = cuts["_cut"]
    cleaned = [_without_lines(documents[c], cut).alias(c) if c == text else documents[c] for c in documents.columns]
    count = [F.when(cut.isNull(), 0).otherwise(F.size(cut)).cast("long").alias(removed)] if removed else []
    return joined.select(*cleaned, *count)
