"""Web pages: how far their lines are spread over sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def line_spread(pages: DataFrame) -> DataFrame:
    """Lines by the number of distinct sites that carry them, from ``(site, text)``.

    For each number of sites: how many different lines have it, how often they occur,
    their characters, and the share of all characters that would go if lines on so
    many sites or more were removed.  White space at the ends of a line does not
    count, nor do blank lines.  All pages without a site count as one more site.

    Lines travel as digests and are counted by site first, so a notice that a third
    of all pages show is summed up before it is shuffled.
    """
    lines = pages.select("site", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.withColumn("line", F.trim("line", F.lit(" \t\r"))).where("line != ''")
    by_site = lines.groupBy(F.md5("line").alias("line"), "site").agg(F.count("*").alias("n"), F.first(F.length("line")).cast("long").alias("length"))
    by_line = by_site.groupBy("line").agg(F.count("*").alias("sites"), F.sum("n").alias("n"), F.first("length").alias("length"))
    spread = by_line.groupBy("sites").agg(F.count("*").alias("lines"), F.sum("n").alias("occurrences"), F.sum(F.col("n") * F.col("length")).alias("characters"))
    removed = F.sum("characters").over(Window.orderBy(F.desc("sites")))  # a row per number of sites
    total = F.sum("characters").over(Window.partitionBy())
    return spread.select("sites", "lines", "occurrences", "characters", (removed / total).alias("removed_share"))
