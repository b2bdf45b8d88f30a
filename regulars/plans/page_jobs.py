"""Jobs over the table of web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regulars.operators import pages
from regulars.sources.tables import table_path


def line_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Lines by the number of sites that carry them, to choose from how many sites on
    a line counts as boilerplate."""
    return pages.line_spread(spark.read.parquet(table_path(folder, "site_pages")).select("site", "text"))


LINE_SPREAD_SQL = """
WITH lines AS (SELECT coalesce('site ' || site, '') AS site, trim(unnest(string_split(text, chr(10))), ' ' || chr(9) || chr(13)) AS line FROM site_pages),
spread AS (SELECT line, count(DISTINCT site) AS sites, count(*) AS n FROM lines WHERE line != '' GROUP BY line),
counts AS (SELECT sites, count(*) AS lines, sum(n)::BIGINT AS occurrences, sum(n * length(line))::BIGINT AS characters FROM spread GROUP BY sites)
SELECT *, sum(characters) OVER (ORDER BY sites DESC) / sum(characters) OVER () AS removed_share FROM counts"""
