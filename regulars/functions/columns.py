"""Column expressions for calendar parts, hour classes and missing values.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from regulars.schemas import EVENING_STARTS_AT, NIGHT_ENDS_AT


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that it counts as missing everywhere."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def is_missing(name: str, is_double: bool) -> Column:
    """True when a value is NULL, or NaN for a double column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def hour_class(hour: Column | str) -> Column:
    """'night' below 8, 'day' from 8 to 15, 'evening' from 16; NULL stays NULL.

    There is deliberately no range check: hour 30 is evening, -1 is night.
    """
    h = F.col(hour) if isinstance(hour, str) else hour
    return (
        F.when(h < NIGHT_ENDS_AT, F.lit("night"))
        .when(h < EVENING_STARTS_AT, F.lit("day"))
        .when(h >= EVENING_STARTS_AT, F.lit("evening"))
    )


def calendar_month(d: Column | str) -> Column:
    """Year-month as text, e.g. ``2015-06``."""
    return F.date_format(d, "yyyy-MM")


def week_day(d: Column | str) -> Column:
    """Full English weekday name, e.g. ``Saturday``."""
    return F.date_format(d, "EEEE")


def month_label(d: Column | str) -> Column:
    """Display label such as ``June-2015``."""
    return F.date_format(d, "MMMM-yyyy")


def active_years_text(flags: Sequence[tuple[int, Column]]) -> Column:
    """Names of the set year flags, oldest first, joined by ';' ('' if none).

    The names are those of the feature table's label column: ``Is2015binary``.
    """
    parts = [F.when(flag == 1, F.lit(f"Is{year}binary")) for year, flag in sorted(flags)]
    return F.concat_ws(";", *parts)
