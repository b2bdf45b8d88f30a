"""Column expressions shared by the jobs: all built-in Spark functions."""

from regulars.functions.columns import (
    active_years_text,
    calendar_month,
    hour_class,
    is_missing,
    month_label,
    nan_to_null,
    week_day,
)

__all__ = [
    "active_years_text",
    "calendar_month",
    "hour_class",
    "is_missing",
    "month_label",
    "nan_to_null",
    "week_day",
]
