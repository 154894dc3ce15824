"""Column expressions shared by the operators."""

from tillscope.functions.dates import (
    DAY_KEY_FORMAT,
    calendar_attributes,
    iso_week_year,
    month_index,
    normalize_day,
    parse_day,
    parse_day_key,
    year_month_of_index,
)

__all__ = [
    "DAY_KEY_FORMAT",
    "calendar_attributes",
    "iso_week_year",
    "month_index",
    "normalize_day",
    "parse_day",
    "parse_day_key",
    "year_month_of_index",
]
