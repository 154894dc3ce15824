"""Calendar generation: one row per day with the ten calendar columns.

The days are produced by ``spark.range`` over the day numbers of the span, so generation is split
across tasks like any other scan; each attribute is a built-in date expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.dates import DAY_KEY_FORMAT, calendar_attributes, parse_day
from tillscope.operators.joins import CALENDAR_ATTRIBUTES

_EPOCH = dt.date(1970, 1, 1)


def build_calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with all ten calendar columns.

    Conventions: weekday Monday 1 to Sunday 7, ISO week number, period 1-3 for days 1-10,
    11-20 and 21-end, half_month 1 for days 1-15.
    """
    first = dt.date.fromisoformat(str(start)) if not isinstance(start, dt.date) else start
    last = dt.date.fromisoformat(str(end)) if not isinstance(end, dt.date) else end
    return _day_range(spark, (first - _EPOCH).days, (last - _EPOCH).days)


def _day_range(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Calendar rows from day number ``first`` to ``last``, counted from 1970-01-01."""
    days = spark.range(first, last + 1).select(F.date_from_unix_date(F.col("id").cast("int")).alias("d"))
    return days_to_calendar(days, "d")


def rebuild_calendar(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """A calendar without gaps over all real days that headers or the stored calendar name.

    Keys that name no real date are ignored, and so are the stored attributes: all follow from the
    date. Without any real day the calendar is empty.
    """
    keys = orders.select("date_id").unionByName(calendar.select("date_id"))
    day = F.unix_date(parse_day("date_id"))
    first, last = keys.agg(F.min(day), F.max(day)).first()
    return _day_range(orders.sparkSession, first or 0, -1 if last is None else last)


def days_to_calendar(days: DataFrame, day_col: str = "d") -> DataFrame:
    """Calendar rows for a DataFrame of dates in column ``day_col``."""
    attrs = calendar_attributes(F.col(day_col))
    return days.select(
        F.date_format(day_col, DAY_KEY_FORMAT).alias("date_id"),
        *[attrs[name].alias(name) for name in CALENDAR_ATTRIBUTES],
    )
