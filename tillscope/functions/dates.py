"""Day keys and calendar rules as Spark column expressions.

Order headers carry their business day as free text (``2023-1-5``, `` 2023-01-05 ``,
``2021-02-30``). Every join to the calendar goes through :func:`normalize_day`, which turns a
well-formed real date into the calendar's ``yyyy-MM-dd`` key and anything else into NULL. All of
this stays inside Catalyst expressions, so it runs in whole-stage codegen with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day key as the tills write it: 4-digit year, 1- or 2-digit month and day.
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# The calendar's canonical key format.
DAY_KEY_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day_parts(c: str | Column) -> tuple[Column, Column, Column, Column]:
    """(year, month, day, valid) of a day key; ``valid`` is true only for a real date.

    The text is checked against the shape first; the parts are then read with ``try_`` accessors
    and checked against the month lengths (with leap years), all as plain integer arithmetic,
    so no date formatter runs per row and ANSI mode cannot raise on malformed text.
    """
    text = F.trim(_col(c))
    parts = F.split(text, "-")
    y = F.try_element_at(parts, F.lit(1)).try_cast("int")
    m = F.try_element_at(parts, F.lit(2)).try_cast("int")
    d = F.try_element_at(parts, F.lit(3)).try_cast("int")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_days = (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    valid = (
        text.rlike(DAY_TEXT_PATTERN)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= month_days)
    )
    return y, m, d, F.coalesce(valid, F.lit(False))


def normalize_day(c: str | Column) -> Column:
    """The day key rewritten as ``yyyy-MM-dd``, or NULL when it names no real date.

    Spaces around the text are ignored. The shape must be a 4-digit year, '-', a 1- or 2-digit
    month, '-', a 1- or 2-digit day; extra characters, other separators, 5-digit years and
    impossible dates such as ``2021-02-30`` give NULL.
    """
    y, m, d, valid = _day_parts(c)
    return F.when(
        valid,
        F.concat_ws(
            "-",
            F.lpad(y.cast("string"), 4, "0"),
            F.lpad(m.cast("string"), 2, "0"),
            F.lpad(d.cast("string"), 2, "0"),
        ),
    )


def parse_day(c: str | Column) -> Column:
    """Date value of a day key, or NULL when the text names no real date."""
    return normalize_day(c).cast("date")


def parse_day_key(c: str | Column) -> Column:
    """Date value of a key that must already be in canonical ``yyyy-MM-dd`` form."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), parse_day(text))


def iso_week_year(day: str | Column) -> Column:
    """ISO-8601 week-numbering year of a date (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(day)).cast("int")


def month_index(year_month: str | Column) -> Column:
    """Months since year 0 for a ``yyyyMM`` integer, so that month arithmetic is subtraction."""
    ym = _col(year_month)
    return (F.floor(ym / 100) * 12 + ym % 100 - 1).cast("int")


def year_month_of_index(index: str | Column) -> Column:
    """Inverse of :func:`month_index`."""
    i = _col(index)
    return (F.floor(i / 12) * 100 + i % 12 + 1).cast("int")


def calendar_attributes(day: str | Column) -> dict[str, Column]:
    """The nine calendar attributes a date implies, keyed by calendar column name.

    Conventions: weekday runs Monday 1 to Sunday 7, week is the ISO-8601 week number, period is
    the third of the month (days 1-10, 11-20, 21-end) and half_month is 1 for days 1-15.
    """
    d = _col(day)
    dom = F.dayofmonth(d)
    return {
        "year_month": (F.year(d) * 100 + F.month(d)).cast("int"),
        "the_year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": dom.cast("int"),
        "weekday": (F.weekday(d) + 1).cast("int"),
        "week": F.weekofyear(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "period": F.when(dom <= 10, 1).when(dom <= 20, 2).otherwise(3).cast("int"),
        "half_month": F.when(dom <= 15, 1).otherwise(2).cast("int"),
    }
