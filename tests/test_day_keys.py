"""The day-key rule against Python's own calendar, on generated keys in many shapes."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillscope.functions.dates import normalize_day

SHAPE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")


def expected(text: str | None) -> str | None:
    """The rule written plainly: strip spaces, check the shape, check the date is real."""
    if text is None:
        return None
    t = text.strip(" ")
    if not SHAPE.fullmatch(t):
        return None
    y, m, d = (int(p) for p in t.split("-"))
    if y == 0:
        # Year 0 (1 BC in the proleptic calendar) is valid but outside Python's date range;
        # it is a leap year, so it has the same month lengths as year 2000.
        y, shown = 2000, 0
    else:
        shown = y
    try:
        day = dt.date(y, m, d)
    except ValueError:
        return None
    return f"{shown:04d}-{day.month:02d}-{day.day:02d}"


digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
keys = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, sep, pad_l, pad_r: f"{' ' * pad_l}{y}{sep}{m}{sep}{d}{' ' * pad_r}",
        st.integers(0, 9999).map(lambda y: f"{y:04d}"),
        st.integers(0, 14).map(str) | digits,
        st.integers(0, 32).map(str) | digits,
        st.sampled_from(["-", "-", "-", "/", "."]),
        st.integers(0, 2),
        st.integers(0, 2),
    ),
    st.text(max_size=12),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(keys, min_size=1, max_size=300))
def test_normalize_day_matches_python_calendar(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(normalize_day("d")).collect()]
    assert got == [expected(t) for t in texts]


def test_leap_years_and_month_ends(spark):
    texts = ["2000-2-29", "1900-02-29", "2024-02-29", "2023-02-29", "2024-4-31", "2024-12-31", "2024-00-10", "0000-2-29"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "d string").select(normalize_day("d")).collect()]
    assert got == ["2000-02-29", None, "2024-02-29", None, None, "2024-12-31", None, "0000-02-29"]
    assert got == [expected(t) for t in texts]
