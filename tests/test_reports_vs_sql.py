"""Every report job with reference SQL gives the same multiset of rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest
from support import assert_same_rows, duck_connection

from tillscope.plans import feed_checks, jobs, reports, sql_reports
from tillscope.plans.report_sql import REFERENCE_SQL

JOB_MODULES = [reports, jobs, sql_reports, feed_checks]


def job(name):
    return next(getattr(m, name) for m in JOB_MODULES if hasattr(m, name))


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, sf001, name):
    got = job(name)(spark, sf001)
    con = duck_connection(sf001)
    cur = con.execute(REFERENCE_SQL[name])
    names = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert set(names) == set(got.columns), (names, got.columns)
    idx = [names.index(c) for c in got.columns]
    assert_same_rows(got, [tuple(r[i] for i in idx) for r in want])
