"""Estimate jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest

from reelhouse.jobs import reports
from tests.conftest import data_dir, duck

QUANTILE_SQL = """
SELECT {key} AS k, rating, count(*) AS n
FROM fact_rating GROUP BY 1, 2
"""


def exact_quantile_range(hist, p_lo, p_hi):
    """Values lying between the exact p_lo and p_hi quantiles of a histogram."""
    total = sum(n for _, n in hist)
    values, seen, lo, hi = sorted(hist), 0, None, None
    for v, n in values:
        seen += n
        if lo is None and seen >= p_lo * total:
            lo = v
        if hi is None and seen >= p_hi * total:
            hi = v
    return {v for v, _ in values if lo <= v <= hi}


def histograms(con, key):
    from reelhouse.jobs.reference_sql import with_warehouse_views

    out: dict = {}
    for k, r, n in con.execute(with_warehouse_views(QUANTILE_SQL.format(key=key))).fetchall():
        out.setdefault(k, []).append((r, n))
    return out


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_median_per_title(spark, tables):
    hist = histograms(duck(tables), "title")
    got = reports.approx_median_rating_per_title(spark, tables).collect()
    assert got
    for title, n, median in got:
        assert n == sum(c for _, c in hist[title]) and n > 50
        assert median in exact_quantile_range(hist[title], 0.49, 0.51)


def test_quartiles_per_genre(spark, tables):
    hist = histograms(duck(tables), "genre")
    for genre, n, q1, median, q3 in reports.approx_rating_quartiles_per_genre(spark, tables).collect():
        assert n == sum(c for _, c in hist[genre])
        for p, v in ((0.25, q1), (0.5, median), (0.75, q3)):
            assert v in exact_quantile_range(hist[genre], p - 0.01, p + 0.01)


def test_distinct_raters_per_year(spark, tables):
    from reelhouse.jobs.reference_sql import with_warehouse_views

    exact = dict((y, (n, u)) for y, n, u in duck(tables).execute(with_warehouse_views(
        "SELECT CAST(year(date) AS INTEGER), count(*), count(DISTINCT user_id) FROM fact_rating GROUP BY 1"
    )).fetchall())
    got = reports.approx_raters_per_year(spark, tables).collect()
    assert {r.year for r in got} == set(exact)
    for r in got:
        n, users = exact[r.year]
        assert r.n_ratings == n
        assert abs(r.approx_users - users) <= 0.05 * users


def test_distinct_taggers_per_tag(spark, tables):
    from reelhouse.jobs.reference_sql import with_warehouse_views

    exact = {t: (n, u) for t, n, u in duck(tables).execute(with_warehouse_views(
        "SELECT tag, count(*), count(DISTINCT user_id) FROM fact_tag GROUP BY 1"
    )).fetchall()}
    got = reports.approx_taggers_per_tag(spark, tables).collect()
    assert {r.tag for r in got} == set(exact)
    for r in got:
        n, users = exact[r.tag]
        assert r.n_uses == n and abs(r.approx_users - users) <= 0.05 * users
