"""Distinct raters of any period, from daily summaries, against exact counts."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from reelhouse.jobs import reports
from reelhouse.plans.audience_size import REGISTER_BITS, calendar_years, raters_in_periods
from tests.conftest import data_dir, duck


def test_users_of_several_days_count_once(spark):
    rng = random.Random(3)
    start = date(2019, 11, 20)
    seen = [(start + timedelta(rng.randrange(900)), rng.randrange(3000)) for _ in range(20_000)]
    summaries = spark.createDataFrame(seen, "day date, user long").groupBy("day").agg(
        F.hll_sketch_agg("user", REGISTER_BITS).alias("users"))
    periods = [(date(2020, 1, 1), date(2020, 12, 31)), (date(2019, 12, 5), date(2021, 2, 28)), (date(2020, 2, 29), date(2020, 2, 29)),
               (date(2020, 3, 2), date(2020, 3, 30)), (date(2019, 1, 1), date(2023, 1, 1)), (date(2020, 1, 31), date(2020, 3, 1)),
               (date(1999, 1, 1), date(1999, 5, 5)), (date(2020, 5, 9), date(2020, 5, 2))]
    found = raters_in_periods(summaries, spark.createDataFrame(periods + periods[:1], "first_day date, last_day date")).collect()
    assert len(found) == len(periods)
    for r in found:
        exact = len({user for day, user in seen if r.first_day <= day <= r.last_day})
        assert r.approx_users == pytest.approx(exact, rel=0.05), r
    years = {(r.first_day.year, r.last_day.year) for r in calendar_years(summaries).collect()}
    assert years == {(a, b) for a in range(2019, 2023) for b in range(a, 2023)}


@pytest.mark.parametrize("name", ["sf0.001"])
def test_calendar_periods_of_the_warehouse(spark, name):
    tables = data_dir(name)
    exact = duck(tables).execute("""
        WITH fact AS (
            SELECT DISTINCT r.user_id, year(make_timestamp(r.ts * 1000000)) AS y FROM ratings r
            WHERE r.user_id IS NOT NULL AND r.ts IS NOT NULL AND r.rating IS NOT NULL AND NOT isnan(r.rating)
              AND r.movie_id IN (SELECT movie_id FROM movies)),
        years AS (SELECT DISTINCT y FROM fact)
        SELECT a.y, b.y, count(DISTINCT user_id) FROM years a JOIN years b ON a.y <= b.y JOIN fact f ON f.y BETWEEN a.y AND b.y
        GROUP BY ALL""").fetchall()
    found = {(r.first_day.year, r.last_day.year): r.approx_users for r in reports.raters_in_any_period(spark, tables).collect()}
    assert found == {(a, b): pytest.approx(n, rel=0.05) for a, b, n in exact}
