"""Bursts in made-up daily counts, worked out by hand."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from reelhouse.plans import bursts


def test_planted_burst_is_found_and_steady_movies_have_none(spark, monkeypatch):
    start = date(2021, 3, 1)
    rows = [(1, start + timedelta(d), 2 + 2 * (d % 3)) for d in range(90)]
    # Movie 2 has the same share of all ratings every day, movie 3 ten days of more, movie 4 too few ratings.
    rows += [(2, day, 2 * n) for _, day, n in rows[:90]]
    rows += [(3, start + timedelta(d), 30 if 40 <= d < 50 else 1) for d in range(0, 90)]
    rows += [(4, start, 50)]
    daily = spark.createDataFrame(rows, "movie_id long, day date, n long")
    for runs in (1_000_000, 200):
        monkeypatch.setattr(bursts, "RUNS", runs)
        found = bursts.find_bursts(daily.where("movie_id > 2 OR movie_id = 1")).where("movie_id = 3").collect()
        assert [(r.movie_id, r.first_day, r.last_day, r.n_ratings) for r in found] == [
            (3, start + timedelta(40), start + timedelta(49), 300)]
    steady = bursts.find_bursts(daily.where("movie_id < 3"), min_score=1e-6)
    assert steady.count() == 0
    assert bursts.find_bursts(daily.where("movie_id = 4")).count() == 0
    assert bursts.find_bursts(daily.where("false")).count() == 0


def test_equal_runs_go_to_the_earliest():
    n, everybody = np.array([30, 1, 30]), np.array([100, 400, 100])
    upto = np.cumsum(everybody)
    first, last, count, expected, _ = bursts.strongest_run(n, upto - everybody, upto, 600)
    assert (first, last, count, expected) == (0, 0, 30, pytest.approx(61 / 6))
