"""Periods in which a movie drew far more of all ratings than usual."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.joins import bounded_broadcast
from reelhouse.plans.warehouse import Warehouse

# Runs compared at a time.
RUNS = 1_000_000


def _scores(n: np.ndarray, expected: np.ndarray, total: int) -> np.ndarray:
    """How much likelier ``n`` of a movie's ``total`` ratings are at their own rate than at the expected one."""
    with np.errstate(divide="ignore", invalid="ignore"):
        inside, rest = n * np.log(n / expected), (total - n) * np.log((total - n) / (total - expected))
    return np.where(n > expected, inside + np.where(n == total, 0.0, rest), 0.0)


def strongest_run(n: np.ndarray, before: np.ndarray, upto: np.ndarray, all_ratings: int) -> tuple[int, int, int, float, float]:
    """First and last place, ratings, expected ratings and score of the run of days with the highest score.

    ``n`` holds a movie's ratings on each of its days in order; ``before`` and ``upto``
    count everybody's ratings before and up to the end of these days.  Of equal
    runs, the one that starts first counts, then the one that ends first.
    """
    total, until = int(n.sum()), np.cumsum(n)
    best = (0, 0, 0, 0.0, -1.0)
    rows = max(1, RUNS // len(n))
    for at in range(0, len(n), rows):
        starts = np.arange(at, min(at + rows, len(n)))[:, None]
        inside = until[None, at:] - (until - n)[starts]
        expected = total * (upto[None, at:] - before[starts]) / all_ratings
        scores = np.where(np.arange(at, len(n))[None, :] >= starts, _scores(inside, expected, total), -1.0)
        first, last = np.unravel_index(np.argmax(scores), scores.shape)
        if scores[first, last] > best[4]:
            best = (at + int(first), at + int(last), int(inside[first, last]), float(expected[first, last]), float(scores[first, last]))
    return best


def find_bursts(daily: DataFrame, min_score: float = 20.0, more_than: int = 50) -> DataFrame:
    """The strongest burst of each movie with more than ``more_than`` ratings, if it scores at least ``min_score``.

    ``daily`` holds (movie_id, day, n), one row per movie and day.  All days of a movie
    meet in one task; they are no more than the calendar has, however often it was rated.
    """
    everybody = daily.groupBy("day").agg(F.sum("n").alias("all_n"))
    # One row per calendar day.
    days = everybody.select("day", "all_n", F.sum("all_n").over(Window.orderBy("day")).alias("upto"),
                            F.sum("all_n").over(Window.partitionBy()).alias("all_ratings"))
    movies = daily.groupBy("movie_id").agg(F.sum("n").alias("total")).where(F.col("total") > more_than).select("movie_id")
    rows = daily.join(movies, "movie_id").join(F.broadcast(days), "day")

    def burst(movie: pa.Table) -> pa.Table:
        movie = movie.sort_by("day")
        n, all_n, upto = (movie[c].to_numpy() for c in ("n", "all_n", "upto"))
        first, last, count, expected, score = strongest_run(n, upto - all_n, upto, movie["all_ratings"][0].as_py())
        return pa.table({"movie_id": movie["movie_id"][:1], "first_day": movie["day"].slice(first, 1), "last_day": movie["day"].slice(last, 1),
                         "n_ratings": [count], "expected": [expected], "score": [score]})

    found = rows.groupBy("movie_id").applyInArrow(
        burst, "movie_id bigint, first_day date, last_day date, n_ratings bigint, expected double, score double")
    return found.where(F.col("score") >= min_score)


def rating_bursts(wh: Warehouse, min_score: float = 20.0) -> DataFrame:
    """Bursts over the stored ratings, by source movie and UTC day."""
    def dimension(name: str, *columns: str) -> DataFrame:
        return bounded_broadcast(wh.table(name).select(*columns), wh.byte_size(name))

    per_key = wh.table("fact_rating").groupBy("movie_key", "date_key").agg(F.count("*").alias("n"))
    named = per_key.join(dimension("dim_movie", "movie_key", "movie_id"), "movie_key").join(dimension("dim_date", "date_key", "date"), "date_key")
    return find_bursts(named.groupBy("movie_id", F.col("date").alias("day")).agg(F.sum("n").alias("n")), min_score)
