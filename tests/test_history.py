"""Catalogue versions and taggers' own ratings, worked out by hand on made-up rows."""

from __future__ import annotations

from reelhouse.plans.history import movie_history, tags_with_own_rating

RATINGS = "user_id long, movie_id long, rating double, ts long, batch_no int"


def test_movie_history_keeps_returns_and_counts_ratings(spark):
    movies = spark.createDataFrame([
        (1, "Old", "A|B", 2, 1), (1, "Newer", "A|B", 3, 2), (1, "New", "A|B", 3, 3),
        (1, "New", "A|B", 4, 4), (1, "Old", "A|B", 6, 5), (2, "Other", "B|A", 1, 6),
    ], "movie_id long, title string, genres string, batch_no int, src_line long")
    ratings = spark.createDataFrame(
        [(7, 1, 3.0, 0, b) for b in (1, 2, 3, 4, 5, 5, 8)] + [(7, 9, 3.0, 0, 1)], RATINGS)
    got = sorted(tuple(r) for r in movie_history(movies, ratings).collect())
    assert got == [
        (1, 1, "Old", "A|B", 2, 2, 1), (1, 2, "New", "A|B", 3, 5, 4), (1, 3, "Old", "A|B", 6, None, 1),
        (2, 1, "Other", "B|A", 1, None, 0),
    ]


def test_own_rating_is_the_latest_one_by_then(spark):
    tags = spark.createDataFrame(
        [(1, 1, "a", 10), (1, 1, "a", 10), (1, 1, "b", 20), (1, 1, "c", 5), (1, 2, "d", 99), (2, 1, "e", 99)],
        "user_id long, movie_id long, tag string, ts long")
    # Two ratings share second 10; the one at 20 comes in a later delivery.
    ratings = spark.createDataFrame(
        [(1, 1, 2.0, 10, 1), (1, 1, 4.0, 10, 1), (1, 1, 4.0, 10, 2), (1, 1, 1.0, 20, 8), (3, 1, 5.0, 1, 1)], RATINGS)
    got = sorted(((r.tag, r.own_rating) for r in tags_with_own_rating(tags, ratings).collect()), key=lambda r: r[0])
    assert got == [("a", 4.0), ("a", 4.0), ("b", 1.0), ("c", None), ("d", None), ("e", None)]
