"""Sittings of made-up users, worked out by hand."""

from __future__ import annotations

from reelhouse.plans.sessions import rating_sessions


def test_sittings_end_after_a_pause(spark):
    midnight = 86_400
    ratings = spark.createDataFrame([
        (0, 100), (0, 100), (0, 1900), (0, 3701),
        # Across midnight and on through the next day's first hour.
        (1, midnight - 600), (1, midnight + 1200), (1, midnight + 3000), (1, midnight + 9000)], "user_id long, ts long")
    tags = spark.createDataFrame([(0, 1000), (1, midnight), (2, 5)], "user_id long, ts long")
    assert sorted(map(tuple, rating_sessions(ratings, tags).collect())) == [
        (0, 100, 1900, 3, 1), (0, 3701, 3701, 1, 0),
        (1, midnight - 600, midnight + 3000, 3, 1), (1, midnight + 9000, midnight + 9000, 1, 0), (2, 5, 5, 0, 1)]
    assert len(rating_sessions(ratings, tags, pause=1801).where("user_id = 0").collect()) == 1
    assert rating_sessions(ratings.where("false"), tags.where("false")).count() == 0


def test_users_are_spread_over_all_shuffle_partitions(spark):
    ratings = spark.range(2000).selectExpr("id % 100 AS user_id", "id * 4000 AS ts")
    sittings = rating_sessions(ratings, ratings.where("false"))
    assert sittings.count() == 2000
    assert sittings.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
