"""Sittings of a user: ratings and tags that follow each other without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def _merged(sittings: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Join rows of (keys, start_ts, end_ts, n_ratings, n_tags) that begin within ``pause`` seconds of the one before.

    Sorting and numbering take several times the memory of the rows, so these are dealt
    to all shuffle partitions, which Spark would otherwise merge by their compressed size.
    """
    partitions = int(sittings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sittings = sittings.repartition(partitions, *keys)
    in_order = Window.partitionBy(*keys).orderBy("start_ts")
    begins = F.coalesce(F.col("start_ts") - F.lag("end_ts").over(in_order) > pause, F.lit(True))
    numbered = sittings.withColumn("_begins", begins.cast("int")).withColumn("_sitting", F.sum("_begins").over(in_order))
    return numbered.groupBy(*keys, "_sitting").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n_ratings").alias("n_ratings"), F.sum("n_tags").alias("n_tags"))


def rating_sessions(clean_ratings: DataFrame, clean_tags: DataFrame, pause: int = 1800) -> DataFrame:
    """One row per sitting: user_id, start_ts, end_ts, n_ratings and n_tags.

    Events are joined within each day first, so that a busy user's days are shared
    by many tasks.  What is left to join across days has at most one row per pause
    and user, however many events there are.
    """
    ratings = clean_ratings.select("user_id", "ts", F.lit(1).alias("rating"), F.lit(0).alias("tag"))
    tags = clean_tags.select("user_id", "ts", F.lit(0).alias("rating"), F.lit(1).alias("tag"))
    moments = ratings.unionByName(tags).groupBy("user_id", F.col("ts").alias("start_ts")).agg(
        F.sum("rating").alias("n_ratings"), F.sum("tag").alias("n_tags"))
    moments = moments.withColumns({"end_ts": F.col("start_ts"), "day": F.floor(F.col("start_ts") / DAY_SECONDS)})
    in_days = _merged(moments, ["user_id", "day"], pause).drop("day", "_sitting")
    return _merged(in_days, ["user_id"], pause).select("user_id", "start_ts", "end_ts", "n_ratings", "n_tags")
