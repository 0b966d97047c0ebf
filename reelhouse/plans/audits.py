"""Audits of what a load keeps, drops and merges.

The load drops incomplete events and events that miss a lookup without a
word, keeps repeated events as separate facts, never checks the rating
scale, keeps the first title it sees, and reports group by title text.
These jobs make each of those visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.ratings import on_half_star_scale
from reelhouse.functions.text import is_missing_text
from reelhouse.operators.cleaning import explode_genres
from reelhouse.operators.joins import lookup_keys
from reelhouse.plans.model import tag_lookups
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.tables import Sources

def _n():
    """Row count of a group."""
    return F.count(F.lit(1))


def _clean_rating(df: DataFrame):
    return (
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("ts").isNotNull()
        & F.col("rating").isNotNull() & ~F.isnan("rating")
    )


def load_drop_report(sources: Sources, wh: Warehouse) -> DataFrame:
    """Events a full load drops, by source and reason, next to those it keeps.

    ``wh`` is the warehouse after a full load of ``sources``.  Each source is
    aggregated in a single pass with conditional counts.
    """
    spark = wh.spark
    catalogue = sources.movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    ratings = sources.ratings.withColumn("_clean", _clean_rating(sources.ratings))
    ratings = lookup_keys(ratings, catalogue, "movie_id", "left", wh.byte_size("dim_movie"))
    r = ratings.agg(
        F.count(F.when(~F.col("_clean"), 1)).alias("missing_value"),
        F.count(F.when(F.col("_clean") & F.col("_known").isNull(), 1)).alias("unknown_movie"),
    )
    clean_cond = (
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("ts").isNotNull()
        & ~is_missing_text("tag")
    )
    tags = sources.tags.withColumn("_clean", clean_cond)
    t = tag_lookups(tags, wh).agg(
        F.count(F.when(~F.col("_clean"), 1)).alias("missing_value"),
        F.count(F.when(F.col("_clean") & ~F.col("user_known"), 1)).alias("unknown_user"),
        F.count(F.when(F.col("_clean") & ~F.col("movie_known"), 1)).alias("unknown_movie"),
        F.count(F.when(F.col("_clean") & ~F.col("day_known"), 1)).alias("unknown_day"),
    )
    kept = spark.createDataFrame(
        [("ratings", "kept", wh.row_count("fact_rating")), ("tags", "kept", wh.row_count("fact_tag"))],
        "source string, reason string, n_rows bigint",
    )
    stack_r = r.select(F.expr(
        "stack(2, 'missing_value', missing_value, 'unknown_movie', unknown_movie) AS (reason, n_rows)"
    )).select(F.lit("ratings").alias("source"), "reason", F.col("n_rows").cast("bigint"))
    stack_t = t.select(F.expr(
        "stack(4, 'missing_value', missing_value, 'unknown_user', unknown_user, "
        "'unknown_movie', unknown_movie, 'unknown_day', unknown_day) AS (reason, n_rows)"
    )).select(F.lit("tags").alias("source"), "reason", F.col("n_rows").cast("bigint"))
    return stack_r.unionByName(stack_t).unionByName(kept)


def unresolved_tags(clean_tags: DataFrame, wh: Warehouse) -> DataFrame:
    """Clean tag events a load would drop, with the lookups each one failed."""
    flagged = tag_lookups(clean_tags, wh).where(~F.col("kept"))
    reasons = F.filter(
        F.array(
            F.when(~F.col("day_known"), F.lit("unknown_day")),
            F.when(~F.col("movie_known"), F.lit("unknown_movie")),
            F.when(~F.col("user_known"), F.lit("unknown_user")),
        ),
        lambda x: x.isNotNull(),
    )
    return flagged.select(
        "user_id", "movie_id", "tag", "ts", "batch_no", "landed_at", reasons.alias("reasons")
    )


def write_quarantine(clean_tags: DataFrame, wh: Warehouse, path: str) -> DataFrame:
    """Write the unresolved tag events to a quarantine table at ``path`` and read it back."""
    unresolved_tags(clean_tags, wh).write.parquet(path)
    return wh.spark.read.parquet(path)


def catalogue_title_conflicts(filled_movies: DataFrame) -> DataFrame:
    """Movies delivered with two or more distinct titles: kept and latest title."""
    per_movie = filled_movies.groupBy("movie_id").agg(
        _n().alias("n_lines"),
        F.countDistinct("title").alias("n_titles"),
        F.min_by("title", "src_line").alias("kept_title"),
        F.max_by("title", "src_line").alias("latest_title"),
    )
    return per_movie.where(F.col("n_titles") >= 2)


def namesake_titles(dim_movie: DataFrame) -> DataFrame:
    """Titles held by two or more movies, with those movie ids ascending.

    Members are reduced to distinct (title, movie id) pairs before the ids
    of a title are gathered, so a title's list holds each movie once.
    """
    pairs = dim_movie.select("title", "movie_id").distinct()
    per_title = pairs.groupBy("title").agg(
        _n().alias("n_movies"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids")
    )
    return per_title.where(F.col("n_movies") >= 2)


def repeated_rating_rows(clean_ratings: DataFrame) -> DataFrame:
    """Rating events present more than once, and in how many deliveries."""
    per_event = clean_ratings.groupBy("user_id", "movie_id", "rating", "ts").agg(
        _n().alias("n_rows"), F.countDistinct("batch_no").alias("n_deliveries")
    )
    return per_event.where(F.col("n_rows") >= 2)


def rating_value_audit(clean_ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value, flagged on or off the half-star scale."""
    per_value = clean_ratings.groupBy("rating").agg(_n().alias("n_rows"))
    return per_value.withColumn("on_scale", on_half_star_scale("rating")).orderBy("rating")


def distinct_movie_genres(filled_movies: DataFrame) -> DataFrame:
    """Distinct (movie id, title, genre) triples after filling and splitting genres."""
    return explode_genres(filled_movies).select("movie_id", "title", "genre").distinct()


def delivery_quality_report(sources: Sources) -> DataFrame:
    """Per rating delivery: rows received, clean, and what a load would do with them.

    ``n_unknown_movie`` counts clean ratings whose movie had no catalogue
    line in that or an earlier delivery (an incremental load drops them),
    ``n_repeated`` clean ratings whose event arrived in an earlier delivery
    (the facts keep both), and ``n_late`` clean ratings older than the newest
    event of an earlier delivery.  Per-event and per-movie first deliveries
    are aggregates joined back on their keys, so a repeated event or a hot
    movie never gathers its rows in one task; the per-delivery cut-offs are
    one row per delivery.
    """
    event = ["user_id", "movie_id", "rating", "ts"]
    ratings = sources.ratings.withColumn("_clean", _clean_rating(sources.ratings))
    clean = ratings.where("_clean")
    first_seen = clean.groupBy(*event).agg(F.min("batch_no").alias("_first_batch"))
    catalogued = sources.movies.groupBy("movie_id").agg(F.min("batch_no").alias("_movie_batch"))
    # One row per delivery: the newest event of all earlier deliveries.
    before = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    earlier = clean.groupBy("batch_no").agg(F.max("ts").alias("_newest")).select(
        "batch_no", F.max("_newest").over(before).alias("_cutoff")
    )
    flagged = (
        ratings.join(first_seen, event, "left")
        .join(catalogued, "movie_id", "left")
        .join(F.broadcast(earlier), "batch_no", "left")
    )
    def clean_and(cond):
        return F.count(F.when(F.col("_clean") & cond, 1))

    return flagged.groupBy("batch_no").agg(
        _n().alias("n_rows"),
        F.count(F.when(F.col("_clean"), 1)).alias("n_clean"),
        clean_and(F.col("_movie_batch").isNull() | (F.col("_movie_batch") > F.col("batch_no")))
        .alias("n_unknown_movie"),
        clean_and(F.col("_first_batch") < F.col("batch_no")).alias("n_repeated"),
        clean_and(F.col("ts") < F.col("_cutoff")).alias("n_late"),
    ).orderBy("batch_no")
