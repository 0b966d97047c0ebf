"""Rows of the four dimensions and two facts, before surrogate keys.

Dimension builders return candidate members (natural key plus attributes);
the sinks add keys and skip members already stored.  Fact builders resolve
events against the stored dimensions through key lookups whose broadcast
side is bounded by the dimension's size recorded in the commit log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.time import calendar_parts
from reelhouse.operators.cleaning import (
    drop_incomplete_ratings,
    drop_incomplete_tags,
    explode_genres,
    fill_missing_movie_fields,
    with_event_date,
)
from reelhouse.operators.joins import frequent_keys, lookup_keys
from reelhouse.operators.keys import keep_resolved
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.tables import Sources

# Columns that order new dim_movie members, and thereby their keys: a
# movie's genres get increasing keys in order of first appearance.
MOVIE_MEMBER_ORDER = ["movie_id", "first_src_line", "first_position"]


@dataclass(frozen=True)
class Clean:
    """Cleaned deliveries: filled catalogue, complete ratings and tags."""

    movies: DataFrame
    ratings: DataFrame
    tags: DataFrame


def clean(sources: Sources) -> Clean:
    return Clean(
        movies=fill_missing_movie_fields(sources.movies),
        ratings=drop_incomplete_ratings(sources.ratings),
        tags=drop_incomplete_tags(sources.tags),
    )


def movie_genre_members(filled_movies: DataFrame) -> DataFrame:
    """One row per (movie_id, genre) with the line where it first appears.

    ``title`` is the title of that first line: a later line with a corrected
    title never changes it, but a later line listing a new genre brings its
    own title for that genre.
    """
    first = F.min(F.struct("src_line", "position", "title")).alias("first")
    return (
        explode_genres(filled_movies)
        .groupBy("movie_id", "genre")
        .agg(first)
        .select(
            "movie_id",
            F.col("first.title").alias("title"),
            "genre",
            F.col("first.src_line").alias("first_src_line"),
            F.col("first.position").alias("first_position"),
        )
    )


def build_dim_movie(filled_movies: DataFrame) -> DataFrame:
    """Candidate dim_movie members: movie_id, title, genre (plus ordering columns)."""
    return movie_genre_members(filled_movies)


def build_dim_user(clean_ratings: DataFrame) -> DataFrame:
    """Distinct users of clean ratings, whether or not their movies are known."""
    return clean_ratings.select("user_id").distinct()


def build_dim_tag(clean_tags: DataFrame) -> DataFrame:
    """Distinct exact tag texts of clean tags, even if their events are dropped later."""
    return clean_tags.select("tag").distinct()


def build_dim_date(clean_ratings: DataFrame) -> DataFrame:
    """Distinct UTC days of clean ratings with their calendar parts."""
    days = with_event_date(clean_ratings.select("ts")).select("date").distinct()
    return calendar_parts(days, "date")


def rating_genre_keys(dim_movie: DataFrame) -> DataFrame:
    """(movie_id, movie_key) of the one dim_movie row per movie that its facts point at.

    Keys of a movie's genre rows grow with the genre's first appearance, so
    the largest key is the genre listed last.  A plain ``max`` of a long
    keeps this a hash aggregate.
    """
    return dim_movie.groupBy("movie_id").agg(F.max("movie_key").alias("movie_key"))


def last_genre_key_per_movie(dim_movie: DataFrame, byte_bound: int | None = None) -> DataFrame:
    """Each movie's rating genre row: movie_id, movie_key, genre and title."""
    rows = dim_movie.select("movie_key", "genre", "title")
    return lookup_keys(rating_genre_keys(dim_movie), rows, "movie_key", "inner", byte_bound).select(
        "movie_id", "movie_key", "genre", "title"
    )


def movie_key_map(wh: Warehouse) -> DataFrame:
    """(movie_id, movie_key) of each movie's rating genre row."""
    return rating_genre_keys(wh.table("dim_movie"))


def _frequent(events: DataFrame, wh: Warehouse) -> dict[str, list]:
    """Frequent keys of all lookups of the events, found before the first one."""
    dimensions = {"user_id": "dim_user", "movie_id": "dim_movie", "date": "dim_date", "tag": "dim_tag"}
    return frequent_keys(events, {c: wh.lookup_size(name) for c, name in dimensions.items() if c in events.columns})


def resolve_ratings(clean_ratings: DataFrame, wh: Warehouse) -> DataFrame:
    """Clean ratings with date, user and movie keys; unknown movies dropped."""
    events = with_event_date(clean_ratings.select("user_id", "movie_id", "rating", "ts"))
    frequent = _frequent(events, wh)
    dates = wh.table("dim_date").select("date", "date_key")
    users = wh.table("dim_user").select("user_id", "user_key")
    movies = movie_key_map(wh)
    resolved = lookup_keys(events, dates, "date", "left", wh.byte_size("dim_date"), frequent=frequent)
    resolved = lookup_keys(resolved, users, "user_id", "left", wh.byte_size("dim_user"), frequent=frequent)
    resolved = lookup_keys(resolved, movies, "movie_id", "left", wh.lookup_size("dim_movie"), frequent=frequent)
    # Catalyst turns each left lookup followed by this filter into an inner join.
    resolved = keep_resolved(resolved, ["date_key", "user_key", "movie_key"])
    return resolved.select("date_key", "user_key", "movie_key", "rating")


def tag_lookups(clean_tags: DataFrame, wh: Warehouse) -> DataFrame:
    """Clean tags with each of the four keys looked up independently.

    Adds ``user_key``, ``movie_key``, ``date_key``, ``tag_key`` (null on a
    miss) and the flags ``user_known``, ``movie_known``, ``day_known``,
    ``tag_known`` and ``kept``.
    """
    events = with_event_date(clean_tags)
    frequent = _frequent(events, wh)
    users = wh.table("dim_user").select("user_id", "user_key")
    movies = movie_key_map(wh)
    dates = wh.table("dim_date").select("date", "date_key")
    tags = wh.table("dim_tag").select("tag", "tag_key")
    out = lookup_keys(events, users, "user_id", "left", wh.byte_size("dim_user"), frequent=frequent)
    out = lookup_keys(out, movies, "movie_id", "left", wh.lookup_size("dim_movie"), frequent=frequent)
    out = lookup_keys(out, dates, "date", "left", wh.byte_size("dim_date"), frequent=frequent)
    out = lookup_keys(out, tags, "tag", "left", wh.byte_size("dim_tag"), frequent=frequent)
    flags = {
        "user_known": F.col("user_key").isNotNull(),
        "movie_known": F.col("movie_key").isNotNull(),
        "day_known": F.col("date_key").isNotNull(),
        "tag_known": F.col("tag_key").isNotNull(),
    }
    out = out.withColumns(flags)
    return out.withColumn(
        "kept", F.col("user_known") & F.col("movie_known") & F.col("day_known") & F.col("tag_known")
    )


def resolve_tags(clean_tags: DataFrame, wh: Warehouse) -> DataFrame:
    """Clean tags that resolve on user, movie, day and tag, with their keys."""
    events = with_event_date(clean_tags.select("user_id", "movie_id", "tag", "ts"))
    frequent = _frequent(events, wh)
    users = wh.table("dim_user").select("user_id", "user_key")
    movies = movie_key_map(wh)
    dates = wh.table("dim_date").select("date", "date_key")
    tags = wh.table("dim_tag").select("tag", "tag_key")
    out = lookup_keys(events, users, "user_id", "left", wh.byte_size("dim_user"), frequent=frequent)
    out = lookup_keys(out, movies, "movie_id", "left", wh.lookup_size("dim_movie"), frequent=frequent)
    out = lookup_keys(out, dates, "date", "left", wh.byte_size("dim_date"), frequent=frequent)
    out = lookup_keys(out, tags, "tag", "left", wh.byte_size("dim_tag"), frequent=frequent)
    out = keep_resolved(out, ["user_key", "movie_key", "date_key", "tag_key"])
    return out.select("user_key", "movie_key", "date_key", "tag_key")
