"""Jobs over the delivered rows: scans, cleaning and catalogue audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.jobs.common import cleaned, sources
from reelhouse.operators import cleaning as ops
from reelhouse.plans import audits, history, model, sessions


def scan_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines as delivered, missing-value tokens nulled."""
    return sources(spark, tables_dir).movies


def scan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating events as delivered, NaN ratings nulled."""
    return sources(spark, tables_dir).ratings


def scan_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag events as delivered, missing-value tokens nulled."""
    return sources(spark, tables_dir).tags


def fill_missing_movie_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines with missing titles and genres labelled as unknown."""
    return cleaned(spark, tables_dir).movies.select("src_line", "movie_id", "title", "genres")


def drop_incomplete_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean ratings a load uses."""
    return cleaned(spark, tables_dir).ratings


def drop_incomplete_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean tags a load uses."""
    return cleaned(spark, tables_dir).tags


def explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per catalogue line and listed genre."""
    return ops.explode_genres(cleaned(spark, tables_dir).movies)


def genre_list_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, first and last piece of each line's genre list."""
    return ops.genre_list_profile(cleaned(spark, tables_dir).movies)


def rating_calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC timestamp, day and calendar parts of each distinct rating time."""
    return ops.rating_calendar_parts(cleaned(spark, tables_dir).ratings)


def distinct_movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (movie id, title, genre) triples of the catalogue."""
    return audits.distinct_movie_genres(cleaned(spark, tables_dir).movies)


def catalogue_title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies delivered under several titles, with the kept and the latest one."""
    return audits.catalogue_title_conflicts(cleaned(spark, tables_dir).movies)


def namesake_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles shared by several movies of the movie dimension."""
    members = model.build_dim_movie(cleaned(spark, tables_dir).movies)
    return audits.namesake_titles(members)


def repeated_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rating events present more than once."""
    return audits.repeated_rating_rows(cleaned(spark, tables_dir).ratings)


def rating_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rating values checked against the half-star scale."""
    return audits.rating_value_audit(cleaned(spark, tables_dir).ratings)


def delivery_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating delivery: received, clean, unknown-movie, repeated and late rows."""
    return audits.delivery_quality_report(sources(spark, tables_dir))


def build_movie_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered version of each movie's title and genres, with its ratings."""
    rows = cleaned(spark, tables_dir)
    return history.movie_history(rows.movies, rows.ratings)


def tag_events_with_own_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tag events with the rating their user had last given the movie by then."""
    rows = cleaned(spark, tables_dir)
    return history.tags_with_own_rating(rows.tags, rows.ratings)


def rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ratings and tags grouped into sittings separated by pauses of over half an hour."""
    c = cleaned(spark, tables_dir)
    return sessions.rating_sessions(c.ratings, c.tags)
