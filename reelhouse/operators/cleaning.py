"""Cleaning of the delivered rows before they enter the warehouse.

Catalogue text is filled with a label, incomplete events are dropped, genre
lists are split and exploded, and epoch seconds become UTC calendar parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.genres import split_genres
from reelhouse.functions.text import MISSING_VALUE_TOKENS, is_missing_text
from reelhouse.functions.time import calendar_parts, epoch_to_timestamp, timestamp_to_date

UNKNOWN_LABEL = "Desconhecido"  # "unknown": the label shown for a missing title or genre


class MissingMovieIdError(ValueError):
    """A catalogue line has no movie id, so it cannot become a dimension member."""


def require_movie_ids(movies: DataFrame) -> None:
    """Fail before anything is written when a catalogue line lacks its movie id."""
    if movies.where(F.col("movie_id").isNull()).limit(1).count() > 0:
        raise MissingMovieIdError("a catalogue line has no movie_id; nothing was loaded")


def fill_missing_movie_fields(
    movies: DataFrame,
    label: str = UNKNOWN_LABEL,
    tokens: Sequence[str] = MISSING_VALUE_TOKENS,
) -> DataFrame:
    """Replace a missing title or genre list with ``label``.

    A line without a movie id makes the job fail when the rows are computed;
    loads call :func:`require_movie_ids` first so they fail before writing.
    """
    fill = {
        c: F.when(is_missing_text(c, tokens), F.lit(label)).otherwise(F.col(c))
        for c in ("title", "genres")
    }
    fill["movie_id"] = F.when(
        F.col("movie_id").isNull(), F.raise_error(F.lit("catalogue line without movie_id"))
    ).otherwise(F.col("movie_id"))
    return movies.withColumns(fill)


def drop_incomplete_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rating events whose ids, rating and time are present (NaN is missing)."""
    return ratings.where(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("rating").isNotNull()
        & ~F.isnan("rating")
    )


def drop_incomplete_tags(tags: DataFrame, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> DataFrame:
    """Keep tag events whose ids and time are present and whose text is not missing."""
    return tags.where(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("ts").isNotNull()
        & ~is_missing_text("tag", tokens)
    )


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per catalogue line and listed genre, with its 0-based position."""
    return movies.select(
        "src_line",
        "movie_id",
        "title",
        F.posexplode(split_genres("genres")).alias("position", "genre"),
    )


def genre_list_profile(movies: DataFrame) -> DataFrame:
    """Per catalogue line: number of genre pieces and the first and last piece."""
    pieces = split_genres("genres")
    return movies.select(
        "src_line",
        "movie_id",
        F.size(pieces).alias("n_genres"),
        pieces.getItem(0).alias("first_genre"),
        F.element_at(pieces, -1).alias("last_genre"),
    )


def with_event_date(events: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the UTC calendar day of the event time as ``date``."""
    return events.withColumn("date", timestamp_to_date(epoch_to_timestamp(ts)))


def rating_calendar_parts(clean_ratings: DataFrame) -> DataFrame:
    """Each distinct event time with its UTC timestamp, day and calendar parts."""
    times = clean_ratings.select("ts").distinct()
    times = times.withColumn("event_time", epoch_to_timestamp("ts"))
    times = times.withColumn("date", timestamp_to_date("event_time"))
    return calendar_parts(times, "date").select(
        "ts", "event_time", "date", "day", "month", "year", "quarter"
    )
