"""Scans of CSV deliveries: movies.csv, ratings.csv, tags.csv.

The files carry a header (``movieId,title,genres``,
``userId,movieId,rating,timestamp``, ``userId,movieId,tag,timestamp``).
Fields are read as text and bound by header name, a doubled quote inside a
quoted field is a literal quote, whole-field missing-value tokens become
nulls, and ids are cast through a decimal so ``"7.0"`` is the id 7.  Short
rows are padded with nulls rather than rejected.

``src_line`` numbers catalogue lines in file order: the row position is
captured at the scan, before any shuffle, and turned into dense numbers
with :func:`reelhouse.operators.keys.assign_keys`.  A catalogue file may
hold quoted newlines, and so may tags; both are read whole (``multiLine``).
Ratings are read line by line, so large files split across tasks.  Tag files
known to hold no newlines can be read that way too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.text import MISSING_VALUE_TOKENS, null_if_missing
from reelhouse.operators.keys import assign_keys
from reelhouse.sources.tables import Sources, conform


# Columns of each file, by the names in its header.
FILES = {
    "movies": {"movieId": "movie_id", "title": "title", "genres": "genres"},
    "ratings": {"userId": "user_id", "movieId": "movie_id", "rating": "rating", "timestamp": "ts"},
    "tags": {"userId": "user_id", "movieId": "movie_id", "tag": "tag", "timestamp": "ts"},
}


def _read(spark: SparkSession, path: str, multiline: bool, line_end: str | None = None) -> DataFrame:
    reader = spark.read.option("lineSep", line_end) if line_end else spark.read
    return (
        reader.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _text(name: str, tokens: Sequence[str]) -> Column:
    return null_if_missing(F.col(name), tokens)


def _id(name: str, tokens: Sequence[str]) -> Column:
    return _text(name, tokens).cast("decimal(38,6)").cast("long")


def scan_movies_csv(
    spark: SparkSession, path: str, batch_no: int = 1, multiline: bool = True,
    tokens: Sequence[str] = MISSING_VALUE_TOKENS, line_end: str | None = None,
) -> DataFrame:
    """Catalogue lines of a movies CSV, numbered in file order."""
    raw = _read(spark, path, multiline, line_end).select(
        _id("movieId", tokens).alias("movie_id"),
        _text("title", tokens).alias("title"),
        _text("genres", tokens).alias("genres"),
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    numbered = assign_keys(raw, "src_line", ["_file", "_pos"], start=1).frame
    return conform(numbered.withColumn("batch_no", F.lit(batch_no)), schemas.MOVIES)


def _events(spark: SparkSession, path: str, multiline: bool, batch_no: int, line_end: str | None = None) -> DataFrame:
    return _read(spark, path, multiline, line_end).withColumns({
        "batch_no": F.lit(batch_no),
        "landed_at": F.col("_metadata.file_modification_time"),
    })


def scan_ratings_csv(
    spark: SparkSession, path: str, batch_no: int = 1, multiline: bool = False,
    tokens: Sequence[str] = MISSING_VALUE_TOKENS,
) -> DataFrame:
    """Rating events of a ratings CSV; missing values and NaN become nulls."""
    raw = _events(spark, path, multiline, batch_no)
    rating = _text("rating", tokens).cast("double")
    return conform(raw.select(
        _id("userId", tokens).alias("user_id"),
        _id("movieId", tokens).alias("movie_id"),
        F.when(F.isnan(rating), F.lit(None).cast("double")).otherwise(rating).alias("rating"),
        _id("timestamp", tokens).alias("ts"),
        "batch_no", "landed_at",
    ), schemas.RATINGS)


def scan_tags_csv(
    spark: SparkSession, path: str, batch_no: int = 1, multiline: bool = True,
    tokens: Sequence[str] = MISSING_VALUE_TOKENS, line_end: str | None = None,
) -> DataFrame:
    """Tag events of a tags CSV; tag text is kept exactly as typed."""
    raw = _events(spark, path, multiline, batch_no, line_end)
    return conform(raw.select(
        _id("userId", tokens).alias("user_id"),
        _id("movieId", tokens).alias("movie_id"),
        _text("tag", tokens).alias("tag"),
        _id("timestamp", tokens).alias("ts"),
        "batch_no", "landed_at",
    ), schemas.TAGS)


def read_csv_sources(
    spark: SparkSession, folder: str, batch_no: int = 1, multiline_tags: bool = True, line_end: str | None = None
) -> Sources:
    """The three CSV files of one delivery folder.

    Without ``line_end`` the first line break found tells how lines end.  Where
    texts may hold other kinds of line breaks, it must be given.
    """
    root = folder.rstrip("/")
    return Sources(
        movies=scan_movies_csv(spark, f"{root}/movies.csv", batch_no, line_end=line_end),
        ratings=scan_ratings_csv(spark, f"{root}/ratings.csv", batch_no),
        tags=scan_tags_csv(spark, f"{root}/tags.csv", batch_no, multiline_tags, line_end=line_end),
    )


def write_csv_sources(sources: Sources, folder: str) -> None:
    """Write a delivery as movies.csv, ratings.csv and tags.csv, without altering any text.

    Each is a folder of files with a header, which the readers here take like one
    file; an empty table gives a header alone.  Catalogue lines keep their order.
    Lines end in a line feed, so read them back with ``line_end="\\n"``.  Null text
    becomes an empty field, which counts as missing too.
    """
    root = folder.rstrip("/")
    movies = sources.movies.repartitionByRange("src_line").sortWithinPartitions("src_line")
    for name, rows in (("movies", movies), ("ratings", sources.ratings), ("tags", sources.tags)):
        columns = [F.col(column).cast("string").alias(header) for header, column in FILES[name].items()]
        (rows.select(columns).write.option("header", True).option("quoteAll", True).option("escape", '"').option("lineSep", "\n")
         .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{root}/{name}.csv"))
