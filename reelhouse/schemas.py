"""Schemas of the source tables and of the six warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Source deliveries as the warehouse loader receives them.
MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("src_line", T.LongType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
])

TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
])

DIM_USER = T.StructType([
    T.StructField("user_key", T.LongType()),
    T.StructField("user_id", T.LongType()),
])

DIM_MOVIE = T.StructType([
    T.StructField("movie_key", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
])

DIM_TAG = T.StructType([
    T.StructField("tag_key", T.LongType()),
    T.StructField("tag", T.StringType()),
])

FACT_RATING = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("date_key", T.LongType()),
    T.StructField("user_key", T.LongType()),
    T.StructField("movie_key", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])

FACT_TAG = T.StructType([
    T.StructField("tagging_id", T.LongType()),
    T.StructField("user_key", T.LongType()),
    T.StructField("movie_key", T.LongType()),
    T.StructField("date_key", T.LongType()),
    T.StructField("tag_key", T.LongType()),
])


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its schema, surrogate key and natural key."""

    name: str
    schema: T.StructType
    primary_key: str
    natural_key: tuple[str, ...] = ()

    @property
    def is_fact(self) -> bool:
        return self.name.startswith("fact_")


@dataclass(frozen=True)
class ForeignKey:
    """A fact column that references a dimension's surrogate key."""

    fact: str
    column: str
    dimension: str


DIMENSIONS = (
    TableSpec("dim_movie", DIM_MOVIE, "movie_key", ("movie_id", "genre")),
    TableSpec("dim_user", DIM_USER, "user_key", ("user_id",)),
    TableSpec("dim_tag", DIM_TAG, "tag_key", ("tag",)),
    TableSpec("dim_date", DIM_DATE, "date_key", ("date",)),
)
FACTS = (
    TableSpec("fact_rating", FACT_RATING, "rating_id"),
    TableSpec("fact_tag", FACT_TAG, "tagging_id"),
)
TABLES = {spec.name: spec for spec in DIMENSIONS + FACTS}
TABLE_ORDER = tuple(spec.name for spec in DIMENSIONS + FACTS)

FOREIGN_KEYS = (
    ForeignKey("fact_rating", "date_key", "dim_date"),
    ForeignKey("fact_rating", "user_key", "dim_user"),
    ForeignKey("fact_rating", "movie_key", "dim_movie"),
    ForeignKey("fact_tag", "user_key", "dim_user"),
    ForeignKey("fact_tag", "movie_key", "dim_movie"),
    ForeignKey("fact_tag", "date_key", "dim_date"),
    ForeignKey("fact_tag", "tag_key", "dim_tag"),
)
