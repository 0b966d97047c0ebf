"""Scans of the delivered Parquet tables ``movies``, ``ratings`` and ``tags``.

Columns bind by name and are cast to the declared schema, so a delivery that
reorders columns or widens a type still loads.  Missing-value tokens in text
become nulls and NaN ratings become nulls; every row is kept as delivered.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.functions.text import MISSING_VALUE_TOKENS, null_if_missing


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_columns(df: DataFrame, mapping: dict[str, tuple[str, T.DataType]]) -> DataFrame:
    """Select source columns by name, renamed and cast: ``{source: (target, type)}``."""
    return df.select(*[F.col(src).cast(t).alias(dst) for src, (dst, t) in mapping.items()])


def normalize_movies(df: DataFrame, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> DataFrame:
    """Conform catalogue lines and null the missing-value tokens in title and genres."""
    df = conform(df, schemas.MOVIES)
    return df.withColumns({
        "title": null_if_missing("title", tokens),
        "genres": null_if_missing("genres", tokens),
    })


def normalize_ratings(df: DataFrame) -> DataFrame:
    """Conform rating events and null NaN ratings; works on batch and streaming frames."""
    df = conform(df, schemas.RATINGS)
    return df.withColumn(
        "rating", F.when(F.isnan("rating"), F.lit(None).cast("double")).otherwise(F.col("rating"))
    )


def normalize_tags(df: DataFrame, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> DataFrame:
    """Conform tag events and null missing-value tokens; other text kept byte for byte."""
    df = conform(df, schemas.TAGS)
    return df.withColumn("tag", null_if_missing("tag", tokens))


def scan_movies(
    spark: SparkSession, path: str, tokens: Sequence[str] = MISSING_VALUE_TOKENS
) -> DataFrame:
    """Catalogue lines with missing-value tokens in title and genres nulled."""
    return normalize_movies(spark.read.parquet(path), tokens)


def scan_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Rating events with NaN ratings nulled; repeats and off-scale values kept."""
    return normalize_ratings(spark.read.parquet(path))


def scan_tags(
    spark: SparkSession, path: str, tokens: Sequence[str] = MISSING_VALUE_TOKENS
) -> DataFrame:
    """Tag events with missing-value tokens nulled; other text kept byte for byte."""
    return normalize_tags(spark.read.parquet(path), tokens)


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table that the optimizer knows to be empty, so that joins and groupings of it cost no job."""
    return spark.range(0).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in schema.fields]).where(F.lit(False))


@dataclass(frozen=True)
class Sources:
    """The three scanned deliveries that a load consumes."""

    movies: DataFrame
    ratings: DataFrame
    tags: DataFrame

    def delivery(self, batch_no: int) -> Sources:
        """Only the rows of one numbered delivery."""
        keep = F.col("batch_no") == F.lit(batch_no)
        return Sources(self.movies.where(keep), self.ratings.where(keep), self.tags.where(keep))

    @staticmethod
    def only_movies(movies: DataFrame) -> Sources:
        """A catalogue delivery with no events."""
        spark = movies.sparkSession
        return Sources(movies, no_rows(spark, schemas.RATINGS), no_rows(spark, schemas.TAGS))

    @staticmethod
    def only_ratings(ratings: DataFrame) -> Sources:
        """Rating events with no catalogue lines or tags."""
        spark = ratings.sparkSession
        return Sources(no_rows(spark, schemas.MOVIES), ratings, no_rows(spark, schemas.TAGS))

    def delivery_numbers(self) -> list[int]:
        """The deliveries that brought rows to any of the three tables, in order."""
        numbers = [t.select("batch_no") for t in (self.movies, self.ratings, self.tags)]
        found = numbers[0].unionByName(numbers[1]).unionByName(numbers[2]).dropna().distinct()
        return sorted(r.batch_no for r in found.collect())

    def deliveries(self, up_to: int) -> Sources:
        """Rows of deliveries 1 to ``up_to``."""
        keep = F.col("batch_no") <= F.lit(up_to)
        return Sources(self.movies.where(keep), self.ratings.where(keep), self.tags.where(keep))


def read_sources(spark: SparkSession, tables_dir: str) -> Sources:
    """Scan ``movies``, ``ratings`` and ``tags`` Parquet tables in one folder."""
    root = tables_dir.rstrip("/")
    return Sources(
        movies=scan_movies(spark, f"{root}/movies.parquet"),
        ratings=scan_ratings(spark, f"{root}/ratings.parquet"),
        tags=scan_tags(spark, f"{root}/tags.parquet"),
    )
