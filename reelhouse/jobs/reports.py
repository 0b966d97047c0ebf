"""Report jobs over the warehouse after a full load of the source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.jobs.common import loaded_warehouse
from reelhouse.plans import audience, audience_size, bursts
from reelhouse.plans import reports as r
from reelhouse.session import scratch_path


def top_rated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.top_rated_titles(loaded_warehouse(spark, tables_dir))


def most_rated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.most_rated_titles(loaded_warehouse(spark, tables_dir))


def genre_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.genre_popularity(loaded_warehouse(spark, tables_dir))


def genre_average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.genre_average_rating(loaded_warehouse(spark, tables_dir))


def ratings_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.ratings_per_year(loaded_warehouse(spark, tables_dir))


def busiest_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.busiest_years(loaded_warehouse(spark, tables_dir))


def popularity_vs_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.popularity_vs_rating(loaded_warehouse(spark, tables_dir))


def popular_low_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.popular_low_rated(loaded_warehouse(spark, tables_dir))


def most_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.most_active_users(loaded_warehouse(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.rating_distribution(loaded_warehouse(spark, tables_dir))


def top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.top_tags(loaded_warehouse(spark, tables_dir))


def tag_average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.tag_average_rating(loaded_warehouse(spark, tables_dir))


def ratings_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.ratings_enriched(loaded_warehouse(spark, tables_dir))


def ratings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.ratings_per_day(loaded_warehouse(spark, tables_dir))


def top_rating_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.top_rating_days(loaded_warehouse(spark, tables_dir))


def ratings_per_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.ratings_per_quarter(loaded_warehouse(spark, tables_dir))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.movie_rating_stats(loaded_warehouse(spark, tables_dir))


def user_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.user_rating_summary(loaded_warehouse(spark, tables_dir))


def user_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.user_genre_profile(loaded_warehouse(spark, tables_dir))


def genre_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.genre_year_trend(loaded_warehouse(spark, tables_dir))


def rating_distribution_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.rating_distribution_per_genre(loaded_warehouse(spark, tables_dir))


def tag_usage_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.tag_usage_per_year(loaded_warehouse(spark, tables_dir))


def most_tagged_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.most_tagged_movies(loaded_warehouse(spark, tables_dir))


def movie_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.movie_pair_counts(loaded_warehouse(spark, tables_dir))


def ratings_per_listed_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.ratings_per_listed_genre(loaded_warehouse(spark, tables_dir))


def popularity_rating_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.popularity_rating_correlation(loaded_warehouse(spark, tables_dir))


def user_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.user_cohort_retention(loaded_warehouse(spark, tables_dir))


def approx_median_rating_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.approx_median_rating_per_title(loaded_warehouse(spark, tables_dir))


def approx_rating_quartiles_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.approx_rating_quartiles_per_genre(loaded_warehouse(spark, tables_dir))


def approx_raters_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.approx_raters_per_year(loaded_warehouse(spark, tables_dir))


def approx_taggers_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.approx_taggers_per_tag(loaded_warehouse(spark, tables_dir))


def shared_audience_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of often-rated movies whose raters are largely the same people."""
    return audience.shared_audiences(audience.audiences(loaded_warehouse(spark, tables_dir)))


def raters_in_any_period(spark: SparkSession, tables_dir: str, periods: DataFrame | None = None) -> DataFrame:
    """Estimated distinct raters of each period, by default of all runs of calendar years, from stored daily summaries."""
    path = scratch_path(spark, "daily-raters")
    audience_size.daily_raters(loaded_warehouse(spark, tables_dir)).write.parquet(path)
    summaries = spark.read.parquet(path)
    return audience_size.raters_in_periods(summaries, audience_size.calendar_years(summaries) if periods is None else periods)


def rating_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period in which each movie drew far more of all ratings than usual."""
    return bursts.rating_bursts(loaded_warehouse(spark, tables_dir))
