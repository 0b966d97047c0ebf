"""What was known at a given time: catalogue versions and a tagger's own ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def movie_history(filled_movies: DataFrame, clean_ratings: DataFrame) -> DataFrame:
    """Every delivered version of a movie's title and genres, with the ratings that came in under it.

    The last line of a delivery counts.  A version lasts until a delivery
    brings another title or genre list; a return to an earlier text is a new
    version.  Ratings delivered before a movie's first line belong to none.
    """
    in_order = Window.partitionBy("movie_id").orderBy("batch_no")
    delivered = filled_movies.groupBy("movie_id", "batch_no").agg(
        F.max(F.struct("src_line", "title", "genres")).alias("last")
    ).select("movie_id", "batch_no", "last.title", "last.genres")
    text = F.struct("title", "genres")
    changed = delivered.withColumn("same", text.eqNullSafe(F.lag(text).over(in_order))).where(~F.col("same"))
    versions = changed.select(
        "movie_id", F.row_number().over(in_order).alias("version"), "title", "genres",
        F.col("batch_no").alias("from_batch"), (F.lead("batch_no").over(in_order) - 1).alias("to_batch"),
    )
    # Ratings are counted per delivery first, so a movie joins a handful of rows.
    received = clean_ratings.groupBy("movie_id", "batch_no").agg(F.count("*").alias("n"))
    under = (F.col("v.movie_id") == F.col("r.movie_id")) & (F.col("batch_no") >= F.col("from_batch")) & (
        F.col("to_batch").isNull() | (F.col("batch_no") <= F.col("to_batch")))
    return versions.alias("v").join(received.alias("r"), under, "left").groupBy(
        "v.movie_id", "version", "title", "genres", "from_batch", "to_batch"
    ).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"))


def tags_with_own_rating(clean_tags: DataFrame, clean_ratings: DataFrame) -> DataFrame:
    """Each tag event with the rating its user had last given the movie by then, or null.

    Of several ratings at the same second the highest counts.  Both kinds of
    events are put in one time line per user and movie, so repeated ratings
    never multiply tags and the data is shuffled once.
    """
    tags = clean_tags.select("user_id", "movie_id", "ts", F.lit(True).alias("is_tag"), "tag")
    ratings = clean_ratings.select("user_id", "movie_id", "ts", F.lit(False).alias("is_tag"), "rating")
    so_far = (Window.partitionBy("user_id", "movie_id").orderBy("ts", "is_tag", "rating")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = tags.unionByName(ratings, allowMissingColumns=True).withColumn(
        "own_rating", F.last("rating", ignorenulls=True).over(so_far))
    return events.where("is_tag").select("user_id", "movie_id", "tag", "ts", "own_rating")
