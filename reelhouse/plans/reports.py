"""Reports over a loaded warehouse.

Fact rows are aggregated on their surrogate keys *before* they meet a
dimension, so every join after the first aggregate is between tables the
size of a dimension, and a heavily rated movie or heavy rater collapses in
the map-side partial aggregate instead of flooding one task.  Means are
formed as sum / count of those partial aggregates.

Twelve standard reports answer the questions a ratings warehouse is built
for; the others break the same facts down further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhouse.operators.aggregates import order_by, top_k
from reelhouse.operators.joins import bounded_broadcast, lookup_keys, star_join
from reelhouse.plans.model import last_genre_key_per_movie
from reelhouse.plans.warehouse import Warehouse

def _n():
    """Row count of a group."""
    return F.count(F.lit(1))


def _dim(wh: Warehouse, name: str, *cols: str) -> DataFrame:
    return bounded_broadcast(wh.table(name).select(*cols), wh.byte_size(name))


def _ratings_by_movie_key(wh: Warehouse, *extra: str) -> DataFrame:
    """fact_rating pre-aggregated per movie_key (and extra keys): n, sum."""
    return wh.table("fact_rating").groupBy("movie_key", *extra).agg(
        _n().alias("n"), F.sum("rating").alias("s")
    )


def _with_mean(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("_s")).withColumn(
        "avg_rating", F.col("_s") / F.col("n_ratings")
    ).drop("_s")


def title_summary(wh: Warehouse) -> DataFrame:
    """Rating count and mean per exact title of the dim_movie row each fact points at."""
    per_key = _ratings_by_movie_key(wh)
    titled = per_key.join(_dim(wh, "dim_movie", "movie_key", "title"), "movie_key")
    return _with_mean(titled, ["title"])


def genre_summary(wh: Warehouse) -> DataFrame:
    """Rating count and mean per genre; each rating under its movie's rating genre."""
    per_key = _ratings_by_movie_key(wh)
    genred = per_key.join(_dim(wh, "dim_movie", "movie_key", "genre"), "movie_key")
    return _with_mean(genred, ["genre"])


def year_counts(wh: Warehouse) -> DataFrame:
    per_day = wh.table("fact_rating").groupBy("date_key").agg(_n().alias("n"))
    dated = per_day.join(_dim(wh, "dim_date", "date_key", "year"), "date_key")
    return dated.groupBy("year").agg(F.sum("n").alias("n_ratings"))


# ------------------------------------------------------------------ standard
def top_rated_titles(wh: Warehouse, count_above: int = 50, k: int = 10) -> DataFrame:
    """Best mean rating among titles with more than ``count_above`` ratings."""
    s = title_summary(wh).where(F.col("n_ratings") > count_above)
    return top_k(s.select("title", "avg_rating"), "avg_rating", "title", k)


def most_rated_titles(wh: Warehouse, k: int = 10) -> DataFrame:
    """Titles with the most ratings."""
    return top_k(title_summary(wh).select("title", "n_ratings"), "n_ratings", "title", k)


def genre_popularity(wh: Warehouse) -> DataFrame:
    """Ratings per genre, most rated first."""
    return order_by(genre_summary(wh).select("genre", "n_ratings"), "n_ratings", "genre")


def genre_average_rating(wh: Warehouse) -> DataFrame:
    """Mean rating per genre, best first."""
    return order_by(genre_summary(wh).select("genre", "avg_rating"), "avg_rating", "genre")


def ratings_per_year(wh: Warehouse) -> DataFrame:
    """Yearly rating volume in time order; years without ratings are absent."""
    return order_by(year_counts(wh), None, "year")


def busiest_years(wh: Warehouse) -> DataFrame:
    """The yearly counts, busiest first, with no cut."""
    return order_by(year_counts(wh), "n_ratings", "year")


def popularity_vs_rating(wh: Warehouse, count_above: int = 50) -> DataFrame:
    """Count and mean of every title with more than ``count_above`` ratings."""
    s = title_summary(wh).where(F.col("n_ratings") > count_above)
    return order_by(s.select("title", "n_ratings", "avg_rating"), "n_ratings", "title")


def popular_low_rated(wh: Warehouse, count_above: int = 50, avg_below: float = 3.0) -> DataFrame:
    """Popular titles whose mean rating is strictly below ``avg_below``."""
    s = title_summary(wh).where((F.col("n_ratings") > count_above) & (F.col("avg_rating") < avg_below))
    return order_by(s.select("title", "n_ratings", "avg_rating"), "n_ratings", "title")


def most_active_users(wh: Warehouse, k: int = 10) -> DataFrame:
    """Users with the most ratings, by source user id."""
    per_user = wh.table("fact_rating").groupBy("user_key").agg(_n().alias("n_ratings"))
    users = per_user.join(_dim(wh, "dim_user", "user_key", "user_id"), "user_key")
    return top_k(users.select("user_id", "n_ratings"), "n_ratings", "user_id", k)


def rating_distribution(wh: Warehouse) -> DataFrame:
    """Ratings per exact rating value, in value order."""
    dist = wh.table("fact_rating").groupBy("rating").agg(_n().alias("n_ratings"))
    return order_by(dist, None, "rating")


def tag_counts(wh: Warehouse) -> DataFrame:
    per_key = wh.table("fact_tag").groupBy("tag_key").agg(_n().alias("n_uses"))
    return per_key.join(_dim(wh, "dim_tag", "tag_key", "tag"), "tag_key").select("tag", "n_uses")


def top_tags(wh: Warehouse, k: int = 10) -> DataFrame:
    """Most applied tags, counting tag events."""
    return top_k(tag_counts(wh), "n_uses", "tag", k)


def tag_average_rating(wh: Warehouse) -> DataFrame:
    """Mean rating over all (tag event, rating of the same movie) pairs, per tag.

    With ``w`` events of a tag on a movie whose ratings sum to ``s`` over
    ``c`` rows, the mean over the pairs is ``sum(w * s) / sum(w * c)``.  Both
    facts are aggregated per movie key first, so the join is between two
    aggregates rather than the many-to-many pairs themselves.
    """
    w = wh.table("fact_tag").groupBy("tag_key", "movie_key").agg(_n().alias("w"))
    r = _ratings_by_movie_key(wh)
    pairs = w.join(r, "movie_key")
    per_tag = pairs.groupBy("tag_key").agg(
        (F.sum(F.col("w") * F.col("s")) / F.sum(F.col("w") * F.col("n"))).alias("avg_rating")
    )
    named = per_tag.join(_dim(wh, "dim_tag", "tag_key", "tag"), "tag_key")
    return order_by(named.select("tag", "avg_rating"), "avg_rating", "tag")


STANDARD_REPORTS = {
    "top_rated_titles": top_rated_titles,
    "most_rated_titles": most_rated_titles,
    "genre_popularity": genre_popularity,
    "genre_average_rating": genre_average_rating,
    "ratings_per_year": ratings_per_year,
    "busiest_years": busiest_years,
    "popularity_vs_rating": popularity_vs_rating,
    "popular_low_rated": popular_low_rated,
    "most_active_users": most_active_users,
    "rating_distribution": rating_distribution,
    "top_tags": top_tags,
    "tag_average_rating": tag_average_rating,
}


def write_standard_reports(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write each standard report to ``out_dir/<report>`` and count its rows.

    Each report is written once and counted from what was written, so the
    counts describe the folders exactly.
    """
    rows = []
    for name, report in STANDARD_REPORTS.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        report(wh).write.parquet(path)
        rows.append((name, wh.spark.read.parquet(path).count()))
    return wh.spark.createDataFrame(rows, "report_name string, row_count bigint")


# ------------------------------------------------------------------ breakdowns
def ratings_enriched(wh: Warehouse) -> DataFrame:
    """One wide row per stored rating with its user, movie and date attributes."""
    fact = wh.table("fact_rating")
    out = star_join(fact, wh.table("dim_user").select("user_key", "user_id"), "user_key",
                    wh.byte_size("dim_user"))
    out = star_join(out, wh.table("dim_movie").select("movie_key", "movie_id", "title", "genre"),
                    "movie_key", wh.byte_size("dim_movie"))
    out = star_join(out, wh.table("dim_date").select("date_key", "date", "year", "quarter"),
                    "date_key", wh.byte_size("dim_date"))
    return out.select("user_id", "movie_id", "title", "genre", "date", "year", "quarter", "rating")


def ratings_per_day(wh: Warehouse) -> DataFrame:
    """Stored ratings per UTC day, in date order."""
    per_key = wh.table("fact_rating").groupBy("date_key").agg(_n().alias("n_ratings"))
    dated = per_key.join(_dim(wh, "dim_date", "date_key", "date"), "date_key")
    return order_by(dated.select("date", "n_ratings"), None, "date")


def top_rating_days(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` days with the most stored ratings."""
    return top_k(ratings_per_day(wh), "n_ratings", "date", k)


def ratings_per_quarter(wh: Warehouse) -> DataFrame:
    """Rating volume per year and quarter, in time order."""
    per_key = wh.table("fact_rating").groupBy("date_key").agg(_n().alias("n"))
    dated = per_key.join(_dim(wh, "dim_date", "date_key", "year", "quarter"), "date_key")
    out = dated.groupBy("year", "quarter").agg(F.sum("n").alias("n_ratings"))
    return order_by(out, None, ["year", "quarter"])


def movie_rating_stats(wh: Warehouse) -> DataFrame:
    """Per source movie id: count, distinct raters, mean, minimum and maximum."""
    per_key_user = wh.table("fact_rating").groupBy("movie_key", "user_key").agg(
        _n().alias("n"), F.sum("rating").alias("s"),
        F.min("rating").alias("lo"), F.max("rating").alias("hi"),
    )
    movies = per_key_user.join(_dim(wh, "dim_movie", "movie_key", "movie_id"), "movie_key")
    out = movies.groupBy("movie_id").agg(
        F.sum("n").alias("n_ratings"),
        F.countDistinct("user_key").alias("n_users"),
        F.sum("s").alias("_s"),
        F.min("lo").alias("min_rating"),
        F.max("hi").alias("max_rating"),
    )
    return out.select(
        "movie_id", "n_ratings", "n_users", (F.col("_s") / F.col("n_ratings")).alias("avg_rating"),
        "min_rating", "max_rating",
    )


def user_rating_summary(wh: Warehouse, count_above: int = 50, avg_below: float = 3.0) -> DataFrame:
    """Per user: count and mean, flagging heavy raters with a low mean."""
    per_key = wh.table("fact_rating").groupBy("user_key").agg(
        _n().alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    users = per_key.join(_dim(wh, "dim_user", "user_key", "user_id"), "user_key")
    return users.select(
        "user_id", "n_ratings", "avg_rating",
        ((F.col("n_ratings") > count_above) & (F.col("avg_rating") < avg_below)).alias("flagged"),
    )


def user_genre_profile(wh: Warehouse) -> DataFrame:
    """Per user and rating genre: count and mean.

    Users seldom rate a movie twice, so ratings are grouped only once their genre is known.
    """
    ratings = wh.table("fact_rating").select("user_key", "movie_key", F.lit(1).alias("n"), F.col("rating").alias("s"))
    genres = wh.table("dim_movie").select("movie_key", "genre")
    genred = star_join(ratings, genres, "movie_key", wh.byte_size("dim_movie"))
    per_user = _with_mean(genred, ["user_key", "genre"])
    named = per_user.join(_dim(wh, "dim_user", "user_key", "user_id"), "user_key")
    return named.select("user_id", "genre", "n_ratings", "avg_rating")


def genre_year_trend(wh: Warehouse) -> DataFrame:
    """Per rating genre and UTC year: count and mean."""
    per_key = _ratings_by_movie_key(wh, "date_key")
    out = per_key.join(_dim(wh, "dim_movie", "movie_key", "genre"), "movie_key")
    out = out.join(_dim(wh, "dim_date", "date_key", "year"), "date_key")
    return order_by(_with_mean(out, ["genre", "year"]), None, ["genre", "year"])


def rating_distribution_per_genre(wh: Warehouse) -> DataFrame:
    """Ratings per exact value within each rating genre."""
    per_key = wh.table("fact_rating").groupBy("movie_key", "rating").agg(_n().alias("n"))
    out = per_key.join(_dim(wh, "dim_movie", "movie_key", "genre"), "movie_key")
    out = out.groupBy("genre", "rating").agg(F.sum("n").alias("n_ratings"))
    return order_by(out, None, ["genre", "rating"])


def tag_usage_per_year(wh: Warehouse) -> DataFrame:
    """Stored tag events per exact tag text and UTC year."""
    per_key = wh.table("fact_tag").groupBy("tag_key", "date_key").agg(_n().alias("n"))
    out = per_key.join(_dim(wh, "dim_date", "date_key", "year"), "date_key")
    out = out.groupBy("tag_key", "year").agg(F.sum("n").alias("n_uses"))
    out = out.join(_dim(wh, "dim_tag", "tag_key", "tag"), "tag_key")
    return order_by(out.select("tag", "year", "n_uses"), None, ["tag", "year"])


def most_tagged_movies(wh: Warehouse, k: int = 10) -> DataFrame:
    """Movies with the most stored tag events, with their number of distinct tags."""
    per_key = wh.table("fact_tag").groupBy("movie_key", "tag_key").agg(_n().alias("n"))
    ids = per_key.join(_dim(wh, "dim_movie", "movie_key", "movie_id"), "movie_key")
    per_movie = ids.groupBy("movie_id").agg(
        F.sum("n").alias("n_tag_events"), F.countDistinct("tag_key").alias("n_distinct_tags")
    )
    titles = last_genre_key_per_movie(wh.table("dim_movie"), wh.byte_size("dim_movie")).select("movie_id", "title")
    named = lookup_keys(per_movie, titles, "movie_id", "left", wh.byte_size("dim_movie"))
    ranked = top_k(named.select("movie_id", "title", "n_tag_events", "n_distinct_tags"),
                   "n_tag_events", "movie_id", k)
    return ranked


def movie_pair_counts(wh: Warehouse) -> DataFrame:
    """Per movie: tag events, ratings and the pairs their join on the movie key yields."""
    t = wh.table("fact_tag").groupBy("movie_key").agg(_n().alias("t"))
    r = wh.table("fact_rating").groupBy("movie_key").agg(_n().alias("r"))
    both = t.join(r, "movie_key").join(_dim(wh, "dim_movie", "movie_key", "movie_id"), "movie_key")
    return both.groupBy("movie_id").agg(
        F.sum("t").alias("n_tag_events"),
        F.sum("r").alias("n_ratings"),
        F.sum(F.col("t") * F.col("r")).alias("n_pairs"),
    )


def ratings_per_listed_genre(wh: Warehouse) -> DataFrame:
    """Count and mean per genre, each rating counted under every genre its movie lists."""
    movies = _dim(wh, "dim_movie", "movie_key", "movie_id")
    per_movie = _ratings_by_movie_key(wh).join(movies, "movie_key").groupBy("movie_id").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s")
    )
    listed = per_movie.join(_dim(wh, "dim_movie", "movie_id", "genre"), "movie_id")
    return order_by(_with_mean(listed, ["genre"]), "n_ratings", "genre")


def popularity_rating_correlation(wh: Warehouse, count_above: int = 50) -> DataFrame:
    """Pearson correlation of rating count and mean over titles with more than ``count_above`` ratings.

    Null when all titles agree in one of the two, or fewer than two take part.
    """
    titles = title_summary(wh).where(F.col("n_ratings") > count_above)
    sums = titles.agg(
        _n().alias("n_titles"), F.covar_pop("n_ratings", "avg_rating").alias("together"),
        F.stddev_pop("n_ratings").alias("x"), F.stddev_pop("avg_rating").alias("y"),
    )
    defined = (F.col("x") > 0) & (F.col("y") > 0)
    return sums.select("n_titles", F.when(defined, F.col("together") / F.col("x") / F.col("y")).alias("correlation"))


def user_cohort_retention(wh: Warehouse) -> DataFrame:
    """For users grouped by the year of their first rating: who still rates in each later year."""
    dated = star_join(wh.table("fact_rating").select("user_key", "date_key"),
                      wh.table("dim_date").select("date_key", "year"), "date_key", wh.byte_size("dim_date"))
    active = dated.groupBy("user_key", "year").agg(_n().alias("n"))
    first_year = F.min("year").over(Window.partitionBy("user_key"))
    per_year = active.withColumn("first_year", first_year).groupBy("first_year", "year").agg(
        _n().alias("n_users"), F.sum("n").alias("n_ratings")
    )
    # Everyone in a group rated in its first year, which therefore has its full size.
    members = F.max("n_users").over(Window.partitionBy("first_year"))
    return order_by(per_year.withColumn("share", F.col("n_users") / members), None, ["first_year", "year"])


# ------------------------------------------------------------- approximate
def approx_median_rating_per_title(wh: Warehouse, count_above: int = 50,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median rating of every title with more than ``count_above`` ratings.

    ``percentile_approx`` keeps a mergeable sketch per title, so a title
    with a huge share of the ratings is summarised map-side.
    """
    titled = wh.table("fact_rating").join(
        _dim(wh, "dim_movie", "movie_key", "title"), "movie_key"
    )
    out = titled.groupBy("title").agg(
        _n().alias("n_ratings"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
    )
    return out.where(F.col("n_ratings") > count_above)


def approx_rating_quartiles_per_genre(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate first quartile, median and third quartile of ratings per genre."""
    genred = wh.table("fact_rating").join(
        _dim(wh, "dim_movie", "movie_key", "genre"), "movie_key"
    )
    out = genred.groupBy("genre").agg(
        _n().alias("n_ratings"),
        F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return out.select(
        "genre", "n_ratings",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    )


def approx_raters_per_year(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Exact rating count and estimated distinct raters per UTC year."""
    dated = wh.table("fact_rating").join(_dim(wh, "dim_date", "date_key", "year"), "date_key")
    out = dated.groupBy("year").agg(
        _n().alias("n_ratings"),
        F.approx_count_distinct("user_key", rsd).cast("double").alias("approx_users"),
    )
    return order_by(out, None, "year")


def approx_taggers_per_tag(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Exact event count and estimated distinct taggers per exact tag text."""
    per_key = wh.table("fact_tag").groupBy("tag_key").agg(
        _n().alias("n_uses"),
        F.approx_count_distinct("user_key", rsd).cast("double").alias("approx_users"),
    )
    named = per_key.join(_dim(wh, "dim_tag", "tag_key", "tag"), "tag_key")
    return named.select("tag", "n_uses", "approx_users")
