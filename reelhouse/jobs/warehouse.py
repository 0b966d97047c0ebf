"""Jobs that load, inspect, change and check the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.jobs.common import cleaned, fresh_warehouse, loaded_warehouse, sources
from reelhouse.operators.integrity import integrity_report
from reelhouse.operators.joins import star_join
from reelhouse.operators.keys import assign_keys
from reelhouse.plans import arrivals, audits, reports
from reelhouse.plans.load import full_load, incremental_load, load_csv_folder, reset_warehouse, run_load
from reelhouse.plans import model
from reelhouse.plans.warehouse import STEP_DIMENSIONS, Warehouse, append_facts, insert_if_absent
from reelhouse.session import scratch_path, shared_dir
from reelhouse.sources.csv import write_csv_sources
from reelhouse.sources.tables import Sources
from reelhouse.sources.versions import tables_version


# ---------------------------------------------------------------- loads
def warehouse_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivery into a new, empty warehouse; row count per table."""
    wh = fresh_warehouse(spark, "full-load")
    full_load(wh, sources(spark, tables_dir))
    return wh.row_counts()


def warehouse_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load deliveries 1 to 8 one at a time into a growing warehouse.

    The warehouse belongs to the state of the tables, so a restarted job finds it
    and goes on after the last complete delivery.
    """
    wh = Warehouse.open_or_create(spark, f"{shared_dir(spark)}/reelhouse/incremental-{tables_version(spark, tables_dir)}")
    incremental_load(wh, sources(spark, tables_dir), range(1, 9))
    return wh.row_counts()


def warehouse_retry_unresolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load delivery by delivery, keeping events that miss a lookup; which load stored how many.

    Like the incremental load, a restarted job finds its warehouse and goes on.
    """
    wh = Warehouse.open_or_create(spark, f"{shared_dir(spark)}/reelhouse/retry-{tables_version(spark, tables_dir)}")
    src = sources(spark, tables_dir)
    arrivals.load_deliveries(wh, src, retry_all=True)
    return arrivals.storing_loads(wh, src)


def warehouse_load_csv_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand over every delivery as a folder of CSV files, load these one by one, and show all stored facts."""
    wh = fresh_warehouse(spark, "csv-folders")
    src = sources(spark, tables_dir)
    for b in src.delivery_numbers():
        folder = scratch_path(spark, f"csv-delivery-{b}")
        write_csv_sources(src.delivery(b), folder)
        load_csv_folder(spark, folder, wh, b, f"delivery-{b}", line_end="\n")
    facts = []
    for name in ("rating", "tag"):
        fact = _with_dimension(wh, wh.table(f"fact_{name}"), "dim_user", "user_key", "user_id")
        fact = _with_dimension(wh, fact, "dim_movie", "movie_key", "movie_id", "title", "genre")
        facts.append(_with_dimension(wh, fact, "dim_date", "date_key", "date").withColumn("fact", F.lit(name)))
    facts[1] = _with_dimension(wh, facts[1], "dim_tag", "tag_key", "tag")
    return facts[0].unionByName(facts[1], allowMissingColumns=True).select(
        "fact", "user_id", "movie_id", "title", "genre", "date", "rating", "tag")


def warehouse_reload_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each delivery when its first chunk has landed and again when it is complete; facts stored by then."""
    wh = fresh_warehouse(spark, "reload-delivery")
    src = sources(spark, tables_dir)
    found = []
    for b in src.delivery_numbers():
        whole = src.delivery(b)
        first = arrivals.load_arrivals(wh, first_chunk(whole), f"delivery-{b}")
        more = arrivals.load_arrivals(wh, whole, f"delivery-{b}")
        found += [(fact, b, first[fact], first[fact] + more[fact]) for fact in first]
    return spark.createDataFrame(found, "fact string, batch_no int, n_first bigint, n_rows bigint")


def first_chunk(delivery: Sources) -> Sources:
    """The catalogue lines of one delivery, and the ratings and tags that landed first."""
    def first(events: DataFrame) -> DataFrame:
        return events.where(F.col("landed_at") == F.lit(events.agg(F.min("landed_at")).first()[0]))

    return Sources(delivery.movies, first(delivery.ratings), first(delivery.tags))


def ratings_per_year_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly rating counts of the growing warehouse after each delivery."""
    wh = fresh_warehouse(spark, "by-delivery")
    src = sources(spark, tables_dir)
    per_delivery = []
    for b in range(1, 9):
        run_load(wh, src.delivery(b), f"delivery-{b}")
        # The frame names the segments live now, so later loads do not change it.
        per_delivery.append(
            reports.ratings_per_year(wh).select(F.lit(b).alias("after_batch"), "year", "n_ratings")
        )
    return reduce(DataFrame.unionByName, per_delivery).orderBy("after_batch", "year")


def warehouse_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts after resetting a copy of the loaded warehouse."""
    wh = loaded_warehouse(spark, tables_dir).clone(scratch_path(spark, "reset"))
    reset_warehouse(wh)
    return wh.row_counts()


def warehouse_reset_and_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load, reset, full load again: the counts of a single load."""
    wh = fresh_warehouse(spark, "reload")
    src = sources(spark, tables_dir)
    full_load(wh, src)
    reset_warehouse(wh)
    full_load(wh, src)
    return wh.row_counts()


def warehouse_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary, natural and foreign key violations of the loaded warehouse."""
    return integrity_report(loaded_warehouse(spark, tables_dir).tables())


def reports_run_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the twelve standard reports, one folder each; rows per report."""
    wh = loaded_warehouse(spark, tables_dir)
    return reports.write_standard_reports(wh, scratch_path(spark, "reports"))


# ------------------------------------------------------------ dimensions
def build_dim_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_warehouse(spark, tables_dir).table("dim_movie")


def build_dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_warehouse(spark, tables_dir).table("dim_user")


def build_dim_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_warehouse(spark, tables_dir).table("dim_tag")


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_warehouse(spark, tables_dir).table("dim_date")


def read_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored (user_key, user_id) pair of the user dimension."""
    return loaded_warehouse(spark, tables_dir).table("dim_user").select("user_key", "user_id")


def last_genre_key_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dim_movie row each movie's facts point at."""
    wh = loaded_warehouse(spark, tables_dir)
    return model.last_genre_key_per_movie(wh.table("dim_movie"), wh.byte_size("dim_movie"))


def insert_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert users of deliveries 1-4, then of all deliveries, into an empty dimension."""
    wh = fresh_warehouse(spark, "users")
    ratings = cleaned(spark, tables_dir).ratings
    early = ratings.where(F.col("batch_no") <= 4)
    first = insert_if_absent(wh, "dim_user", model.build_dim_user(early), load_name="users-1-4")
    wh.commit("users-1-4", STEP_DIMENSIONS, [first])
    second = insert_if_absent(wh, "dim_user", model.build_dim_user(ratings), load_name="users-all")
    wh.commit("users-all", STEP_DIMENSIONS, [second])
    return wh.table("dim_user").select(
        "user_key", "user_id",
        F.when(F.col("user_key") <= first.last_key, 1).otherwise(2).alias("inserted_in"),
    )


def assign_tag_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense keys from 101 for the distinct clean tag texts, in code-point order."""
    tags = model.build_dim_tag(cleaned(spark, tables_dir).tags)
    return assign_keys(tags, "tag_key", ["tag"], start=101).frame.select("tag", "tag_key")


# ----------------------------------------------------------------- facts
def build_fact_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating fact, shown with natural values."""
    wh = loaded_warehouse(spark, tables_dir)
    out = _with_dimension(wh, wh.table("fact_rating"), "dim_date", "date_key", "date")
    out = _with_dimension(wh, out, "dim_user", "user_key", "user_id")
    out = _with_dimension(wh, out, "dim_movie", "movie_key", "movie_id", "genre")
    return out.select("rating_id", "date", "user_id", "movie_id", "genre", "rating")


def _with_dimension(wh, fact: DataFrame, dim: str, key: str, *cols: str) -> DataFrame:
    return star_join(fact, wh.table(dim).select(key, *cols), key, wh.byte_size(dim))


def _fact_tag_natural(wh) -> DataFrame:
    out = _with_dimension(wh, wh.table("fact_tag"), "dim_user", "user_key", "user_id")
    out = _with_dimension(wh, out, "dim_movie", "movie_key", "movie_id", "genre")
    out = _with_dimension(wh, out, "dim_date", "date_key", "date")
    return _with_dimension(wh, out, "dim_tag", "tag_key", "tag")


def build_fact_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag fact, shown with natural values."""
    wh = loaded_warehouse(spark, tables_dir)
    return _fact_tag_natural(wh).select("tagging_id", "user_id", "movie_id", "genre", "date", "tag")


def append_tag_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the loaded tag fact once more to a copy; stored rows per event."""
    wh = loaded_warehouse(spark, tables_dir).clone(scratch_path(spark, "append"))
    again = wh.table("fact_tag").select("user_key", "movie_key", "date_key", "tag_key")
    segment = append_facts(wh, "fact_tag", again, "append-again")
    wh.commit("append-again", "facts", [segment])
    return _fact_tag_natural(wh).groupBy("user_id", "movie_id", "tag", "date").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def resolve_tag_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean tag with its four lookups flagged independently."""
    wh = loaded_warehouse(spark, tables_dir)
    flagged = model.tag_lookups(cleaned(spark, tables_dir).tags, wh)
    return flagged.select(
        "user_id", "movie_id", "tag", "ts",
        "user_known", "movie_known", "day_known", "tag_known", "kept",
    )


def quarantine_unresolved_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean tags a load drops to a quarantine table, with their reasons."""
    wh = loaded_warehouse(spark, tables_dir)
    return audits.write_quarantine(
        cleaned(spark, tables_dir).tags, wh, scratch_path(spark, "quarantine")
    )


def load_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events a full load drops, by source and reason, and those it keeps."""
    wh = loaded_warehouse(spark, tables_dir)
    return audits.load_drop_report(sources(spark, tables_dir), wh)
