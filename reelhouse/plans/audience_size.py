"""How many different users rated in any period, from one small summary per day.

A day's summary is a HyperLogLog sketch of its users: it has an upper size however
many users there are, and the union of sketches counts a user of several days once.
Days are merged into months and months into years, so a period of whole years needs
one summary per year, and any other period at most some sixty days more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans.warehouse import Warehouse

# Sketches have 2^14 registers: 16 KB at most, and a standard error below 1 %.
REGISTER_BITS = 14


def daily_raters(wh: Warehouse) -> DataFrame:
    """(day, users): a sketch of the users who rated on each UTC day."""
    days = wh.table("dim_date").select("date_key", F.col("date").alias("day"))
    per_key = wh.table("fact_rating").groupBy("date_key").agg(F.hll_sketch_agg("user_key", REGISTER_BITS).alias("users"))
    return per_key.join(days, "date_key").groupBy("day").agg(F.hll_union_agg("users").alias("users"))


def calendar_years(summaries: DataFrame) -> DataFrame:
    """Periods (first_day, last_day) from each year with a summary to the end of each such year from then on."""
    years = summaries.select(F.year("day").alias("year")).distinct()
    lists = years.agg(F.array_sort(F.collect_list("year")).alias("years"))
    starts = lists.select(F.explode("years").alias("first"), "years")
    periods = starts.select("first", F.explode(F.filter("years", lambda y: y >= F.col("first"))).alias("last"))
    return periods.select(F.make_date("first", F.lit(1), F.lit(1)).alias("first_day"), F.make_date("last", F.lit(12), F.lit(31)).alias("last_day"))


def _parts(periods: DataFrame) -> DataFrame:
    """Each period as (first_day, last_day, unit, start): whole years, else whole months, else days."""
    first, last, month, year = (F.col(c) for c in ("first_day", "last_day", "month", "year"))
    months = periods.select("first_day", "last_day", F.explode(F.when(first <= last, F.sequence(
        F.trunc("first_day", "month"), last, F.expr("interval 1 month")))).alias("month")).withColumn("year", F.trunc("month", "year"))
    whole_year = (year >= first) & (F.last_day(F.add_months("year", 11)) <= last)
    whole_month = (month >= first) & (F.last_day("month") <= last)
    days = F.sequence(F.greatest(first, month), F.least(last, F.last_day("month")), F.expr("interval 1 day"))
    unit = F.when(whole_year, "year").when(whole_month, "month").otherwise("day")
    starts = F.when(whole_year, F.array("year")).when(whole_month, F.array("month")).otherwise(days)
    return months.select("first_day", "last_day", unit.alias("unit"), F.explode(starts).alias("start")).distinct()


def raters_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """(first_day, last_day, approx_users) for each different period, both days included.

    Periods in which nobody rated, or which end before they begin, have 0 users.
    """
    def merged(units: DataFrame, unit: str) -> DataFrame:
        return units.groupBy(F.trunc("start", unit).alias("start")).agg(F.hll_union_agg("users").alias("users"))

    days = summaries.select(F.col("day").alias("start"), "users")
    months = merged(days, "month")
    units = {"day": days, "month": months, "year": merged(months, "year")}
    stored = None
    for name, unit in units.items():
        named = unit.select(F.lit(name).alias("unit"), "start", "users")
        stored = named if stored is None else stored.unionByName(named)
    periods = periods.select("first_day", "last_day").distinct()
    found = _parts(periods).join(stored, ["unit", "start"]).groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("approx_users"))
    return periods.join(found, ["first_day", "last_day"], "left").fillna(0.0, ["approx_users"])
