"""Loads and reports do not depend on partition counts or the session time zone."""

from __future__ import annotations

from reelhouse.plans import reports
from reelhouse.plans.load import full_load
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources import read_sources
from tests.conftest import data_dir
from tests.helpers import normalize

CHECKED = ("top_rated_titles", "genre_popularity", "ratings_per_year", "most_active_users",
           "top_tags", "tag_average_rating")


def snapshot(spark, root):
    wh = Warehouse.create(spark, root)
    full_load(wh, read_sources(spark, data_dir("sf0.001")))
    out = {name: normalize(reports.STANDARD_REPORTS[name](wh).collect()) for name in CHECKED}
    out["counts"] = sorted(tuple(r) for r in wh.row_counts().collect())
    out["dim_movie"] = sorted(tuple(r) for r in wh.table("dim_movie").collect())
    out["dim_date"] = sorted(tuple(r) for r in wh.table("dim_date").collect())
    return out


def test_same_results_with_other_partitions_and_zone(spark, scratch):
    base = snapshot(spark, f"{scratch}/a")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        other = snapshot(spark, f"{scratch}/b")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    assert other == base
