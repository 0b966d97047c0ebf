"""Jobs whose output holds open values (surrogate ids, learned scores)."""

from __future__ import annotations

from reelhouse.jobs import warehouse
from reelhouse.jobs.reference_sql import with_warehouse_views
from tests.conftest import data_dir, duck
from tests.helpers import same_rows


def test_fact_rating_rows_and_ids(spark):
    tables = data_dir("sf0.001")
    got = warehouse.build_fact_rating(spark, tables)
    ids = [r.rating_id for r in got.select("rating_id").collect()]
    assert None not in ids and len(set(ids)) == len(ids)
    expected = duck(tables).execute(with_warehouse_views(
        "SELECT date, user_id, movie_id, genre, rating FROM fact_rating")).fetchall()
    assert same_rows(got.drop("rating_id").collect(), expected)


def test_fact_tag_rows_and_ids(spark):
    tables = data_dir("odd")
    got = warehouse.build_fact_tag(spark, tables)
    ids = [r.tagging_id for r in got.select("tagging_id").collect()]
    assert None not in ids and len(set(ids)) == len(ids)
    expected = duck(tables).execute(with_warehouse_views(
        "SELECT user_id, movie_id, genre, date, tag FROM fact_tag")).fetchall()
    assert same_rows(got.drop("tagging_id").collect(), expected)
