"""The reports keep the plans that make them scale.

Fact scans read only the columns a report needs, facts are aggregated
before they meet a dimension, top-k reports take per-partition top-k, and
no report plans a pair-producing join.
"""

from __future__ import annotations

import contextlib
import io
import re
from pathlib import Path

import pytest

from reelhouse.plans import reports
from reelhouse.plans.load import full_load
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.csv import read_csv_sources

EDGE = str(Path(__file__).parent / "fixtures" / "edge")


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    warehouse = Warehouse.create(spark, str(tmp_path_factory.mktemp("plans") / "wh"))
    full_load(warehouse, read_csv_sources(spark, EDGE))
    return warehouse


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_title_report_prunes_and_aggregates_first(wh):
    text = plan(reports.top_rated_titles(wh))
    assert "ReadSchema: struct<movie_key:bigint,rating:double>" in text
    assert "TakeOrderedAndProject" in text
    # The per-movie partial aggregate sits below the join to dim_movie.
    join_at = text.index("BroadcastHashJoin")
    assert "partial_count" in text[join_at:]


@pytest.mark.parametrize("name", sorted(reports.STANDARD_REPORTS))
def test_no_pair_producing_joins(wh, name):
    text = plan(reports.STANDARD_REPORTS[name](wh))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_tag_mean_joins_aggregates_not_events(wh):
    text = plan(reports.tag_average_rating(wh))
    # Both facts are aggregated on movie_key before they meet.
    assert len(re.findall(r"HashAggregate\(keys=\[(tag_key#\d+L, )?movie_key#\d+L", text)) >= 2


def test_genre_profile_groups_ratings_by_genre_only(wh):
    text = plan(reports.user_genre_profile(wh))
    assert re.search(r"HashAggregate\(keys=\[user_key#\d+L, genre#\d+\]", text)
    assert not re.search(r"Aggregate\(keys=\[[^\]]*movie_key#", text)
