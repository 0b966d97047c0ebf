"""Streaming jobs over a small landing folder written by the test.

Rows are made up for the test: repeated events inside a chunk and across
deliveries, a NaN and a missing rating, a movie missing from the catalogue,
a missing-value tag and case variants.  Each stream is stopped after the
first chunks and restarted from its checkpoint when the rest has landed.
"""

from __future__ import annotations

import datetime
import os
from pathlib import Path

import pytest

from reelhouse import schemas
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.tables import Sources

DAY = 86400
T0 = 946684800  # 2000-01-01


def _at(minutes: int) -> datetime.datetime:
    return datetime.datetime(2001, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(minutes=minutes)


RATING_CHUNKS = [
    [(1, 10, 4.0, T0, 1), (1, 10, 4.0, T0, 1), (2, 10, 3.0, T0 + DAY, 1), (3, 99, 5.0, T0, 1)],
    [(2, 11, 2.5, T0 + 400 * DAY, 1), (4, 11, float("nan"), T0, 1), (5, 10, None, T0, 1)],
    [(1, 10, 4.0, T0, 2), (6, 11, 1.0, T0 + 800 * DAY, 2), (7, 10, 0.5, T0 + 2 * DAY, 2)],
    [(8, 11, 5.0, T0 + 1600 * DAY, 3), (9, 10, 3.5, T0 + 3 * DAY, 3)],
]
TAG_CHUNKS = [
    [(1, 10, "Fun", T0, 1), (1, 10, "fun", T0, 1), (2, 10, "NA", T0, 1)],
    [(2, 11, "fun", T0, 2), (3, 11, "fun", T0, 2), (3, 11, " fun", T0, 2)],
]


def land(spark, root: Path, chunks, schema, first: int, last: int) -> None:
    for i in range(first, last):
        rows = [(*r[:4], r[4], _at(i)) for r in chunks[i]]
        path = root / f"chunk-{i:03d}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(path))
        for f in path.glob("*.parquet"):
            os.utime(f, (1_000_000 + i, 1_000_000 + i))


def run_in_two_waves(spark, root, chunks, schema, start):
    half = len(chunks) // 2
    for first, last in ((0, half), (half, len(chunks))):
        land(spark, root, chunks, schema, first, last)
        start().awaitTermination()


@pytest.fixture()
def catalogue(spark):
    return spark.createDataFrame([(10, "Ten", "A|B", 1, 1), (11, "Eleven", "C", 1, 2)], schemas.MOVIES)


def test_two_streams_into_one_warehouse_store_both(spark, scratch):
    """Each stream numbers its batches from 0; neither is taken for the other."""
    from reelhouse.plans.warehouse import Warehouse
    from reelhouse.streaming.ingest import load_catalogue, start_rating_ingest

    wh = Warehouse.create(spark, f"{scratch}/two-streams")
    load_catalogue(wh, spark.createDataFrame(
        [(1, "A", "X", 1, 1)], "movie_id long, title string, genres string, batch_no int, src_line long"))
    for user in (1, 2):
        rows = spark.createDataFrame([(user, 1, 4.0, 0, 1)], "user_id long, movie_id long, rating double, ts long, batch_no int")
        rows.selectExpr("*", "timestamp'2020-01-01' landed_at").write.parquet(f"{scratch}/landed-{user}")
        landed = spark.read.parquet(f"{scratch}/landed-{user}")
        stream = spark.readStream.schema(landed.schema).parquet(f"{scratch}/landed-{user}")
        start_rating_ingest(wh, stream, f"{scratch}/progress-{user}").awaitTermination()
    assert wh.row_count("fact_rating") == 2


def test_rating_events_alone_leave_nothing_to_plan_for_the_other_tables(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 1, 1, None)], schemas.RATINGS)
    alone = Sources.only_ratings(ratings)
    for name, rows in (("movies", alone.movies), ("tags", alone.tags)):
        plan = rows.groupBy(*rows.columns).count()._jdf.queryExecution().optimizedPlan().toString()
        assert plan.startswith("LocalRelation <empty>"), name
    assert alone.movies.dtypes == spark.createDataFrame([], schemas.MOVIES).dtypes
