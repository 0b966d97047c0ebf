"""Late rows and late keys: every event is stored once.  The deliveries are made up for the tests."""

from __future__ import annotations

import datetime

import pytest

from reelhouse import schemas
from reelhouse.__main__ import main
from reelhouse.plans import arrivals
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.tables import Sources

DAY = 86400
EARLY, LATE = (datetime.datetime(2001, 1, d, tzinfo=datetime.timezone.utc) for d in (1, 2))


def deliver(spark, movies=(), ratings=(), tags=()):
    """Movies (id, batch), ratings (user, movie, day, batch, landed) and tags (the same), as source tables."""
    return Sources(
        spark.createDataFrame([(m, f"Movie {m}", "Drama", b, 100 * b + m) for m, b in movies], schemas.MOVIES),
        spark.createDataFrame([(u, m, 4.0, d * DAY, b, at) for u, m, d, b, at in ratings], schemas.RATINGS),
        spark.createDataFrame([(u, m, "fine", d * DAY, b, at) for u, m, d, b, at in tags], schemas.TAGS))


def test_rows_that_land_late_are_loaded_once(spark, scratch):
    tables, root = f"{scratch}/tables", f"{scratch}/wh"

    def land(mode, **rows):
        found = deliver(spark, **rows)
        for name in ("movies", "ratings", "tags"):
            getattr(found, name).write.mode(mode).parquet(f"{tables}/{name}.parquet")

    def stored():
        main(["load", "--warehouse", root, "--tables", tables, "--incremental"])
        wh = Warehouse.open(spark, root)
        return wh.row_count("fact_rating"), wh.row_count("fact_tag")

    # The second rating is there twice, and the tag's user rates only in the later file.
    land("error", movies=[(1, 1)], ratings=[(1, 1, 1, 1, EARLY), (2, 1, 1, 1, EARLY), (2, 1, 1, 1, EARLY)], tags=[(3, 1, 1, 1, EARLY)])
    assert stored() == (3, 0)
    land("append", ratings=[(3, 1, 1, 1, LATE), (2, 1, 1, 1, LATE)])
    assert stored() == (5, 1)
    assert stored() == (5, 1)


def test_events_wait_for_their_keys(spark, scratch, monkeypatch):
    wh = Warehouse.create(spark, f"{scratch}/wh")
    sources = deliver(
        spark, movies=[(1, 1), (2, 3)],
        ratings=[(1, 1, 1, 1, EARLY), (1, 2, 1, 1, EARLY), (2, 1, 2, 2, EARLY), (1, 9, 1, 2, EARLY)],
        # Misses its user and movie, its user, nothing, and its day for good.
        tags=[(2, 2, 1, 1, EARLY), (2, 1, 1, 1, EARLY), (1, 1, 1, 1, EARLY), (1, 1, 7, 1, EARLY)])
    assert arrivals.load_deliveries(wh, sources, [1], retry_all=True) == {1: {"rating": 1, "tag": 1}}
    assert arrivals.waiting(wh, "tag").count() == 3

    # A load that stops after its dimensions has stored no event, and is made good by the next run.
    with monkeypatch.context() as stopped:
        stopped.setattr(arrivals, "concurrently", lambda tasks: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            arrivals.load_deliveries(wh, sources, retry_all=True)
    wh = Warehouse.open(spark, f"{scratch}/wh")
    assert wh.row_count("fact_tag") == 1
    assert arrivals.load_deliveries(wh, sources, retry_all=True) == {2: {"rating": 1, "tag": 1}, 3: {"rating": 1, "tag": 1}}
    assert arrivals.load_deliveries(wh, sources, retry_all=True) == {}
    assert {tuple(r) for r in arrivals.storing_loads(wh, sources).collect()} == {
        ("ratings", 1, 1, 1), ("ratings", 1, 3, 1), ("ratings", 2, 2, 1), ("ratings", 2, None, 1),
        ("tags", 1, 1, 1), ("tags", 1, 2, 1), ("tags", 1, 3, 1), ("tags", 1, None, 1)}
    assert wh.row_count("fact_rating") == 3 and wh.row_count("fact_tag") == 3
