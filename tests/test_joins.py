"""Broadcasts happen only under a known size bound; sizes come from the log."""

from __future__ import annotations

import contextlib
import io
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_keys
from reelhouse.plans.load import full_load
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.csv import read_csv_sources

EDGE = str(Path(__file__).parent / "fixtures" / "edge")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_under_the_bound(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = spark.range(100).select((F.col("id") % 10).alias("k"))
        keys = spark.range(10).select(F.col("id").alias("k"), (F.col("id") + 100).alias("key"))
        small = lookup_keys(events, keys, "k", "left", byte_bound=160, max_bytes=1000)
        unknown = lookup_keys(events, keys, "k", "left", byte_bound=None)
        large = lookup_keys(events, keys, "k", "left", byte_bound=5000, max_bytes=1000)
        assert "BroadcastHashJoin" in plan_of(small)
        assert "BroadcastHashJoin" not in plan_of(unknown)
        assert "BroadcastHashJoin" not in plan_of(large)
        assert small.count() == unknown.count() == large.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_a_side_of_unknown_size_is_never_broadcast(spark):
    events = spark.range(100).select((F.col("id") % 10).alias("k"))
    keys = spark.range(10).select(F.col("id").alias("k"), (F.col("id") + 100).alias("key"))
    unknown = lookup_keys(events, keys, "k", "left", byte_bound=None)
    assert unknown.count() == 100
    assert "BroadcastHashJoin" not in plan_of(unknown)


def test_days_are_looked_up_by_number(spark):
    days = [date(2021, 3, 1), date(1969, 12, 31), None, date(2021, 3, 1), date(2022, 1, 1)]
    events = spark.createDataFrame(list(enumerate(days)), "id long, date date")
    keys = spark.createDataFrame([(days[0], 1), (days[1], 2)], "date date, date_key long")
    found = lookup_keys(events, keys, "date", "left", byte_bound=32)
    assert found.columns == ["id", "date", "date_key"]
    assert sorted(map(tuple, found.collect())) == [(i, day, key) for i, (day, key) in enumerate(zip(days, [1, 2, None, 1, None]))]
    assert "as bigint" in plan_of(found).split("BroadcastExchange")[1].split("\n")[0]


def test_recorded_size_bounds_the_text(spark, scratch):
    wh = Warehouse.create(spark, f"{scratch}/wh")
    full_load(wh, read_csv_sources(spark, EDGE))
    for name in ("dim_movie", "dim_tag", "fact_rating"):
        t = wh.table(name)
        text = sum(len((v or "").encode()) for r in t.collect() for v in r if isinstance(v, str))
        assert wh.byte_size(name) >= text + 8 * wh.row_count(name)


def test_frequent_keys_are_salted_and_no_row_is_lost(spark, scratch):
    from reelhouse.operators.joins import salted_join

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # One key holds a third of the events; a few events have no key or an unknown one.
        rows = [(0, i) for i in range(300)] + [(k, k) for k in range(1, 601)] + [(None, 1)] * 5 + [(999, 2)] * 3
        spark.createDataFrame(rows, "k long, v long").write.parquet(f"{scratch}/events")
        events = spark.read.parquet(f"{scratch}/events")
        keys = spark.range(0, 700).select(F.col("id").alias("k"), (F.col("id") * 10).alias("key"))
        plain = events.join(keys, "k", "left")
        salted = salted_join(events, keys, "k", "left")
        assert sorted(map(tuple, salted.select(*plain.columns).collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
        assert salted_join(events, keys, "k", "inner").count() == 900
        # Chained lookups read the events once.
        other = keys.select(F.col("k").alias("v"), F.col("key").alias("other"))
        third = keys.select("key", F.col("k").alias("back"))
        chained = salted_join(salted_join(salted, other, "v"), third, "key")
        assert plan_of(chained).count("FileScan parquet") == 1
        assert chained.count() == len(rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_lookups_without_broadcasts_read_the_events_twice(spark, scratch, monkeypatch):
    """Once to find the frequent keys of all lookups, and once to join."""
    from reelhouse.operators import joins
    from reelhouse.plans.model import clean, resolve_ratings, resolve_tags

    wh = Warehouse.create(spark, f"{scratch}/wh")
    sources = read_csv_sources(spark, EDGE)
    full_load(wh, sources)
    seen = spark.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return value

    counted = F.udf(count, "long").asNondeterministic()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    for events, resolve, name in ((clean(sources).ratings, resolve_ratings, "fact_rating"), (clean(sources).tags, resolve_tags, "fact_tag")):
        rows, before = events.count(), seen.value
        resolved = resolve(events.withColumn("user_id", counted("user_id")), wh).collect()
        assert len(resolved) == wh.row_count(name)
        assert rows < seen.value - before <= 2 * rows
