"""Loads that lose no event, however late a row, its movie, its user or its day arrives.

Events that miss a lookup wait in a stored table.  A later load compares them
only with the keys that came in since they were last tried, stores those that
are complete now, and writes down the rest.

A delivery may be loaded while more of it is still to land.  The landing chunks
of every load are on record, so the next load takes only the others.

Stored facts, waiting events and chunks become visible in one commit.  A load that
stops before it has stored nothing, and one that is repeated stores nothing twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from reelhouse import schemas
from reelhouse.operators.cleaning import with_event_date
from reelhouse.operators.joins import frequent_keys, lookup_keys
from reelhouse.plans.load import concurrently, load_dimensions
from reelhouse.plans.model import clean, movie_key_map
from reelhouse.plans.warehouse import STEP_FACTS, Segment, Warehouse, append_facts
from reelhouse.sources.tables import Sources

# Where each lookup of an event finds its key.
DIMENSIONS = {"user_id": "dim_user", "movie_id": "dim_movie", "date": "dim_date", "tag": "dim_tag"}
# Lookups that a later load can mend.  An event's own load always brings its tag.
AWAITED = ("user_id", "movie_id", "date")
EVENTS = {"rating": schemas.RATINGS, "tag": schemas.TAGS}
CHUNKS = "loaded_chunks"
CHUNK = "source string, batch_no int, landed_at timestamp"


def _with_keys(events: DataFrame, wh: Warehouse) -> DataFrame:
    """Events with the keys of all their lookups, null on a miss."""
    bounds = {column: wh.lookup_size(name) for column, name in DIMENSIONS.items() if column in events.columns}
    frequent = frequent_keys(events, bounds)
    for column, name in DIMENSIONS.items():
        if column in bounds:
            key = schemas.TABLES[name].primary_key
            keys = movie_key_map(wh) if column == "movie_id" else wh.table(name).select(column, key)
            events = lookup_keys(events, keys, column, "left", bounds[column], frequent=frequent)
    return events


def _keys(events: DataFrame) -> list[str]:
    return [schemas.TABLES[name].primary_key for column, name in DIMENSIONS.items() if column in events.columns]


def waiting(wh: Warehouse, source: str, as_of: str | None = None) -> DataFrame:
    """Events of ``source`` (rating or tag) that still miss a lookup, now or after the load ``as_of``."""
    written = [segment for load, _, table, segment, *_ in wh.entries()
               if table == f"waiting_{source}" and as_of in (None, load)]
    schema = StructType([*EVENTS[source].fields, StructField("date", DateType()), *[StructField(f"no_{c}", BooleanType()) for c in AWAITED]])
    if not written:
        return wh.spark.createDataFrame([], schema)
    return wh.spark.read.schema(schema).parquet(wh.segment_path(f"waiting_{source}", written[-1]))


def _write(wh: Warehouse, name: str, rows: DataFrame, load_name: str) -> Segment:
    """Write one of this module's own tables as a new segment, not yet committed."""
    segment = f"{load_name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(wh.segment_path(name, segment))
    return Segment(name, segment, 0, 0, 0)


def _new_chunks(wh: Warehouse, sources: Sources, load_name: str) -> list[tuple]:
    """The landing chunks (source, batch_no, landed_at) that no load of this name has stored yet."""
    landed = [events.select(F.lit(source).alias("source"), "batch_no", "landed_at").distinct()
              for source, events in (("rating", sources.ratings), ("tag", sources.tags))]
    landed = landed[0].unionByName(landed[1])
    paths = [wh.segment_path(CHUNKS, segment) for load, _, table, segment, *_ in wh.entries() if (load, table) == (load_name, CHUNKS)]
    if paths:
        landed = landed.join(wh.spark.read.schema(CHUNK).parquet(*paths), landed.columns, "left_anti")
    return [tuple(r) for r in landed.collect()]


def _new_keys(wh: Warehouse, column: str, since: str | None) -> DataFrame | None:
    """Keys that came in after the last stored facts, or after those of the load ``since``."""
    log = wh.entries()
    tried = max((i for i, r in enumerate(log) if r[1] == STEP_FACTS and since in (None, r[0])), default=-1)
    name = DIMENSIONS[column]
    paths = [wh.segment_path(name, r[3]) for r in log[tried + 1:] if r[2] == name and r[3]]
    return wh.spark.read.schema(schemas.TABLES[name].schema).parquet(*paths).select(column).distinct() if paths else None


def _retried(events: DataFrame, wh: Warehouse, since: str | None) -> DataFrame:
    """Waiting events with the misses that remain after looking among the new keys."""
    for column in AWAITED:
        keys = _new_keys(wh, column, since)
        if keys is not None:
            found = lookup_keys(events, keys.withColumn("_found", F.lit(True)), column, "left", wh.lookup_size(DIMENSIONS[column]))
            events = found.withColumn(f"no_{column}", F.col(f"no_{column}") & F.col("_found").isNull()).drop("_found")
    return events


def load_arrivals(wh: Warehouse, sources: Sources, load_name: str, retry_all: bool = False) -> dict[str, int]:
    """Load what has arrived since the last load of this name; returns the rows stored by source.

    Events of this load's deliveries that still wait are tried again, with
    ``retry_all`` those of all deliveries.  Events equal in every column are
    separate events.  All rows of a landing chunk are taken to land together.
    """
    seen = len(wh.log())
    load_dimensions(wh, sources, load_name)
    chunks = _new_chunks(wh, sources, load_name)
    grew = any(segment for _, _, _, segment, *_ in wh.log()[seen:])
    if not chunks and not grew and STEP_FACTS in wh.completed_steps(load_name):
        return {"rating": 0, "tag": 0}
    cleaned = clean(sources)
    since = None if retry_all else load_name
    mine = F.lit(True) if retry_all else F.col("batch_no").isin(sources.delivery_numbers())
    # One row per landing, so this side stays small.
    landed = F.broadcast(wh.spark.createDataFrame(chunks, CHUNK))
    missing = reduce(Column.__or__, [F.col(f"no_{c}") for c in AWAITED])
    writes = []
    for source, events in (("rating", cleaned.ratings), ("tag", cleaned.tags)):
        new = landed.where(F.col("source") == source).select("batch_no", "landed_at")
        fresh = _with_keys(with_event_date(events.join(new, ["batch_no", "landed_at"], "left_semi")), wh)
        fresh = fresh.withColumns({f"no_{c}": F.col(schemas.TABLES[DIMENSIONS[c]].primary_key).isNull() for c in AWAITED})
        old = waiting(wh, source)
        tried = _retried(old.where(mine), wh, since)
        ready = _with_keys(tried.where(~missing), wh)
        left = [fresh.where(missing).select(old.columns), tried.where(missing).select(old.columns), old.where(~mine)]
        values = [*_keys(fresh), *(["rating"] if source == "rating" else [])]
        rows = fresh.where(~missing).select(values).unionByName(ready.select(values))
        writes += [partial(append_facts, wh, f"fact_{source}", rows, load_name),
                   partial(_write, wh, f"waiting_{source}", reduce(DataFrame.unionByName, left), load_name)]
    writes.append(partial(_write, wh, CHUNKS, wh.spark.createDataFrame(chunks, CHUNK).coalesce(1), load_name))
    entries = concurrently(writes)
    wh.commit(load_name, STEP_FACTS, [e for e in entries if e.segment])
    return {"rating": entries[0].rows, "tag": entries[2].rows}


def load_deliveries(wh: Warehouse, sources: Sources, deliveries: Iterable[int] | None = None,
                    prefix: str = "delivery", retry_all: bool = False, again: bool = False) -> dict[int, dict[str, int]]:
    """Load deliveries one at a time with ``load_arrivals``; by default all that have rows.

    Deliveries loaded before are left out, or with ``again`` are loaded once more
    for rows that have landed since.  Returns the rows stored per delivery and source.
    """
    numbers = sources.delivery_numbers() if deliveries is None else deliveries
    open_ones = [b for b in numbers if again or STEP_FACTS not in wh.completed_steps(f"{prefix}-{b}")]
    return {b: load_arrivals(wh, sources.delivery(b), f"{prefix}-{b}", retry_all) for b in open_ones}


def storing_loads(wh: Warehouse, sources: Sources, prefix: str = "delivery") -> DataFrame:
    """Which load stored the clean events of each delivery: source, batch_no, stored_in and n_rows.

    It compares the events that waited after each load, for a warehouse whose
    deliveries were each loaded once, in order.  ``stored_in`` is null for events
    that still wait.
    """
    spark, cleaned = wh.spark, clean(sources)
    numbers = sources.delivery_numbers()
    per_delivery = ["source", "batch_no"]
    counts = []
    for source, events in (("rating", cleaned.ratings), ("tag", cleaned.tags)):
        name = F.lit(f"{source}s").alias("source")
        counts.append(events.groupBy(name, "batch_no").agg(F.count("*").alias("n")).withColumn("after", F.lit(None).cast("int")))
        counts += [waiting(wh, source, f"{prefix}-{b}").groupBy(name, "batch_no").agg(F.count("*").alias("n")).withColumn("after", F.lit(b))
                   for b in numbers]
    left = reduce(DataFrame.unionByName, counts)
    loads = spark.createDataFrame([(None,), *[(b,) for b in numbers]], "after int")
    # Before its own load a delivery counts in full; a load without waiting events has none left.
    steps = left.select(per_delivery).distinct().join(F.broadcast(loads), F.col("after").isNull() | (F.col("after") >= F.col("batch_no")))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}")) for c in (*per_delivery, "after")]
    steps = steps.alias("s").join(left.alias("l"), same, "left").select("s.*", F.coalesce("n", F.lit(0)).alias("n"))
    in_order = Window.partitionBy(per_delivery).orderBy(F.asc_nulls_first("after"))
    change = steps.select(*per_delivery, F.col("after").alias("stored_in"), (F.lag("n").over(in_order) - F.col("n")).alias("n_rows"))
    last = steps.where(F.col("after") == max(numbers, default=0)).select(*per_delivery, F.lit(None).cast("int").alias("stored_in"), F.col("n").alias("n_rows"))
    return change.where("stored_in IS NOT NULL").unionByName(last).where("n_rows > 0")
