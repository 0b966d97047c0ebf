"""Joins whose broadcast side has a known size bound.

A side is broadcast only when an upper bound on its size in bytes is known
(from the warehouse's commit log, which records each segment's size, or
from how the side was built) and under the limit.

Otherwise one key may hold a large part of all events, and would meet in one
task.  Keys that may have more events than a partition holds on average are salted: their
events are spread by a hash of the whole row, and their few dimension rows are
repeated once per salt.  The events are joined once, in one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

# Largest estimated size, in bytes, of a side that is sent to every executor.
# As a hash table, which the driver builds, it takes up to about four times as much.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Over how many tasks the events of a frequent key are spread at most.
MAX_SALTS = 64


def bounded_broadcast(df: DataFrame, byte_bound: int | None,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its size is known to be at most ``max_bytes``, else ``df``."""
    if byte_bound is not None and byte_bound <= max_bytes:
        return F.broadcast(df)
    return df


def frequent_keys(events: DataFrame, byte_bounds: dict[str, int | None],
                  max_bytes: int | None = None) -> dict[str, list]:
    """Keys that may exceed the mean partition, for each column whose lookup can't be broadcast.

    One pass over the events finds those of all columns, so it belongs before the
    first of several lookups.  A column has fewer of them than there are partitions.
    """
    limit = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    columns = [c for c, bound in byte_bounds.items() if bound is None or bound > limit]
    if not columns:
        return {}
    partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = events.select(columns).freqItems(columns, max(1 / partitions, 1e-4)).first()
    return {c: list(found[f"{c}_freqItems"] or []) for c in columns}


def lookup_keys(
    events: DataFrame,
    key_map: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    byte_bound: int | None = None,
    max_bytes: int | None = None,
    frequent: dict[str, list] | None = None,
) -> DataFrame:
    """Many-to-one lookup of ``key_map`` columns for each event.

    ``key_map`` must hold at most one row per value of ``on``, so the join
    never multiplies events; a miss leaves nulls with ``how='left'``.  Before
    several lookups, ``frequent_keys`` finds the frequent keys of all at once.
    """
    limit = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    if byte_bound is not None and byte_bound <= limit:
        if isinstance(on, str) and key_map.schema[on].dataType == DateType():
            # A hash table by whole numbers is compact; by any other type it takes at least 64 MB.
            days = key_map.withColumn("_day", F.unix_date(on)).drop(on)
            return events.withColumn("_day", F.unix_date(on)).join(F.broadcast(days), "_day", how).drop("_day")
        return events.join(F.broadcast(key_map), on, how)
    return salted_join(events, key_map, on, how, (frequent or {}).get(on))


def salted_join(events: DataFrame, key_map: DataFrame, on: str, how: str = "left", frequent: list | None = None) -> DataFrame:
    """Join ``events`` to a large ``key_map``, with the events of frequent keys spread over many tasks.

    Keys that are listed but not frequent do no harm: their row is repeated in vain.
    Spark would judge ``key_map`` by its compressed size, so it is told not to broadcast it.
    """
    if frequent is None:
        frequent = frequent_keys(events, {on: None})[on]
    if not frequent:
        return events.join(key_map.hint("merge"), on, how)
    salts = min(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS)
    hot = F.coalesce(F.col(on).isin([key for key in frequent if key is not None]), F.lit(True))
    spread = events.withColumn("_salt", F.when(hot, F.pmod(F.xxhash64(*events.columns), F.lit(salts))).otherwise(0).cast("int"))
    every = F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return spread.join(key_map.withColumn("_salt", F.explode(every)).hint("merge"), [on, "_salt"], how).drop("_salt")


def star_join(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    byte_bound: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Inner equi-join of fact rows to the dimension row their key points at."""
    return lookup_keys(fact, dimension, key, "inner", byte_bound, max_bytes)
