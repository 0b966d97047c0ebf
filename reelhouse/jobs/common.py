"""Shared set-up of the jobs: sources and the loaded warehouse."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from reelhouse.plans.load import full_load
from reelhouse.plans.model import Clean, clean
from reelhouse.plans.warehouse import Warehouse
from reelhouse.session import scratch_path, shared_dir
from reelhouse.sources.tables import Sources, read_sources
from reelhouse.sources.versions import tables_version

_LOADED: dict[tuple[str, str], Warehouse] = {}


def sources(spark: SparkSession, tables_dir: str) -> Sources:
    return read_sources(spark, tables_dir)


def cleaned(spark: SparkSession, tables_dir: str) -> Clean:
    return clean(read_sources(spark, tables_dir))


def loaded_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse after a full load of ``tables_dir``, loaded once per session and state of its files.

    It lives below the shared checkpoint folder.  The load is named, so a
    second call (or a restarted application that finds the folder) reuses
    the committed load instead of appending the facts again.
    """
    base = shared_dir(spark)
    key = (base, f"{tables_dir.rstrip('/')}@{tables_version(spark, tables_dir)}")
    wh = _LOADED.get(key)
    if wh is None:
        digest = hashlib.sha1(key[1].encode()).hexdigest()[:16]
        wh = Warehouse.open_or_create(spark, f"{base}/reelhouse/loaded-{digest}")
        full_load(wh, read_sources(spark, tables_dir))
        _LOADED[key] = wh
    return wh


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new, empty warehouse in a unique folder below the shared folder."""
    return Warehouse.create(spark, scratch_path(spark, label))
