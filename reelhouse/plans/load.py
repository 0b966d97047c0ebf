"""Loading deliveries into the warehouse: full, incremental, resumable.

A load has a name, which is its idempotency key.  It commits its dimension
members first and its two facts second; rerunning a load skips the steps
that are already committed and redoes the rest, so a load that stopped
between the two commits resumes without losing or doubling rows.  Loading
the same input under a *new* name appends its facts again (facts have no
natural key), which is what a relational loader without conflict handling
on facts does too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame

from reelhouse.operators.cleaning import require_movie_ids
from reelhouse.plans.model import (
    MOVIE_MEMBER_ORDER,
    build_dim_date,
    build_dim_movie,
    build_dim_tag,
    build_dim_user,
    clean,
    resolve_ratings,
    resolve_tags,
)
from reelhouse.plans.warehouse import (
    STEP_DIMENSIONS,
    STEP_FACTS,
    Segment,
    Warehouse,
    append_facts,
    insert_if_absent,
)
from reelhouse.sources.tables import Sources
from reelhouse.sources.versions import input_version

# Tables emptied by a reset, facts first.  The tag dimension keeps its rows.
RESET_TABLES = ("fact_rating", "fact_tag", "dim_movie", "dim_user", "dim_date")

T = TypeVar("T")


def concurrently(tasks: list[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions as concurrent jobs from driver threads."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]


@dataclass(frozen=True)
class LoadOutcome:
    """What a load call did: ``loaded``, ``resumed`` or ``skipped``."""

    load_name: str
    status: str


def load_dimensions(wh: Warehouse, sources: Sources, load_name: str) -> int:
    """Insert the absent members of all four dimensions in one commit."""
    require_movie_ids(sources.movies)
    c = clean(sources)
    wh.log()
    segments = concurrently([
        lambda: insert_if_absent(wh, "dim_movie", build_dim_movie(c.movies), MOVIE_MEMBER_ORDER, load_name),
        lambda: insert_if_absent(wh, "dim_user", build_dim_user(c.ratings), None, load_name),
        lambda: insert_if_absent(wh, "dim_tag", build_dim_tag(c.tags), None, load_name),
        lambda: insert_if_absent(wh, "dim_date", build_dim_date(c.ratings), None, load_name),
    ])
    return wh.commit(load_name, STEP_DIMENSIONS, [s for s in segments if s.rows > 0])


def fact_rows(wh: Warehouse, sources: Sources) -> dict[str, DataFrame]:
    """Resolved rows of both facts, against the dimensions as stored."""
    c = clean(sources)
    return {
        "fact_rating": resolve_ratings(c.ratings, wh),
        "fact_tag": resolve_tags(c.tags, wh),
    }


def load_facts(wh: Warehouse, sources: Sources, load_name: str) -> int:
    """Append both facts in one commit.

    Neither is visible until the commit, so a stop part-way leaves only
    unreferenced files.
    """
    segments: list[Segment] = concurrently([
        (lambda name=name, rows=rows: append_facts(wh, name, rows, load_name))
        for name, rows in fact_rows(wh, sources).items()
    ])
    return wh.commit(load_name, STEP_FACTS, [s for s in segments if s.rows > 0])


def run_load(wh: Warehouse, sources: Sources, load_name: str = "full") -> LoadOutcome:
    """Load ``sources`` under ``load_name``, resuming or skipping committed steps."""
    done = wh.completed_steps(load_name)
    if STEP_FACTS in done:
        return LoadOutcome(load_name, "skipped")
    status = "resumed" if STEP_DIMENSIONS in done else "loaded"
    if STEP_DIMENSIONS not in done:
        load_dimensions(wh, sources, load_name)
    load_facts(wh, sources, load_name)
    return LoadOutcome(load_name, status)


def full_load(wh: Warehouse, sources: Sources, load_name: str = "full") -> LoadOutcome:
    """Load every delivery as one batch."""
    return run_load(wh, sources, load_name)


def incremental_load(
    wh: Warehouse, sources: Sources, deliveries: Iterable[int] | None = None, prefix: str = "delivery"
) -> list[LoadOutcome]:
    """Load numbered deliveries one at a time, in order; by default all that have rows.

    Each delivery is its own named load, so a rerun skips the deliveries
    already committed and continues with the first incomplete one.
    """
    return [run_load(wh, sources.delivery(b), f"{prefix}-{b}") for b in (sources.delivery_numbers() if deliveries is None else deliveries)]


def reset_warehouse(wh: Warehouse) -> int:
    """Empty both facts and three dimensions; their keys restart at 1.

    The tag dimension keeps its rows and keys.  Facts and the dimensions
    they reference are hidden in one commit, so no fact ever refers to a
    missing dimension row.
    """
    return wh.reset(RESET_TABLES)


def load_csv_folder(spark, folder: str, wh: Warehouse, batch_no: int = 1,
                    load_name: str | None = None, line_end: str | None = None) -> LoadOutcome:
    """Extract, clean and load one folder of movies.csv, ratings.csv and tags.csv.

    The whole pipeline in one call: the three CSV scans, cleaning, the
    dimension commit and the fact commit.  The load name defaults to the
    delivery number and the state of the files, so running the same delivery
    again is skipped and other files are loaded.
    """
    from reelhouse.sources.csv import read_csv_sources

    sources = read_csv_sources(spark, folder, batch_no, line_end=line_end)
    return run_load(wh, sources, load_name or f"csv-{batch_no}-{input_version(spark, folder)}")
