"""A Parquet star-schema warehouse with a commit log.

Layout under the warehouse root::

    <table>/<segment>/part-*.parquet   immutable data segments
    _log/<commit>/part-*.json          one small record set per commit

A table is the union of its *live* segments: those named by a commit and
not cleared by a later reset.  A segment is written first and becomes
visible only when a commit names it, so a job that stops half-way leaves
files that no reader sees, and a rerun writes fresh segments instead of
appending twice.  Dimensions and facts of one load are committed in two
steps, dimensions first, which mirrors the order a relational loader uses.
Nothing is ever deleted: a reset commits a marker that hides earlier
segments, and compaction commits the marker together with one rewritten
segment.

The log records each segment's row count and key range, so table sizes
(used to bound broadcasts) and the next surrogate key come from metadata
without scanning data.  It is read with Spark and stays small: one row per
table touched by each commit.  One writer at a time is assumed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from reelhouse.operators.keys import Keyed, assign_keys
from reelhouse.schemas import TABLE_ORDER, TABLES

LOG_SCHEMA = T.StructType([
    T.StructField("commit_no", T.LongType()),
    T.StructField("entry_no", T.IntegerType()),
    T.StructField("load_name", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("first_key", T.LongType()),
    T.StructField("last_key", T.LongType()),
    T.StructField("bytes", T.LongType()),
])

STEP_CREATE = "create"
STEP_DIMENSIONS = "dimensions"
STEP_FACTS = "facts"
STEP_RESET = "reset"
STEP_COMPACT = "compact"
STEP_CLONE = "clone"


@dataclass(frozen=True)
class Segment:
    """One written data segment of a table, not necessarily committed."""

    table_name: str
    segment: str | None
    rows: int
    first_key: int
    last_key: int
    bytes: int = 0


class Warehouse:
    """Handle on a warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[tuple] | None = None
        self._last_commit: int | None = None

    # ----------------------------------------------------------------- log
    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Warehouse:
        """Create an empty warehouse of six typed tables at ``root``."""
        wh = cls(spark, root)
        if wh._read_log():
            raise FileExistsError(f"a warehouse already exists at {root}")
        wh.commit("warehouse", STEP_CREATE, [Segment(t, None, 0, 0, 0) for t in TABLE_ORDER])
        return wh

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open an existing warehouse."""
        wh = cls(spark, root)
        if not wh.log():
            raise FileNotFoundError(f"no warehouse at {root}")
        return wh

    @classmethod
    def open_or_create(cls, spark: SparkSession, root: str) -> Warehouse:
        wh = cls(spark, root)
        return wh if wh.log() else cls.create(spark, root)

    def _read_log(self) -> list[tuple]:
        try:
            rows = (
                self.spark.read.schema(LOG_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(f"{self.root}/_log")
                .collect()
            )
        except AnalysisException:
            rows = []
        self._last_commit = max((r.commit_no for r in rows), default=None)
        # Records in commit and entry order, without those two numbers.
        return [tuple(r)[2:] for r in sorted(rows, key=lambda r: (r.commit_no, r.entry_no))]

    def log(self) -> list[tuple]:
        """All commit records in commit order.

        Read once per handle; this handle's own commits extend the cached copy,
        so a long run of small commits never re-reads the whole log.
        """
        if self._log is None:
            self._log = self._read_log()
        return self._log

    def commit(self, load_name: str, step: str, entries: Iterable[Segment]) -> int:
        """Apply the entries, in order, as one commit; returns its number.

        An entry with a segment adds it to its table; an entry without one
        under the reset or compact step hides the table's earlier segments.
        """
        log = self.log()
        commit_no = 0 if self._last_commit is None else self._last_commit + 1
        rows = [
            (commit_no, i, load_name, step, s.table_name, s.segment, s.rows, s.first_key,
             s.last_key, s.bytes)
            for i, s in enumerate(entries)
        ]
        if not rows:
            rows = [(commit_no, 0, load_name, step, None, None, 0, 0, 0, 0)]
        (
            self.spark.createDataFrame(rows, LOG_SCHEMA)
            .coalesce(1)
            .write.json(f"{self.root}/_log/{commit_no:08d}-{uuid.uuid4().hex[:8]}")
        )
        self._log = log + [r[2:] for r in rows]
        self._last_commit = commit_no
        return commit_no

    def entries(self) -> list[tuple]:
        """Commit records since the last reset."""
        log = self.log()
        last = max((i for i, r in enumerate(log) if r[1] == STEP_RESET), default=-1)
        return log[last + 1:]

    def completed_steps(self, load_name: str) -> set[str]:
        """Steps of ``load_name`` committed since the last reset."""
        return {r[1] for r in self.entries() if r[0] == load_name}

    def load_names(self) -> list[str]:
        """Loads with a committed step since the last reset, in commit order."""
        seen: dict[str, None] = {}
        for r in self.entries():
            if r[1] in (STEP_DIMENSIONS, STEP_FACTS):
                seen.setdefault(r[0], None)
        return list(seen)

    # -------------------------------------------------------------- tables
    def segments(self, table_name: str) -> list[Segment]:
        """Live segments of a table, oldest first."""
        live: list[Segment] = []
        for _, step, table, seg, rows, first, last, size in self.log():
            if table != table_name:
                continue
            if seg is None and step in (STEP_RESET, STEP_COMPACT):
                live = []
            elif seg is not None:
                live.append(Segment(table, seg, rows, first, last, size or 0))
        return live

    def row_count(self, table_name: str) -> int:
        """Rows of a table, from the commit log."""
        return sum(s.rows for s in self.segments(table_name))

    def byte_size(self, table_name: str) -> int:
        """An upper estimate of the table's in-memory size, from the commit log.

        Text counts by its length; every other field as 8 bytes.  Used to
        decide whether a dimension may be broadcast.
        """
        return sum(s.bytes for s in self.segments(table_name))

    def lookup_size(self, table_name: str) -> int:
        """An upper estimate of the size of a lookup from a natural key to the table's surrogate key.

        It leaves out the titles and genres of movies, which a lookup by movie id doesn't hold.
        """
        return 16 * self.row_count(table_name) if table_name == "dim_movie" else self.byte_size(table_name)

    def next_key(self, table_name: str) -> int:
        """First surrogate key that the next insert into the table will use."""
        segs = self.segments(table_name)
        return max((s.last_key for s in segs if s.rows > 0), default=0) + 1

    def segment_path(self, table_name: str, segment: str) -> str:
        """Location of a segment; segments shared by a clone are stored as full paths."""
        if segment.startswith("/") or ":/" in segment:
            return segment
        return f"{self.root}/{table_name}/{segment}"

    def table(self, table_name: str) -> DataFrame:
        """The table's live rows."""
        schema = TABLES[table_name].schema
        paths = [self.segment_path(table_name, s.segment) for s in self.segments(table_name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_ORDER}

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) of the six tables, from the commit log."""
        rows = [(name, self.row_count(name)) for name in TABLE_ORDER]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    # -------------------------------------------------------------- writes
    def write_keyed(self, table_name: str, keyed: Keyed, load_name: str) -> Segment:
        """Write a keyed frame as a new, uncommitted segment of a table."""
        if keyed.rows == 0:
            return Segment(table_name, None, 0, keyed.first_key, keyed.last_key, 0)
        segment = self._write_segment(table_name, keyed.frame, load_name)
        return Segment(table_name, segment, keyed.rows, keyed.first_key, keyed.last_key, keyed.bytes)

    def _write_segment(self, table_name: str, rows: DataFrame, load_name: str) -> str:
        tag = re.sub(r"[^A-Za-z0-9_.-]", "_", load_name)
        segment = f"{tag}-{uuid.uuid4().hex[:12]}"
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in TABLES[table_name].schema.fields])
        typed.write.parquet(self.segment_path(table_name, segment))
        return segment

    def write_facts(self, table_name: str, rows: DataFrame, load_name: str) -> Segment:
        """Write fact rows, once, as a new, uncommitted segment with fresh row ids.

        Ids are unique and follow the largest one stored, but have gaps between
        partitions.  The row count and largest id come from the written files.
        """
        spec = TABLES[table_name]
        first = self.next_key(table_name)
        numbered = rows.withColumn(spec.primary_key, F.monotonically_increasing_id() + first)
        segment = self._write_segment(table_name, numbered, load_name)
        written = self.spark.read.schema(spec.schema).parquet(self.segment_path(table_name, segment))
        n, last = written.agg(F.count(F.lit(1)), F.max(spec.primary_key)).first()
        if n == 0:
            return Segment(table_name, None, 0, first, first - 1, 0)
        return Segment(table_name, segment, n, first, last, 8 * len(spec.schema) * n)

    def clone(self, root: str) -> Warehouse:
        """A new warehouse at ``root`` holding the same rows, without copying data.

        Segments are immutable, so the clone's first commit names this
        warehouse's live segments by their full paths.  Later writes to
        either warehouse are invisible to the other.
        """
        other = Warehouse.create(self.spark, root)
        shared = [
            Segment(t, self.segment_path(t, s.segment), s.rows, s.first_key, s.last_key, s.bytes)
            for t in TABLE_ORDER
            for s in self.segments(t)
        ]
        other.commit("clone", STEP_CLONE, shared)
        return other

    def reset(self, tables: Iterable[str]) -> int:
        """Hide every row of the given tables; their keys restart at 1."""
        return self.commit("reset", STEP_RESET, [Segment(t, None, 0, 0, 0) for t in tables])

    def compact(self, table_name: str, files: int | None = None) -> int | None:
        """Rewrite a table's live segments as one segment, in one commit.

        Rows and keys are unchanged; readers see either the old segments or
        the new one.  Worth running after many small appends, such as a
        stream's micro-batches.  Returns the commit, or None if there was
        nothing to merge.
        """
        segs = self.segments(table_name)
        if len(segs) < 2:
            return None
        rows = self.table(table_name)
        if files:
            rows = rows.repartition(files)
        first = min(s.first_key for s in segs if s.rows)
        last = max(s.last_key for s in segs if s.rows)
        segment = f"compact-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.root}/{table_name}/{segment}")
        n = sum(s.rows for s in segs)
        size = sum(s.bytes for s in segs)
        return self.commit("compact", STEP_COMPACT, [
            Segment(table_name, None, 0, 0, 0), Segment(table_name, segment, n, first, last, size),
        ])


def insert_if_absent(
    wh: Warehouse,
    table_name: str,
    candidates: DataFrame,
    order: list[str] | None = None,
    load_name: str = "insert",
) -> Segment:
    """Write the candidate members whose natural key is not stored yet.

    Stored rows are never changed: a candidate that conflicts with a stored
    member on its natural key is skipped, so the first write wins.  Returns
    the uncommitted segment; pass it to :meth:`Warehouse.commit`.
    """
    spec = TABLES[table_name]
    natural = list(spec.natural_key)
    # The files are far smaller than the rows, so Spark might broadcast a large dimension.
    stored = wh.table(table_name).select(*natural).hint("merge")
    fresh = candidates.join(stored, natural, "left_anti")
    keyed = assign_keys(fresh, spec.primary_key, order or natural, start=wh.next_key(table_name))
    return wh.write_keyed(table_name, keyed, load_name)


def append_facts(wh: Warehouse, table_name: str, rows: DataFrame, load_name: str = "append") -> Segment:
    """Write fact rows with fresh row ids; nothing is deduplicated."""
    return wh.write_facts(table_name, rows, load_name)


def create_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Create an empty warehouse of six typed tables at ``root``."""
    return Warehouse.create(spark, root)


def scan_dimension_keys(wh: Warehouse, table_name: str) -> DataFrame:
    """Every stored (surrogate key, natural key) row of a dimension, earlier loads included."""
    spec = TABLES[table_name]
    return wh.table(table_name).select(spec.primary_key, *spec.natural_key)
