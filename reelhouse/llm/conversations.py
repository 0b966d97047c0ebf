"""Repairing the structure of conversations with the lightest set of edits.

A sound conversation may open with a system turn, and then user and assistant
take turns, ending with the assistant.  Rows are kept, given another role or
deleted, and empty turns are inserted.  Every edit has a cost and a letter, and
of the cheapest repairs the one whose letters, its audit, come first wins.

Repairs are derivations in a weighted hypergraph.  An item says that some rows,
entered in one state of the conversation, are repaired so as to leave it in
another.  An agenda holds derived items, pops the lightest by cost and then
audit, and derives further items from it, until all wanted ones are final
(Knuth's generalisation of Dijkstra's algorithm).  No deduction makes an item
lighter or reorders two, so a popped item is never improved.

Long conversations are repaired in blocks: each gives its lightest repair between
any two states, and items of neighbouring blocks join into items of both.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import scratch_path

BLOCK_ROWS = 256

# What each edit costs.  A truncated row that stays costs extra.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# State of a conversation by the initial of its last role, "" at its start, and
# which initials may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = tuple(FOLLOWS)
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

SPACE = r"[\x20\x09-\x0D]"

# Lightest repair (cost, audit) from the first state to the second.
Items = dict[tuple[str, str], tuple[int, str]]


def lightest_repairs(roles: str, faults: str) -> Items:
    """Repairs of a few rows between all pairs of states.

    ``roles`` holds each row's initial, ``faults`` its fault: ``b`` and ``d``
    (blank, duplicate) must go, ``t`` (truncated) may, ``-`` is none.
    """
    # An item (row, state, end) repairs the rows from ``row`` on, from ``state`` to ``end``.
    # Rows done stand before the audit: a deduction adds a row or raises the cost.
    agenda = [(0, 0, "", len(roles), state, state) for state in STATES]
    final: dict[tuple[int, str, str], tuple[int, str]] = {}
    # A conversation never returns to its start, and only a kept row brings a system turn.
    keeps_system = any(r == "s" and f not in "bd" for r, f in zip(roles, faults))
    wanted = {(a, b) for a in STATES for b in STATES if a == b or b in ROLES or (a, b) == ("", "s") and keeps_system}
    found: Items = {}
    while len(found) < len(wanted):
        cost, done, audit, row, state, end = heapq.heappop(agenda)
        if (row, state, end) in final:
            continue
        final[row, state, end] = cost, audit
        if row == 0:
            found[state, end] = cost, audit
        before = [s for s in STATES if state and state in FOLLOWS[s]]
        if state in ROLES:
            for s in before:
                heapq.heappush(agenda, (cost + INSERT, done, "I" + audit, row, s, end))
        if row == 0:
            continue
        role, fault = roles[row - 1], faults[row - 1]
        heapq.heappush(agenda, (cost + DELETE, done + 1, "D" + audit, row - 1, state, end))
        if fault in "bd":
            continue
        stays = cost + (TRUNCATED if fault == "t" else 0)
        for s in before:
            if role == state:
                heapq.heappush(agenda, (stays, done + 1, "K" + audit, row - 1, s, end))
            if state in ROLES:
                heapq.heappush(agenda, (stays + REROLE, done + 1, "R" + audit, row - 1, s, end))
    return found


def join_items(left: Items, right: Items) -> Items:
    """Lightest repairs of two neighbouring runs of rows."""
    joined: Items = {}
    for (start, middle), (cost, audit) in left.items():
        for end in STATES:
            if (middle, end) in right:
                more, rest = right[middle, end]
                joined[start, end] = min(joined.get((start, end), (cost + more, audit + rest)), (cost + more, audit + rest))
    return joined


def whole_repair(blocks: list[Items]) -> tuple[int, str]:
    """Cost and audit of the lightest repair of all blocks in a row."""
    while len(blocks) > 1:
        pairs = [join_items(*blocks[i:i + 2]) for i in range(0, len(blocks) - 1, 2)]
        blocks = pairs + blocks[2 * len(pairs):]
    return min(blocks[0]["", end] for end in COMPLETE if ("", end) in blocks[0])


def apply_edits(roles: list[str], audit: str, spoken: int) -> list[tuple[int, str, str]]:
    """(row, edit, role) of all turns that an audit leaves; row -1 is an inserted turn.

    ``spoken`` counts the turns of user and assistant before these rows.
    """
    turns, row = [], 0
    for edit in audit:
        role = roles[row] if edit == "K" else ROLES["ua"[spoken % 2]]
        if edit != "D":
            turns.append((-1 if edit == "I" else row, edit, role))
            spoken += role[:1] != "s"
        row += edit != "I"
    return turns


@dataclass(frozen=True)
class Repaired:
    """``report``: a row per conversation.  ``turns``: the repaired conversations, in order of ``place``."""

    report: DataFrame
    turns: DataFrame


def _faults(conversations: DataFrame) -> DataFrame:
    """Rows with their first fault; repeated rows within one turn are told apart later."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("same", F.md5(F.concat("role", F.lit("\n"), "text")))
    # Rows without a turn come first.
    order = F.struct(F.col("turn").isNotNull(), "turn")
    first = rows.groupBy(F.col("conv_id").alias("c"), F.col("same").alias("s")).agg(F.min(order).alias("first"))
    rows = rows.join(first, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("same") == F.col("s")))
    said = F.regexp_replace("text", f"{SPACE}+$", "")
    fault = (F.when(said == "", "b").when(F.col("first") < order, "d")
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "t").otherwise("-"))
    return rows.select("conv_id", "turn", "role", "text", "same", fault.alias("fault"))


def _blocks(block_rows: int):
    """Cut sorted rows into blocks of one conversation and find each block's lightest repairs."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        rows: list[dict] = []
        last = None

        def block() -> pa.RecordBatch:
            roles, faults = "".join(r["role"][:1] or " " for r in rows), "".join(r["fault"] for r in rows)
            items = lightest_repairs(roles, faults)
            found = {
                "conv_id": [rows[0]["conv_id"]], "block": [place], "initials": [roles], "faults": [faults],
                "turn": [[r["turn"] for r in rows]], "role": [[r["role"] for r in rows]], "text": [[r["text"] for r in rows]],
                "states": [[f"{a}>{b}" for a, b in items]], "costs": [[c for c, _ in items.values()]], "audits": [[a for _, a in items.values()]]}
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(found.values(), (
                    kind, pa.int64(), pa.string(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()),
                    pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.string())))], list(found))

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for start in range(0, batch.num_rows, block_rows):
                for row in batch.slice(start, block_rows).to_pylist():
                    if rows and (row["conv_id"] != rows[0]["conv_id"] or len(rows) == block_rows):
                        yield block()
                        rows, place = [], place + 1
                    # Copies within one turn are neighbours; the first may be sound.
                    this = row["conv_id"], row["turn"], row["same"]
                    if this == last and row["fault"] != "b":
                        row["fault"] = "d"
                    last = this
                    rows.append(row)
        if rows:
            yield block()

    return blocks


def _plan(table: pa.Table) -> pa.Table:
    """The lightest repair of one conversation, from its blocks, and each block's part in it."""
    table = table.sort_by("block")
    rows = table.to_pylist()
    items = [{tuple(s.split(">")): (c, a) for s, c, a in zip(r["states"], r["costs"], r["audits"])} for r in rows]
    cost, audit = whole_repair(items)
    initials, faults = "".join(r["initials"] for r in rows), "".join(r["faults"] for r in rows)
    edits = np.frombuffer(audit.encode(), np.uint8)
    # Inserted turns belong to the block of the row after them, or to the last one.
    row_edits = np.flatnonzero(edits != ord("I"))
    row_ends = np.cumsum([len(r["initials"]) for r in rows])
    ends = np.append(row_edits[row_ends[:-1] - 1] + 1, len(audit)).astype(int)
    system = bool(len(row_edits)) and any(e == "K" and i == "s" for e, i in zip((chr(edits[k]) for k in row_edits), initials))
    spoken, start, parts = 0, 0, []
    for end in ends:
        parts.append((audit[start:end], spoken))
        spoken = int((edits[:end] != ord("D")).sum()) - system
        start = end
    pairs = [a + b for a, b in zip(initials, initials[1:])]
    low, high = [r["low"] for r in rows if r["low"] is not None], [r["high"] for r in rows if r["high"] is not None]
    different = sum(r["turns"] for r in rows) - sum(a["high"] is not None and a["high"] == b["low"] for a, b in zip(rows, rows[1:]))
    report = {
        "gaps": max(high) - min(low) + 1 - different if low else 0, "blank": faults.count("b"), "duplicate": faults.count("d"),
        "truncated": faults.count("t"), "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost}
    n = len(rows)
    first = [True] + [False] * (n - 1)
    columns = {"conv_id": table["conv_id"], "block": table["block"], "edits": pa.array([p for p, _ in parts]), "spoken": pa.array([max(s, 0) for _, s in parts], pa.int64()),
               "first": pa.array(first), **{k: pa.array([v] * n, pa.int64()) for k, v in report.items()},
               "audit": pa.array([audit if f else None for f in first], pa.string())}
    return pa.table(columns)


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of each block."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            left = apply_edits(row["role"], row["edits"], row["spoken"])
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id").take(pa.array([i] * len(left), pa.int32())), pa.array([row["block"]] * len(left), pa.int64()),
                pa.array(range(len(left)), pa.int32()), pa.array([None if k < 0 else row["turn"][k] for k, _, _ in left], pa.int64()),
                pa.array([r for _, _, r in left], pa.string()), pa.array(["" if k < 0 else row["text"][k] for k, _, _ in left], pa.string()),
                pa.array([e for _, e, _ in left], pa.string())], ["conv_id", "block", "row", "turn", "role", "text", "edit"])


def repair(conversations: DataFrame, block_rows: int = BLOCK_ROWS) -> Repaired:
    """Repair the rows ``conv_id``, ``turn``, ``role`` and ``text`` of all conversations.

    Turns are taken in order, those without a number first, and within one number by
    role and text.  A row's first fault counts: blank, duplicate (its role and text
    occur earlier in the conversation) or truncated (it ends without ``.``, ``!`` or
    ``?``).  A missing role or text counts as one space, and rows without ``conv_id``
    as one conversation.  Other columns are not used.  An empty table gives empty results.
    """
    spark = conversations.sparkSession
    kind = conversations.schema["conv_id"].dataType.simpleString()
    rows = _faults(conversations)
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    path = scratch_path(spark, "conversation-blocks")
    sorted_rows = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    sorted_rows.mapInArrow(_blocks(block_rows), (
        f"conv_id {kind}, block bigint, initials string, faults string, turn array<bigint>, role array<string>, text array<string>, "
        "states array<string>, costs array<bigint>, audits array<string>")).write.parquet(path)
    blocks = spark.read.parquet(path)
    counts = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"
    plans = blocks.select(
        "conv_id", "block", "initials", "faults", "states", "costs", "audits", F.array_min("turn").alias("low"), F.array_max("turn").alias("high"),
        F.size(F.array_distinct(F.array_compact("turn"))).cast("bigint").alias("turns"),
    ).groupBy("conv_id").applyInArrow(_plan, f"conv_id {kind}, block bigint, edits string, spoken bigint, first boolean, {counts}, audit string")
    plan_path = scratch_path(spark, "conversation-plans")
    plans.write.parquet(plan_path)
    plans = spark.read.parquet(plan_path)
    report = plans.where("first").select("conv_id", *[c.split()[0] for c in counts.split(", ")], "audit")
    turns = blocks.select("conv_id", "block", "turn", "role", "text").join(plans.select("block", "edits", "spoken"), "block").mapInArrow(
        _turns, f"conv_id {kind}, block bigint, row int, turn bigint, role string, text string, edit string")
    return Repaired(report, turns.select("conv_id", F.struct("block", "row").alias("place"), "turn", "role", "text", "edit"))
