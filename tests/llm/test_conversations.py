"""Conversation repair against trying out all edits.  All chat turns are made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest

from reelhouse.llm import conversations

SOUND = "user", "assistant"


def all_repairs(rows, start, inserted=2):
    """Every (cost, audit) that turns (initial, fault) rows into a sound conversation."""
    found = []

    def go(i, state, cost, audit, left):
        if i == len(rows) and state in ("", "a"):
            found.append((cost, audit))
        if left:
            for role in "ua":
                if role in conversations.FOLLOWS[state]:
                    go(i, role, cost + 5, audit + "I", left - 1)
        if i < len(rows):
            role, fault = rows[i]
            go(i + 1, state, cost + 2, audit + "D", left)
            if fault not in "bd":
                stays = cost + 5 * (fault == "t")
                if role in conversations.FOLLOWS[state]:
                    go(i + 1, role, stays, audit + "K", left)
                for new in "ua":
                    if new in conversations.FOLLOWS[state]:
                        go(i + 1, new, stays + 1, audit + "R", left)

    go(0, start, 0, "", inserted)
    return min(found)


def test_agenda_finds_the_lightest_repair():
    rng = random.Random(3)
    for _ in range(300):
        rows = [(rng.choice("suuaa "), rng.choice("----tbd")) for _ in range(rng.randrange(1, 7))]
        cut = rng.randrange(len(rows) + 1)
        blocks = [conversations.lightest_repairs("".join(r for r, _ in part), "".join(f for _, f in part))
                  for part in (rows[:cut], rows[cut:])]
        assert conversations.whole_repair(blocks) == all_repairs(rows, ""), rows


def repaired(spark, rows, **options):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    result = conversations.repair(table, **options)
    turns = {}
    for t in result.turns.orderBy("conv_id", "place").collect():
        turns.setdefault(t.conv_id, []).append((t.role, t.text))
    return {r.conv_id: r for r in result.report.collect()}, turns


def test_faults_and_edits(spark):
    report, turns = repaired(spark, [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi.", "x"),
        # The same turn twice, an empty one, a gap, and an answer without an end.
        (2, 0, "user", "Why?", ""), (2, 0, "user", "Why?", ""), (2, 1, "assistant", " ", ""), (2, 5, "user", "So.", ""), (2, 6, "assistant", "and then", ""),
        (3, None, None, None, None),
        (4, None, "user", "First!", ""), (4, 1, "user", "Second!", "")])
    assert (report[1].cost, report[1].audit, turns[1][0]) == (0, "KKK", ("system", "Be kind."))
    assert tuple(report[2]) == (2, 3, 1, 1, 1, 1, 7, "KDDRD")
    assert turns[2] == [("user", "Why?"), ("assistant", "So.")]
    assert (report[3].blank, report[3].audit, report[3].gaps) == (1, "D", 0) and 3 not in turns
    assert (report[4].audit, report[4].illegal) == ("KR", 1)
    assert turns[4] == [("user", "First!"), ("assistant", "Second!")]


@pytest.mark.parametrize("block_rows", [1, 7])
def test_blocks_give_the_result_of_the_whole(spark, block_rows):
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "No.", "", "Well", f"Number {t}."]), "")
            for c, t in itertools.product(range(6), range(20)) if rng.random() < 0.9]
    whole, turns = repaired(spark, rows)
    parts, part_turns = repaired(spark, rows, block_rows=block_rows)
    assert whole == parts and turns == part_turns
    for lines in turns.values():
        roles = [r for r, _ in lines if r != "system"]
        assert roles == list(SOUND) * (len(roles) // 2)


def test_empty_table(spark):
    report, turns = repaired(spark, [])
    assert not report and not turns
