"""Column functions: missing tokens, genre splitting, zone-free dates, scale."""

from __future__ import annotations

import datetime

import pytest

from reelhouse.functions import (
    MISSING_VALUE_TOKENS,
    calendar_parts,
    epoch_to_date,
    epoch_to_timestamp,
    is_missing_text,
    null_if_missing,
    split_genres,
)


def test_missing_tokens_match_whole_values_case_sensitively(spark):
    values = [*MISSING_VALUE_TOKENS, " NA", "na", "NA ", "Nan", "Drama", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", null_if_missing("v").alias("n"), is_missing_text("v").alias("m")).collect()
    for v, n, m in got:
        missing = v is None or v in MISSING_VALUE_TOKENS
        assert m == missing
        assert n == (None if missing else v)


def test_split_genres_keeps_empty_pieces_and_spaces(spark):
    cases = {
        "A||B": ["A", "", "B"],
        "A|": ["A", ""],
        "|A": ["", "A"],
        " Drama| comedy": [" Drama", " comedy"],
        "Desconhecido": ["Desconhecido"],
        "(no genres listed)": ["(no genres listed)"],
        "A|B|A": ["A", "B", "A"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "g string")
    for g, parts in df.select("g", split_genres("g")).collect():
        assert parts == cases[g]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_epoch_conversion_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(946684799,), (946684800,), (0,), (951782400,)], "ts long")
        got = {r[0]: (r[1], r[2]) for r in df.select(
            "ts", epoch_to_timestamp("ts"), epoch_to_date("ts")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got[946684799] == (datetime.datetime(1999, 12, 31, 23, 59, 59), datetime.date(1999, 12, 31))
    assert got[946684800] == (datetime.datetime(2000, 1, 1), datetime.date(2000, 1, 1))
    assert got[0][1] == datetime.date(1970, 1, 1)
    assert got[951782400][1] == datetime.date(2000, 2, 29)


def test_calendar_parts(spark):
    df = spark.createDataFrame([(datetime.date(2000, 4, 1),), (datetime.date(1999, 12, 31),)], "date date")
    rows = {r["date"]: r for r in calendar_parts(df, "date").collect()}
    assert (rows[datetime.date(2000, 4, 1)]["quarter"], rows[datetime.date(2000, 4, 1)]["day"]) == (2, 1)
    assert (rows[datetime.date(1999, 12, 31)]["month"], rows[datetime.date(1999, 12, 31)]["quarter"]) == (12, 4)


def test_nan_rating_is_missing(spark):
    from reelhouse.operators.cleaning import drop_incomplete_ratings

    rows = [(1, 1, float("nan"), 5), (1, 1, None, 5), (1, 1, 3.0, 5), (None, 1, 3.0, 5), (1, 1, 0.0, 0)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    kept = drop_incomplete_ratings(df).select("rating", "ts").collect()
    assert sorted(tuple(r) for r in kept) == [(0.0, 0), (3.0, 5)]
