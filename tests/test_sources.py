"""Parquet deliveries bind columns by name and keep every row as delivered."""

from __future__ import annotations

import datetime

from reelhouse.sources.tables import read_sources


def test_reordered_columns_and_narrower_types_still_load(spark, scratch):
    # Made-up delivery: columns in another order, ids as 32-bit integers, an
    # extra column, and the odd values the scans must keep or null.
    landed = datetime.datetime(2001, 1, 1, 12, 0)
    spark.createDataFrame(
        [(1, "NA", 7, "Drama|", 3, "x"), (2, " Title ", 8, "", 3, "y")],
        "src_line int, title string, movie_id int, genres string, batch_no int, extra string",
    ).write.parquet(f"{scratch}/movies.parquet")
    spark.createDataFrame(
        [(4.5, 10, 7, 946684800, 1, landed), (float("nan"), 10, 7, 0, 1, landed),
         (4.5, 10, 7, 946684800, 1, landed)],
        "rating double, user_id int, movie_id int, ts long, batch_no int, landed_at timestamp",
    ).write.parquet(f"{scratch}/ratings.parquet")
    spark.createDataFrame(
        [("null", 10, 7, 946684800, 1, landed), ("  Fun", 10, 7, 946684800, 1, landed)],
        "tag string, user_id int, movie_id int, ts long, batch_no int, landed_at timestamp",
    ).write.parquet(f"{scratch}/tags.parquet")

    src = read_sources(spark, scratch)
    movies = sorted(tuple(r) for r in src.movies.collect())
    assert src.movies.columns == ["movie_id", "title", "genres", "batch_no", "src_line"]
    assert movies == [(7, None, "Drama|", 3, 1), (8, " Title ", None, 3, 2)]
    ratings = src.ratings.collect()
    assert [f.dataType.simpleString() for f in src.ratings.schema.fields][:4] == [
        "bigint", "bigint", "double", "bigint"]
    assert sorted((r.rating is None, r.ts) for r in ratings) == [
        (False, 946684800), (False, 946684800), (True, 0)]
    assert sorted(r.tag for r in src.tags.collect() if r.tag is not None) == ["  Fun"]
    assert src.tags.count() == 2
