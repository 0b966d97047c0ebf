"""Loads in sequence: twice, a changed catalogue, reset, reload, resume, failure."""

from __future__ import annotations

from pathlib import Path

import pytest

from reelhouse import schemas
from reelhouse.operators.cleaning import MissingMovieIdError
from reelhouse.operators.keys import assign_keys
from reelhouse.plans import reports
from reelhouse.plans.load import fact_rows, full_load, incremental_load, load_dimensions, reset_warehouse, run_load
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.csv import read_csv_sources
from reelhouse.sources.tables import Sources

EDGE = str(Path(__file__).parent / "fixtures" / "edge")


def counts(wh):
    return {r[0]: r[1] for r in wh.row_counts().collect()}


def keys(wh, table, cols):
    return sorted(tuple(r) for r in wh.table(table).select(*cols).collect())


def test_same_load_name_is_skipped_new_name_doubles_facts(spark, scratch):
    src = read_csv_sources(spark, EDGE)
    wh = Warehouse.create(spark, f"{scratch}/wh")
    assert full_load(wh, src).status == "loaded"
    before = keys(wh, "dim_movie", ["movie_key", "movie_id", "genre", "title"])
    assert full_load(wh, src).status == "skipped"
    assert counts(wh)["fact_rating"] == 8
    assert full_load(wh, src, load_name="again").status == "loaded"
    c = counts(wh)
    assert (c["fact_rating"], c["fact_tag"], c["dim_movie"], c["dim_tag"]) == (16, 10, 9, 6)
    assert keys(wh, "dim_movie", ["movie_key", "movie_id", "genre", "title"]) == before
    ids = [r.rating_id for r in wh.table("fact_rating").collect()]
    assert len(set(ids)) == 16
    genre_means = dict(r for r in (tuple(x) for x in reports.genre_average_rating(wh).collect()))
    assert genre_means["Comedy"] == pytest.approx(11.5 / 3)
    assert dict(tuple(x) for x in reports.tag_average_rating(wh).collect())["funny"] == pytest.approx(4.1)


def test_changed_catalogue_keeps_old_title_and_adds_genre(spark, scratch):
    src = read_csv_sources(spark, EDGE)
    wh = Warehouse.create(spark, f"{scratch}/wh")
    full_load(wh, src)
    # Made-up second delivery: movie 2 retitled with an added genre, and one rating of it.
    movies = spark.createDataFrame([(2, "Bravo II", "Drama|War", 2, 100)], schemas.MOVIES)
    ratings = spark.createDataFrame([(9, 2, 4.0, 946684800, 2, None)], schemas.RATINGS)
    tags = spark.createDataFrame([], schemas.TAGS)
    run_load(wh, Sources(movies, ratings, tags), "second")
    dim = {(r.movie_id, r.genre): r.title for r in wh.table("dim_movie").collect()}
    assert len(dim) == 10
    assert dim[(2, "Drama")] == "Bravo, The (2001)" and dim[(2, "War")] == "Bravo II"
    titles = dict(tuple(r) for r in reports.most_rated_titles(wh).collect())
    assert titles["Bravo II"] == 1 and titles["Bravo, The (2001)"] == 1
    genres = dict(tuple(r) for r in reports.genre_popularity(wh).collect())
    assert genres["War"] == 1


def test_reset_keeps_tags_and_reload_equals_one_load(spark, scratch):
    src = read_csv_sources(spark, EDGE)
    one = Warehouse.create(spark, f"{scratch}/one")
    full_load(one, src)
    wh = Warehouse.create(spark, f"{scratch}/wh")
    full_load(wh, src)
    tags_before = keys(wh, "dim_tag", ["tag_key", "tag"])
    reset_warehouse(wh)
    c = counts(wh)
    assert c == {"dim_movie": 0, "dim_user": 0, "dim_tag": 6, "dim_date": 0, "fact_rating": 0, "fact_tag": 0}
    assert wh.next_key("fact_rating") == 1 and wh.next_key("dim_user") == 1
    assert full_load(wh, src).status == "loaded"
    assert counts(wh) == counts(one)
    assert keys(wh, "dim_tag", ["tag_key", "tag"]) == tags_before
    for report in ("top_tags", "tag_average_rating", "genre_popularity", "most_rated_titles"):
        fn = reports.STANDARD_REPORTS[report]
        assert [tuple(r) for r in fn(wh).collect()] == [tuple(r) for r in fn(one).collect()]


def test_resume_after_a_stop_between_commits(spark, scratch):
    src = read_csv_sources(spark, EDGE)
    one = Warehouse.create(spark, f"{scratch}/one")
    full_load(one, src)
    wh = Warehouse.create(spark, f"{scratch}/wh")
    load_dimensions(wh, src, "full")
    partial = fact_rows(wh, src)["fact_rating"].limit(3)
    wh.write_keyed("fact_rating", assign_keys(partial, "rating_id", start=1), "full")
    assert counts(wh)["fact_rating"] == 0
    assert full_load(wh, src).status == "resumed"
    assert counts(wh) == counts(one)
    cols = ["date_key", "user_key", "movie_key", "rating"]
    assert keys(wh, "fact_rating", cols) == keys(one, "fact_rating", cols)


def test_missing_movie_id_fails_before_writing(spark, scratch):
    wh = Warehouse.create(spark, f"{scratch}/wh")
    # Made-up catalogue line without an id.
    movies = spark.createDataFrame([(None, "X", "Drama", 1, 1), (1, "Y", "Drama", 1, 2)], schemas.MOVIES)
    ratings = spark.createDataFrame([(1, 1, 3.0, 946684800, 1, None)], schemas.RATINGS)
    with pytest.raises(MissingMovieIdError):
        full_load(wh, Sources(movies, ratings, spark.createDataFrame([], schemas.TAGS)))
    assert all(v == 0 for v in counts(wh).values())


def test_incremental_load_resolves_against_what_is_stored(spark, scratch):
    # Made-up deliveries: movie 5 is catalogued only in delivery 2.
    movies = spark.createDataFrame([(1, "One", "A|B", 1, 1), (5, "Five", "C", 2, 2), (1, "Uno", "A|B|D", 2, 3)],
                                   schemas.MOVIES)
    ratings = spark.createDataFrame([
        (1, 1, 4.0, 946684800, 1, None), (1, 5, 3.0, 946684800, 1, None),
        (2, 5, 2.0, 946771200, 2, None), (2, 1, 5.0, 946771200, 2, None),
    ], schemas.RATINGS)
    tags = spark.createDataFrame([
        (2, 1, "t", 946684800, 1, None),  # user 2 has no rating yet in delivery 1
        (1, 1, "t", 946771200, 2, None),
    ], schemas.TAGS)
    wh = Warehouse.create(spark, f"{scratch}/wh")
    outcomes = incremental_load(wh, Sources(movies, ratings, tags), range(1, 3))
    assert [o.status for o in outcomes] == ["loaded", "loaded"]
    assert [o.status for o in incremental_load(wh, Sources(movies, ratings, tags), range(1, 3))] == [
        "skipped", "skipped"]
    fact = wh.table("fact_rating").join(wh.table("dim_movie"), "movie_key")
    got = sorted((r.movie_id, r.genre, r.rating) for r in fact.collect())
    assert got == [(1, "B", 4.0), (1, "D", 5.0), (5, "C", 2.0)]
    assert wh.row_count("fact_tag") == 1


def test_compaction_keeps_rows_and_keys(spark, scratch):
    src = read_csv_sources(spark, EDGE)
    wh = Warehouse.create(spark, f"{scratch}/wh")
    full_load(wh, src)
    full_load(wh, src, load_name="again")
    before = keys(wh, "fact_rating", ["rating_id", "date_key", "user_key", "movie_key", "rating"])
    assert len(wh.segments("fact_rating")) == 2
    assert wh.compact("fact_rating", files=2) is not None
    assert len(wh.segments("fact_rating")) == 1
    assert keys(wh, "fact_rating", ["rating_id", "date_key", "user_key", "movie_key", "rating"]) == before
    assert wh.next_key("fact_rating") == 17
    reopened = Warehouse.open(spark, wh.root)
    assert keys(reopened, "fact_rating", ["rating_id", "date_key", "user_key", "movie_key", "rating"]) == before
    assert reopened.completed_steps("again") == {"dimensions", "facts"}


def test_other_folders_and_late_tables_are_loaded(spark, scratch):
    """A second CSV folder, a ninth delivery and one without catalogue lines all arrive."""
    import shutil
    from pathlib import Path

    from reelhouse.plans.load import load_csv_folder

    edge = str(Path(__file__).parent / "fixtures" / "edge")
    shutil.copytree(edge, f"{scratch}/second")
    # A made-up tag with a line break inside.
    with open(f"{scratch}/second/tags.csv", "a", encoding="utf-8") as tags:
        tags.write('1,1,"two\nlines",0\n')
    wh = Warehouse.create(spark, f"{scratch}/two-folders")
    assert load_csv_folder(spark, edge, wh).status == "loaded"
    assert load_csv_folder(spark, edge, wh).status == "skipped"
    once = wh.row_count("fact_rating")
    assert load_csv_folder(spark, f"{scratch}/second", wh).status == "loaded"
    assert wh.row_count("fact_rating") == 2 * once
    assert wh.table("dim_tag").where("tag = 'two\nlines'").count() == 1

    movies = spark.createDataFrame([(1, "A", "X", 1, 1)], "movie_id long, title string, genres string, batch_no int, src_line long")
    ratings = spark.createDataFrame([(7, 1, 4.0, 0, 2), (8, 1, 3.0, 0, 9)], "user_id long, movie_id long, rating double, ts long, batch_no int"
                                    ).selectExpr("*", "timestamp'2020-01-01' landed_at")
    tags = spark.createDataFrame([], "user_id long, movie_id long, tag string, ts long, batch_no int, landed_at timestamp")
    wh = Warehouse.create(spark, f"{scratch}/nine")
    incremental_load(wh, Sources(movies, ratings, tags))
    assert wh.row_count("fact_rating") == 2
