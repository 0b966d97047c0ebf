"""A small made-up delivery, read from real CSV files, loaded and reported on."""

from __future__ import annotations

from pathlib import Path

import pytest

from reelhouse.plans import reports
from reelhouse.plans.load import full_load
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.csv import read_csv_sources, scan_movies_csv

EDGE = str(Path(__file__).parent / "fixtures" / "edge")


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    wh = Warehouse.create(spark, str(tmp_path_factory.mktemp("edge") / "wh"))
    full_load(wh, read_csv_sources(spark, EDGE))
    return wh


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_catalogue_csv_dialect(spark):
    movies = scan_movies_csv(spark, f"{EDGE}/movies.csv").orderBy("src_line").collect()
    assert [m.src_line for m in movies] == list(range(1, 9))
    assert movies[1].title == "Bravo, The (2001)"
    assert movies[2].title == 'Say "Hi", Bob (2010)'
    assert movies[3].title is None and movies[6].title is None
    assert movies[4].genres is None
    assert movies[4].title == "Écho (1999)"


def test_table_sizes(loaded):
    assert dict(rows(loaded.row_counts())) == {
        "dim_movie": 9, "dim_user": 4, "dim_tag": 6, "dim_date": 5, "fact_rating": 8, "fact_tag": 5,
    }
    for name in ("dim_movie", "fact_rating", "fact_tag"):
        assert loaded.table(name).count() == loaded.row_count(name)


def test_first_title_wins_and_last_genre_is_rated(loaded):
    dim = {(r.movie_id, r.genre): r.title for r in loaded.table("dim_movie").collect()}
    assert dim[(2, "Drama")] == "Bravo, The (2001)"
    assert dim[(4, "Horror")] == "Desconhecido"
    assert dim[(5, "Desconhecido")] == "Écho (1999)"
    assert (3, "Drama") in dim and (3, "Comedy") in dim


def test_title_reports(loaded):
    assert rows(reports.top_rated_titles(loaded, count_above=1)) == [
        ("Alpha (1995)", 3.5), ("Desconhecido", 2.5)]
    assert rows(reports.most_rated_titles(loaded)) == [
        ("Alpha (1995)", 3), ("Desconhecido", 3), ("Bravo, The (2001)", 1), ('Say "Hi", Bob (2010)', 1)]
    assert rows(reports.popularity_vs_rating(loaded, count_above=1)) == [
        ("Alpha (1995)", 3, 3.5), ("Desconhecido", 3, 2.5)]
    assert rows(reports.popular_low_rated(loaded, count_above=1)) == [("Desconhecido", 3, 2.5)]
    assert rows(reports.top_rated_titles(loaded)) == []


def test_genre_reports(loaded):
    assert rows(reports.genre_popularity(loaded)) == [
        ("Comedy", 3), ("Sci-Fi", 2), ("(no genres listed)", 1), ("Drama", 1), ("Horror", 1)]
    got = rows(reports.genre_average_rating(loaded))
    assert [g for g, _ in got] == ["Comedy", "Sci-Fi", "Drama", "(no genres listed)", "Horror"]
    assert got[0][1] == pytest.approx(11.5 / 3)


def test_year_user_value_reports(loaded):
    assert rows(reports.ratings_per_year(loaded)) == [(1999, 1), (2000, 7)]
    assert rows(reports.busiest_years(loaded)) == [(2000, 7), (1999, 1)]
    assert rows(reports.most_active_users(loaded)) == [(2, 4), (0, 2), (1, 2)]
    assert rows(reports.rating_distribution(loaded)) == [
        (0.5, 1), (1.5, 1), (2.5, 1), (3.0, 1), (3.5, 2), (4.0, 1), (5.0, 1)]


def test_tag_reports(loaded):
    assert rows(reports.top_tags(loaded)) == [("funny", 3), ("Funny", 1), ("quiet", 1)]
    got = rows(reports.tag_average_rating(loaded))
    assert [t for t, _ in got] == ["funny", "Funny"]
    assert got[0][1] == pytest.approx(4.1) and got[1][1] == pytest.approx(3.0)


def test_counts_sum_to_the_fact(loaded):
    n = loaded.row_count("fact_rating")
    assert sum(r[1] for r in rows(reports.genre_popularity(loaded))) == n
    assert sum(r[1] for r in rows(reports.ratings_per_year(loaded))) == n
    assert sum(r[1] for r in rows(reports.rating_distribution(loaded))) == n


def test_ratings_count_under_every_listed_genre(loaded):
    got = rows(reports.ratings_per_listed_genre(loaded))
    assert [(g, n) for g, n, _ in got] == [
        ("Comedy", 3), ("Action", 2), ("Drama", 2), ("Sci-Fi", 2), ("(no genres listed)", 1), ("Horror", 1)]
    assert {g: m for g, _, m in got}["Drama"] == pytest.approx(2.75)


def test_popularity_rating_correlation(loaded):
    (n, correlation), = rows(reports.popularity_rating_correlation(loaded, count_above=0))
    assert n == 4 and correlation == pytest.approx(0.5 / 2.75**0.5)
    # Both titles with several ratings have three of them.
    assert rows(reports.popularity_rating_correlation(loaded, count_above=1)) == [(2, None)]
    assert rows(reports.popularity_rating_correlation(loaded)) == [(0, None)]


def test_user_cohort_retention(loaded):
    assert rows(reports.user_cohort_retention(loaded)) == [
        (1999, 1999, 1, 1, 1.0), (1999, 2000, 1, 1, 1.0), (2000, 2000, 2, 6, 1.0)]
