"""CSV deliveries: quoting, embedded newlines, short rows, decimal ids, spaces."""

from __future__ import annotations

from pathlib import Path

from reelhouse import schemas
from reelhouse.sources.csv import read_csv_sources, scan_movies_csv, scan_ratings_csv, scan_tags_csv, write_csv_sources
from reelhouse.sources.tables import Sources


def write(folder: Path, name: str, text: str) -> str:
    path = folder / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_catalogue_lines_keep_their_text_and_order(spark, tmp_path):
    # Made-up catalogue: a title with a quoted newline, leading spaces and
    # doubled quotes, a short row, an id written as a decimal, a token title.
    path = write(tmp_path, "movies.csv", (
        "movieId,title,genres\n"
        '10,"Line one\nline two (1990)",Drama\n'
        '11,"  Spaced, ""quoted"" (2000)", Comedy|Drama\n'
        "12.0,Short\n"
        "13,N/A,(no genres listed)\n"
        "14,na,\n"
    ))
    rows = scan_movies_csv(spark, path).orderBy("src_line").collect()
    assert [r.src_line for r in rows] == [1, 2, 3, 4, 5]
    assert [r.movie_id for r in rows] == [10, 11, 12, 13, 14]
    assert rows[0].title == "Line one\nline two (1990)"
    assert rows[1].title == '  Spaced, "quoted" (2000)' and rows[1].genres == " Comedy|Drama"
    assert rows[2].title == "Short" and rows[2].genres is None
    assert rows[3].title is None
    assert rows[4].title == "na" and rows[4].genres is None


def test_events_null_tokens_and_nan(spark, tmp_path):
    ratings = write(tmp_path, "ratings.csv", (
        "userId,movieId,rating,timestamp\n"
        "0,10,4.5,946684800\n"
        "1,10,NaN,946684800\n"
        "2,10,,946684800\n"
        "3,11,4.25,0\n"
    ))
    got = sorted(tuple(r)[:4] for r in scan_ratings_csv(spark, ratings, batch_no=3).collect())
    assert got == [(0, 10, 4.5, 946684800), (1, 10, None, 946684800), (2, 10, None, 946684800),
                   (3, 11, 4.25, 0)]
    assert {r.batch_no for r in scan_ratings_csv(spark, ratings, batch_no=3).collect()} == {3}
    tags = write(tmp_path, "tags.csv", (
        "userId,movieId,tag,timestamp\n"
        '1,10," Funny ",946684800\n'
        "1,10,null,946684800\n"
        '1,10,"a, b",946684800\n'
    ))
    texts = [r.tag for r in scan_tags_csv(spark, tags).collect()]
    assert None in texts
    assert sorted(t for t in texts if t is not None) == [" Funny ", "a, b"]


def test_written_deliveries_read_back_unaltered(spark, tmp_path):
    # Made-up texts that a CSV file could damage.
    texts = ["plain", " outer spaces ", 'say "hi", twice ""', "back\\slash\\", "\\\"", "line\nfeed", "carriage\rreturn", "both\r\nof them",
             "\ttab", "# no comment", "'single'", "é é", "a,b;c|d", '"', ",", "ends with quote\""]
    movies = spark.createDataFrame([(i, t, "A|B", 1, 500 - i) for i, t in enumerate([*texts, None])], schemas.MOVIES)
    tags = spark.createDataFrame([(i, 1, t, 5, 1, None) for i, t in enumerate([*texts, None])], schemas.TAGS)
    ratings = spark.createDataFrame([(1, 1, 4.25, 5, 1, None), (None, 2, float("nan"), 6, 1, None)], schemas.RATINGS)
    write_csv_sources(Sources(movies, ratings, tags), str(tmp_path / "one"))
    back = read_csv_sources(spark, str(tmp_path / "one"), line_end="\n")
    assert {r.user_id: r.tag for r in back.tags.collect()} == dict(enumerate([*texts, None]))
    assert [r.title for r in back.movies.orderBy("src_line").collect()] == [None, *reversed(texts)]
    assert sorted((tuple(r)[:4] for r in back.ratings.collect()), key=str) == [(1, 1, 4.25, 5), (None, 2, None, 6)]
    write_csv_sources(Sources(movies.where("false"), ratings.where("false"), tags.where("false")), str(tmp_path / "none"))
    empty = read_csv_sources(spark, str(tmp_path / "none"), line_end="\n")
    assert not empty.movies.count() and not empty.ratings.count() and not empty.tags.count()
    assert [p.read_text() for p in (tmp_path / "none" / "tags.csv").glob("*.csv")] == ['"userId","movieId","tag","timestamp"\n']
