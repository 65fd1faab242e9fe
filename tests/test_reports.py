"""Rankings, summaries and daily metrics: golden fixtures and SQL oracles."""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.plans import catalog, checks, daily, rankings
from tests.fixtures import MOVIES_B1, MOVIES_B2, RATINGS_B1, RATINGS_B2, write_tables
from tests.oracle import rows_of, same_rows, sql_rows


@pytest.fixture(scope="module")
def batch1(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("b1")), [RATINGS_B1], [MOVIES_B1])


@pytest.fixture(scope="module")
def batch12(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("b12")), [RATINGS_B1, RATINGS_B2], [MOVIES_B1, MOVIES_B2])


def test_golden_batch1_rankings(spark, batch1):
    assert rows_of(rankings.top_movies(spark, batch1, min_votes=1)) == [
        (1, "Alpha (1995)", "Action|Comedy", 2, 4.5),
        (2, "Beta, The (1996)", "Comedy|Drama", 2, 3.75),
        (3, "Alpha (1995)", "Drama", 1, 2.0),
        (4, "Gamma (1997)", "(no genres listed)", 1, 0.0),
    ]
    assert rows_of(rankings.top_titles(spark, batch1, min_votes=1)) == [
        ("Beta, The (1996)", 2, 3.75),
        ("Alpha (1995)", 3, 3.67),
        ("Gamma (1997)", 1, 0.0),
    ]
    assert rows_of(rankings.top_genres_filtered(spark, batch1, min_votes=1)) == [
        ("Action", 2, 4.5),
        ("Comedy", 4, 4.13),
        ("Drama", 3, 3.17),
        ("(no genres listed)", 1, 0.0),
    ]
    assert rows_of(daily.daily_metrics(spark, batch1)) == [
        (dt.date(1970, 1, 1), 1, 1, 5.0),
        (dt.date(1970, 1, 2), 2, 2, 3.5),
        (dt.date(1970, 1, 3), 4, 3, 2.875),
    ]


def test_golden_batch1_since(spark, batch1):
    since = "1970-01-02"
    assert rows_of(rankings.top_titles(spark, batch1, min_votes=2, since=since)) == [
        ("Beta, The (1996)", 2, 3.75),
        ("Alpha (1995)", 2, 3.0),
    ]
    assert rows_of(rankings.top_genres_filtered(spark, batch1, min_votes=2, since=since)) == [
        ("Comedy", 3, 3.83),
        ("Drama", 3, 3.17),
    ]


def test_golden_two_batches(spark, batch12):
    assert rows_of(rankings.top_titles(spark, batch12, min_votes=1)) == [
        ("Alpha (1995)", 3, 4.0),
        ("Beta, The (1996)", 2, 3.75),
        ("Delta (1995)", 2, 3.0),
        ("Gamma (1997)", 1, 0.0),
    ]
    assert rows_of(rankings.top_genres_filtered(spark, batch12, min_votes=1)) == [
        ("Action", 3, 4.0),
        ("Comedy", 5, 3.9),
        ("Drama", 4, 3.38),
        ("(no genres listed)", 1, 0.0),
    ]
    assert rows_of(daily.daily_metrics(spark, batch12)) == [
        (dt.date(1970, 1, 1), 1, 1, 5.0),
        (dt.date(1970, 1, 2), 3, 3, 3.333),
        (dt.date(1970, 1, 3), 4, 3, 2.875),
        (dt.date(1970, 1, 4), 1, 1, 4.0),
    ]
    changes = rows_of(catalog.movie_changes(spark, batch12, batch=2))
    assert changes == [(3, "Alpha (1995)", "Delta (1995)", "Drama", "Drama")]


def test_parameters_are_checked(spark, batch1):
    with pytest.raises(ValueError):
        rankings.top_movies(spark, batch1, limit=0)
    with pytest.raises(ValueError):
        rankings.top_genres(spark, batch1, limit=51)
    with pytest.raises(ValueError):
        rankings.top_titles(spark, batch1, since="01/02/1970")


ORACLES = [
    ("top_movies", rankings.top_movies, rankings.TOP_MOVIES_SQL, True),
    ("top_titles", rankings.top_titles, rankings.TOP_TITLES_SQL, True),
    ("top_genres", rankings.top_genres, rankings.TOP_GENRES_SQL, True),
    ("movie_rating_summary", rankings.movie_rating_summary, rankings.MOVIE_RATING_SUMMARY_SQL, False),
    ("genre_rating_summary", rankings.genre_rating_summary, rankings.GENRE_RATING_SUMMARY_SQL, False),
    ("daily_metrics", daily.daily_metrics, daily.DAILY_METRICS_SQL, True),
    ("explode_movie_genres", catalog.explode_movie_genres, catalog.EXPLODE_MOVIE_GENRES_SQL, False),
    ("shared_titles", catalog.shared_titles, catalog.SHARED_TITLES_SQL, False),
    ("unknown_movie_ratings", catalog.unknown_movie_ratings, catalog.UNKNOWN_MOVIE_RATINGS_SQL, False),
    ("join_ratings_movies", catalog.join_ratings_movies, catalog.JOIN_RATINGS_MOVIES_SQL, False),
    ("conform_ratings", catalog.conform_ratings_rows, catalog.CONFORM_RATINGS_SQL, False),
    ("movie_changes", catalog.movie_changes, catalog.MOVIE_CHANGES_SQL, False),
    ("check_rating_range", checks.check_rating_range, checks.CHECK_RATING_RANGE_SQL, False),
    ("check_rating_keys_not_null", checks.check_rating_keys_not_null, checks.CHECK_RATING_KEYS_NOT_NULL_SQL, False),
    ("check_rating_duplicates", checks.check_rating_duplicates, checks.CHECK_RATING_DUPLICATES_SQL, False),
    ("check_movie_id_not_null", checks.check_movie_id_not_null, checks.CHECK_MOVIE_ID_NOT_NULL_SQL, False),
    ("check_movie_title_not_null", checks.check_movie_title_not_null, checks.CHECK_MOVIE_TITLE_NOT_NULL_SQL, False),
    ("duplicate_rating_keys", checks.duplicate_rating_keys, checks.DUPLICATE_RATING_KEYS_SQL, False),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,ordered", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, data_root, which, name, fn, sql, ordered):
    source = f"{data_root}/{which}"
    assert same_rows(rows_of(fn(spark, source)), sql_rows(source, sql), ordered)
