"""Hand-made rows that pin down the analyses' exact semantics.

The catalog rows are made up for the test. Spaces are significant: list
tokens after a comma keep their leading space, one date has a leading
space, one description holds a double space.
"""

import math

import pytest

from marquee.plans import analyses, views
from marquee.schema import TITLES_SCHEMA

ROWS = [
    ["s1", "Movie", "Alpha", "Ann", "X, Y", "US", "January 1, 2019", 1995, "PG", "90 min", "Drama, Comedy", "I run the race"],
    ["s2", "Movie", "Beta", "Ann", None, "US, UK", " March 4, 2020", 2015, "PG", "100 min", "Drama", "I run, I win"],
    ["s3", "Movie", "Gamma", "Bob, Ann", "Y, X", "US, FR", "May 5, 2020", 2020, "PG", "120 min", "Comedy, Drama", "A race"],
    ["s4", "TV Show", "Delta", None, "X", "US", "June 6, 2021", 2014, "TV-MA", "1 Season", "Drama", "win"],
    ["s5", "TV Show", "Echo", "Bob", "Z", ", UK", None, 2020, "TV-MA", "3 Seasons", "Docs", "deep  sea"],
    ["s6", "Movie", "Foxtrot", "Cy", "Z", None, "July 7, 2021", 2020, None, None, "Drama", None],
    ["s7", "Movie", "Golf", "Cy", "X", "US", "July 8, 2021", 1980, None, "80 min", "Drama", "the race"],
    ["s8", "Movie", "Hotel", "Di", "X", "UK", "August 9, 2021", 1999, "PG", "95 min", "Comedy", "fun"],
    ["s9", "Movie", "India", "Di", "", "UK", None, 2020, "PG", "105 min", "Comedy", ""],
]

EXPECTED = {
    "genre_share": [("Drama", "54.55%"), ("Comedy", "36.36%"), ("Docs", "9.09%")],
    "dominant_genre": [("Drama", 6)],
    "genre_disparity": [(5,)],
    "genre_variability": [("Drama", 1.08), ("Comedy", 0.71), ("Docs", 0.71)],
    "genre_trend": [("Drama", 1.0), ("Comedy", 0.0)],
    "type_variability": [("Movie", 0.85), ("TV Show", 0.28)],
    "type_trend": [("Movie", 0.04), ("TV Show", 0.0)],
    "era_addition_trend": [("Movie", -1.0, 0.5), ("TV Show", None, None)],
    "recent_top_genres": [("FR", "Comedy, Drama", None), ("UK", "Comedy, Drama", "Docs"), ("US", "Drama", None)],
    "consistent_genres": [("FR", "Comedy, Drama", None), ("UK", "Comedy", None), ("US", "Drama", None)],
    "top_directors_by_rating": [("PG", "Ann, Di", None), ("TV-MA", None, "Bob")],
    "biggest_titles_by_director": [(" Ann", "Gamma"), ("Ann", "Beta"), ("Bob", "Gamma"), ("Cy", "Foxtrot, Golf"), ("Di", "India")],
    "top_countries_by_rating": [("PG", "UK"), ("TV-MA", ",  UK, US"), (None, "US")],
    "top_actors_by_rating": [("PG", "X"), ("TV-MA", "X, Z")],
    "rating_release_consistency": [("PG", 0.43, 0.0), ("TV-MA", 0.0, None), (None, 0.0, None)],
    "duration_trend_by_rating": [("PG", 0.73, None), ("TV-MA", None, 0.33)],
    "genre_keywords": [(" Comedy", "i, race, run"), (" Drama", "race"), ("Comedy", "fun, race"), ("Docs", ", deep, sea"), ("Drama", "i")],
}


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame(ROWS, TITLES_SCHEMA)


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_edge_case(titles, name):
    got = sorted((tuple(r) for r in getattr(analyses, name)(titles).collect()), key=_key)
    want = sorted(EXPECTED[name], key=_key)
    assert len(got) == len(want), got
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)


def test_view_sizes(titles):
    sizes = [
        views.genre_counts(titles).count(),
        views.yearly_releases(titles).count(),
        views.country_genres(titles).count(),
        views.director_credits(titles).count(),
        views.rating_details(titles).count(),
    ]
    assert sizes == [3, 7, 13, 9, 9]


def test_empty_catalog(spark):
    empty = spark.createDataFrame([], TITLES_SCHEMA)
    for name in EXPECTED:
        rows = getattr(analyses, name)(empty).collect()
        if name == "genre_disparity":
            assert [tuple(r) for r in rows] == [(None,)]
        else:
            assert rows == [], name


def test_release_year_nulls_sort_last(spark):
    rows = [r[:7] + [None] + r[8:] for r in ROWS[:2]] + ROWS[2:4]
    df = views.catalog_by_release_year(spark.createDataFrame(rows, TITLES_SCHEMA))
    years = [r.release_year for r in df.collect()]
    assert years == [2014, 2020, None, None]


def test_null_release_year_is_in_newer_era(spark):
    rows = [
        ["a", "Movie", "t", None, None, None, "May 1, 2019", None, None, None, None, None],
        ["b", "Movie", "t", None, None, None, "May 1, 2020", None, None, None, None, None],
        ["c", "Movie", "t", None, None, None, "May 1, 2020", 2001, None, None, None, None],
    ]
    out = analyses.era_addition_trend(spark.createDataFrame(rows, TITLES_SCHEMA)).collect()
    assert [tuple(r) for r in out] == [("Movie", 1.0, None)]
