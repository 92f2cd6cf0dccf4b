"""Statistics, people and change reports against results worked out by hand. All rows are made up."""

import datetime as dt

import pytest

from marquee.plans import catalog_stats, changes, people
from marquee.schema import CHANGES_SCHEMA, TITLES_SCHEMA

FILM = ["s1", "Movie", "Alpha", "Ann", "X, Y", "US", "January 1, 2019", 1995, "PG", "90 min", "Drama, Comedy", "one"]
ROWS = [
    FILM,
    ["s2", "Movie", "Beta", "Ann", None, "US", " March 4, 2020", 2015, "PG", "100 min", "Drama", "two"],
    ["s3", "Movie", "Gamma", "Bob, Ann", "Y", "US, FR", "May 5, 2020", 2020, "PG", "120 min", "Drama", "three"],
    ["s4", "TV Show", "Delta  Two", None, "X", "US", "June 6, 2021", 2014, "TV-MA", "1 Season", "Drama", "four"],
    ["s5", "TV Show", "Echo", "Bob", "Z", "UK", None, 2020, "TV-MA", "3 Seasons", "Docs", "five"],
    ["s6", "Movie", "Delta Two", "", "Z", None, "July 7, 2021", 2014, None, None, "Drama", None],
    ["s10", "TV Show", " delta two", "Ann, Bob, Ann", None, None, "2019-02-01", 2014, None, None, None, None],
    ["s7", "Movie", "Golf", "Cy", "X", "US", "sometime", None, None, "80 min", "Drama", None],
]
DAY = dt.datetime(2021, 10, 1, 10)
NONE = [None] * 11


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame(ROWS, TITLES_SCHEMA)


@pytest.fixture(scope="module")
def feed(spark):
    late = DAY + dt.timedelta(days=1, seconds=1, milliseconds=500)
    next_day = DAY + dt.timedelta(days=1)
    rows = [
        (1, "s1", "upsert", DAY, next_day, *FILM[1:]),  # a day to the second isn't late
        (2, "s2", " DELETE", DAY, late, *NONE),
        (2, "s2", " DELETE", DAY, late, *NONE),
        (3, "s4", "delete", DAY, DAY, *NONE),
        (4, "s4", "Upsert", next_day, next_day, *FILM[1:]),
        (5, "new", "upsert", next_day, next_day, *FILM[1:]),
        (6, "unknown", "delete", next_day, next_day, *NONE),
    ]
    return spark.createDataFrame(rows, CHANGES_SCHEMA)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_additions(titles):
    assert _sorted(catalog_stats.release_to_add_lag(titles)) == [("Movie", 4, 0, 24, 9.0, 6.0), ("TV Show", 2, 5, 7, 6.0, 6.0)]
    assert _sorted(catalog_stats.yearly_addition_growth(titles)) == [
        ("Movie", 2019, 1, 0, None), ("Movie", 2020, 2, 1, 1.0), ("Movie", 2021, 1, 2, -0.5),
        ("TV Show", 2019, 1, 0, None), ("TV Show", 2021, 1, 0, None),  # nothing was added in 2020
    ]
    assert _sorted(catalog_stats.cumulative_additions(titles)) == [
        ("Movie", 2019, 1, 1), ("Movie", 2020, 2, 3), ("Movie", 2021, 1, 4), ("TV Show", 2019, 1, 1), ("TV Show", 2021, 1, 2),
    ]


def test_change_reports(titles, feed):
    assert _sorted(changes.late_change_report(feed)) == [(dt.date(2021, 10, 1), 3, 1, 86401), (dt.date(2021, 10, 2), 3, 0, 0)]
    assert _sorted(changes.snapshot_diff(titles, feed)) == [("new", "added"), ("s2", "removed"), ("s4", "changed")]
    assert _sorted(changes.deleted_titles(titles, feed).select("show_id", "was_listed")) == [("s2", True), ("unknown", False)]
