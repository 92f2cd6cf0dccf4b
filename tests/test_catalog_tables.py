"""History, consolidation, cleaning, search and SQL views on small catalogs made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marquee.plans import catalog_tables, changes, search, views
from marquee.schema import CATALOG_COLUMNS, CHANGES_SCHEMA, TITLES_SCHEMA
from marquee.session import fresh_dir


def listing(show_id, title, **values):
    row = dict.fromkeys(CATALOG_COLUMNS) | {"show_id": show_id, "type": "Movie", "title": title} | values
    return tuple(row[c] for c in CATALOG_COLUMNS)


def day(n):
    return dt.datetime(2021, 10, n)


@pytest.fixture(scope="module")
def titles(spark):
    rows = [listing("s1", "old"), listing("s1", "old"), listing("s1", "other"), listing("s2", "gone"), listing("s3", "stays"), listing("s3", "stays")]
    return spark.createDataFrame(rows, TITLES_SCHEMA)


@pytest.fixture(scope="module")
def feed(spark):
    def event(number, show_id, op, n, title=None):
        return (number, show_id, op, day(n), day(n), "Movie", title, *[None] * 9)

    rows = [
        event(3, "s1", "upsert", 5, "late"), event(1, "s1", " UPSERT", 2, "first"), event(2, "s1", "upsert", 2, "second"),
        event(2, "s1", "upsert", 2, "second"), event(4, "s2", "Delete", 3), event(5, "s4", "upsert", 1, "new"),
    ]
    return spark.createDataFrame(rows, CHANGES_SCHEMA)


def test_history_holds_the_catalog_of_every_moment(titles, feed):
    history = catalog_tables.listing_history(titles, feed)
    assert sorted((r.show_id, r.title, r.valid_from, r.valid_to) for r in history.filter("valid_from is not null").collect()) == [
        ("s1", "late", day(5), None), ("s1", "second", day(2), day(5)), ("s4", "new", day(1), None),
    ]
    assert sorted((r.show_id, r.title, r.valid_to) for r in history.filter("valid_from is null").collect()) == [
        ("s1", "old", day(2)), ("s1", "other", day(2)), ("s2", "gone", day(3)), ("s3", "stays", None),
    ]
    current = history.filter("valid_to is null").select(*CATALOG_COLUMNS)
    assert sorted(current.collect(), key=str) == sorted(changes.apply_changes(titles, feed).collect(), key=str)


def test_latest_source_wins(spark, titles, feed):
    rows = [
        (day(5), 9, *listing("s1", "export, same time")), (day(4), 7, *listing("s2", "export after delete")),
        (day(1), 1, *listing("s5", "one")), (day(1), 2, *listing("s5", "two")),
    ]
    exported = spark.createDataFrame(rows, "received_at timestamp, record_id long, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TITLES_SCHEMA))
    found = catalog_tables.consolidate(titles, exported, feed)
    assert sorted((r.show_id, r.title, r.source) for r in found.collect()) == [
        ("s1", "late", "change"), ("s2", "export after delete", "export"), ("s3", "stays", "titles"),
        ("s4", "new", "change"), ("s5", "two", "export"),
    ]
    without = catalog_tables.consolidate(titles, exported.limit(0), feed).drop("source")
    assert sorted(without.collect(), key=str) == sorted(changes.apply_changes(titles, feed).collect(), key=str)


def test_clean_rows_are_typed(spark):
    rows = [
        listing("a", "t", cast=", Ann , Bob,Ann", country="", date_added=" March 4, 2020", rating="84 min"),
        listing("b", "t", duration="3 Seasons", rating="9 min", date_added="2020-02-30"),
        listing("c", "t", duration="99999999999999999999 min"), listing("d", "t", duration="1 Season"), listing("e", "t", duration="1 Seasons\n"),
    ]
    cleaned = catalog_tables.clean_catalog(spark.createDataFrame(rows, TITLES_SCHEMA))
    found = {r.show_id: r for r in cleaned.collect()}
    assert (found["a"].actors, found["a"].countries, found["a"].directors) == (["Ann", "Bob"], [], [])
    assert {k: (r.date_added, r.rating, r.minutes, r.seasons) for k, r in found.items()} == {
        "a": (dt.date(2020, 3, 4), None, 84, None), "b": (None, "9 min", None, 3), "c": (None, None, None, None),
        "d": (None, None, None, 1), "e": (None, None, None, None),
    }
    assert sorted((r.show_id, r["column"]) for r in catalog_tables.unreadable(cleaned).collect()) == [
        ("b", "date_added"), ("c", "duration"), ("e", "duration"),
    ]


def test_search_scores_by_hand(spark):
    rows = [listing("a", "Haunted house", description="HAUNTED, island"), listing("b", "island_life"), listing("c", "x"), listing("c", "x")]
    path = fresh_dir(spark, "search_test")
    search.build_index(spark.createDataFrame(rows, TITLES_SCHEMA), path)
    found = [tuple(r) for r in search.search(spark, path, "Island haunted, island!").collect()]
    mean = (4 + 2 + 1) / 3

    def part(m, f, length):
        return math.log(1 + (3 - m + 0.5) / (m + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)

    assert found == [("a", pytest.approx(part(2, 1, 4) + part(1, 2, 4))), ("b", pytest.approx(part(2, 1, 2)))]
    assert search.search(spark, path, "?!").count() == 0


def test_views_answer_sql(spark, titles):
    found = {r.view: (r.row_count, r.column_names) for r in views.describe_views(titles).collect()}
    assert list(found) == views.VIEWS and found["rating_details"] == (6, views.RATING_DETAIL_COLUMNS)
    assert spark.sql("SELECT count(*) FROM rating_details r JOIN titles t ON r.title = t.title").first()[0] == 4 + 1 + 1 + 4
    assert {r.row_count for r in views.describe_views(titles.limit(0)).collect()} == {0}


def test_index_takes_each_listing_from_the_catalog_once(spark):
    taken = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(title):
        taken.add(1)
        return title

    rows = [(f"s{i}", "Movie", f"Made up {i}", *[None] * 9) for i in range(20)]
    titles = spark.createDataFrame(rows, TITLES_SCHEMA).withColumn("title", counted("title"))
    search.build_index(titles, fresh_dir(spark, "search"))
    assert taken.value == 20
