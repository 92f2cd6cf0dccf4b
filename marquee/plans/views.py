"""The catalog's reusable views.

Each builder returns an unsorted DataFrame so that analyses built on it do
not pay for a global sort; the ``*_sorted`` variants add the documented
order for callers that browse the view itself. ``register_views`` also
exposes them to ``spark.sql`` under their names.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.lists import split_list
from marquee.schema import CATALOG_COLUMNS


def catalog_by_release_year(titles: DataFrame) -> DataFrame:
    """Every row and column of the catalog, by ascending release year, NULL last."""
    return titles.select(*CATALOG_COLUMNS).orderBy(F.asc_nulls_last("release_year"))


def genre_tags(titles: DataFrame) -> DataFrame:
    """One row per listed genre token, trimmed; blank tokens give the genre ''."""
    raw = titles.select(F.explode(split_list("listed_in")).alias("_g"))
    return raw.select(F.trim("_g").alias("genre"))


def genre_counts(titles: DataFrame) -> DataFrame:
    """Genre tags per trimmed genre; a title listing a genre twice counts twice."""
    return genre_tags(titles).groupBy("genre").agg(F.count(F.lit(1)).alias("cnt"))


def genre_counts_sorted(titles: DataFrame) -> DataFrame:
    """``genre_counts``, largest count first."""
    return genre_counts(titles).orderBy(F.desc("cnt"), F.asc("genre"))


def yearly_releases(titles: DataFrame) -> DataFrame:
    """Rows per release year and type; NULL values form their own groups."""
    return titles.groupBy("release_year", "type").agg(
        F.count(F.lit(1)).alias("numbers_released")
    )


def yearly_releases_sorted(titles: DataFrame) -> DataFrame:
    """``yearly_releases`` by ascending release year, NULL last."""
    return yearly_releases(titles).orderBy(F.asc_nulls_last("release_year"), F.asc("type"))


def country_genres(titles: DataFrame) -> DataFrame:
    """One row per title, listed country and listed genre, both trimmed.

    Blank countries are dropped; a blank genre is kept as ''. Repeated tokens
    and repeated rows repeat output rows.
    """
    by_country = titles.select(
        F.explode(split_list("country")).alias("_c"), "type", "title", "listed_in", "release_year"
    ).select(F.trim("_c").alias("country"), "type", "title", "listed_in", "release_year")
    by_country = by_country.filter(F.col("country") != "")
    by_genre = by_country.select(
        "country", "type", "title", F.explode(split_list("listed_in")).alias("_g"), "release_year"
    )
    return by_genre.select("country", "type", "title", F.trim("_g").alias("genre"), "release_year")


def country_genres_sorted(titles: DataFrame) -> DataFrame:
    """``country_genres`` ordered by country, then genre."""
    return country_genres(titles).orderBy("country", "genre")


def director_credits(titles: DataFrame) -> DataFrame:
    """One row per title and director token, NOT trimmed.

    In ``"Ann, Bob"`` the tokens are ``"Ann"`` and ``" Bob"``; ``other_director``
    is the row's whole director list, this director included.
    """
    return titles.select(
        F.explode(split_list("director")).alias("director"),
        F.col("director").alias("other_director"),
        "title",
        "cast",
        "rating",
        "type",
        "show_id",
    )


RATING_DETAIL_COLUMNS = [
    "title",
    "type",
    "rating",
    "cast",
    "director",
    "country",
    "date_added",
    "duration",
    "listed_in",
    "release_year",
]


def rating_details(titles: DataFrame) -> DataFrame:
    """The ten columns the rating analyses use, every row, no filter."""
    return titles.select(*RATING_DETAIL_COLUMNS)


def register_views(titles: DataFrame) -> None:
    """Expose the catalog and its views to ``spark.sql`` as temp views."""
    titles.createOrReplaceTempView("titles")
    genre_counts(titles).createOrReplaceTempView("genre_counts")
    yearly_releases(titles).createOrReplaceTempView("yearly_releases")
    country_genres(titles).createOrReplaceTempView("country_genres")
    director_credits(titles).createOrReplaceTempView("director_credits")
    rating_details(titles).createOrReplaceTempView("rating_details")


VIEWS = ["genre_counts", "yearly_releases", "country_genres", "director_credits", "rating_details"]


def describe_views(titles: DataFrame) -> DataFrame:
    """Register the five views and list each with its number of rows and its columns."""
    register_views(titles)
    spark = titles.sparkSession
    rows = [
        spark.sql(f"SELECT '{view}' AS view, count(*) AS row_count FROM {view}").withColumn(
            "column_names", F.array(*map(F.lit, spark.table(view).columns))
        )
        for view in VIEWS
    ]
    return functools.reduce(DataFrame.unionByName, rows)
