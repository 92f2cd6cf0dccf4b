"""Credits of actors and directors, and who works with whom.

A person is a trimmed, non-blank name from ``cast`` or ``director``; a name
listed twice on one row is credited once for that row. Pairs of
actors are counted by number, and named only if they are in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.lists import people, sorted_people
from marquee.operators.groups import numbered_groups, repeated_pairs
from marquee.schema import MOVIE, TV_SHOW


def _credit_stats() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("credits"),
        F.count(F.when(F.col("type") == MOVIE, 1)).alias("movies"),
        F.count(F.when(F.col("type") == TV_SHOW, 1)).alias("tv_shows"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
    ]


def actor_credits(titles: DataFrame) -> DataFrame:
    """Per actor: rows crediting them, split by type, and first and last release year."""
    rows = titles.select(F.explode(people("cast")).alias("actor"), "type", "release_year")
    return rows.groupBy("actor").agg(*_credit_stats())


def director_credit_summary(titles: DataFrame) -> DataFrame:
    """Per director: credits by type, career span and credits shared with co-directors."""
    rows = titles.select(people("director").alias("_d"), "type", "release_year")
    rows = rows.select(
        F.explode("_d").alias("director"), "type", "release_year", (F.array_size("_d") >= 2).alias("_co")
    )
    return rows.groupBy("director").agg(*_credit_stats(), F.count(F.when(F.col("_co"), 1)).alias("co_directed"))


def director_actor_pairs(titles: DataFrame) -> DataFrame:
    """Rows crediting each (director, actor) pair; the same name in both roles counts."""
    rows = titles.select(F.explode(people("director")).alias("director"), people("cast").alias("_a"))
    pairs = rows.select("director", F.explode("_a").alias("actor"))
    return pairs.groupBy("director", "actor").agg(F.count(F.lit(1)).alias("titles"))


def costar_pairs(titles: DataFrame, min_titles: int = 2) -> DataFrame:
    """Actor pairs (``actor_a < actor_b``) credited together on at least ``min_titles`` rows."""
    casts = titles.select(sorted_people("cast").alias("members")).filter(F.array_size("members") > 1)
    # An actor on fewer rows has no such pair.
    names, sets = numbered_groups(casts.groupBy("members").agg(F.count(F.lit(1)).alias("times")), least=min_titles)
    pairs = repeated_pairs(sets, min_titles)
    one, other = (names.select(F.col("id").alias(k), F.col("name").alias(f"name_{k}")) for k in "ab")
    return pairs.join(one, "a").join(other, "b").select(
        F.least("name_a", "name_b").alias("actor_a"), F.greatest("name_a", "name_b").alias("actor_b"), "times"
    ).withColumnRenamed("times", "titles")
