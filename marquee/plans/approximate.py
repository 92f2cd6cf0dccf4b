"""Bounded-error statistics for very large catalogs.

These use Spark's mergeable sketches: HyperLogLog++ for distinct counts and
the Greenwald-Khanna quantile summary for percentiles. Both combine partial
results map-side, so their state per group stays small whatever the group's
size. Top keywords are counted exactly: a grouped count already combines
map-side, and the per-genre limit is applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.lists import people, split_list
from marquee.functions.text import keyword_candidates
from marquee.plans.views import country_genres

# Relative standard deviation of the distinct-count sketch: one percent, so a
# five percent error bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_actors_by_country(titles: DataFrame) -> DataFrame:
    """Estimated number of distinct actors credited on each country's rows."""
    rows = titles.select(F.explode(people("country")).alias("country"), people("cast").alias("_a"))
    credits = rows.select("country", F.explode_outer("_a").alias("actor"))
    return credits.groupBy("country").agg(
        F.approx_count_distinct("actor", DISTINCT_RSD).cast("double").alias("distinct_actors_est")
    )


def approx_release_year_quartiles(titles: DataFrame) -> DataFrame:
    """Approximate release-year quartiles per country, genre and type."""
    rows = country_genres(titles).filter(F.col("release_year").isNotNull())
    q = F.percentile_approx("release_year", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    stats = rows.groupBy("country", "genre", "type").agg(q.alias("_q"))
    return stats.select(
        "country",
        "genre",
        "type",
        F.col("_q")[0].cast("bigint").alias("q1"),
        F.col("_q")[1].cast("bigint").alias("median"),
        F.col("_q")[2].cast("bigint").alias("q3"),
    )


def approx_top_keywords(titles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-stop description words per untrimmed genre token."""
    rows = titles.select(
        split_list("listed_in").alias("_genres"), keyword_candidates("description").alias("_words")
    ).filter(F.col("_genres").isNotNull() & F.col("_words").isNotNull())
    pairs = rows.select("_genres", F.explode("_words").alias("word")).select(
        F.explode("_genres").alias("genre"), "word"
    )
    counts = pairs.groupBy("genre", "word").agg(F.count(F.lit(1)).alias("est_count"))
    w = Window.partitionBy("genre").orderBy(F.desc("est_count"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("genre", "rank", "word", "est_count")
