"""The seventeen catalog analyses.

Each function takes the catalog (``titles``) and returns the analysis as a
DataFrame. Several compute something narrower or different from what their
business question suggests; the docstrings say what is computed, and that
is what downstream reports rely on.

Some begin with counts that others need too. A caller that has these already
passes them as ``counts``, and the catalog isn't read for them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import year_added
from marquee.functions.lists import split_list, token_count
from marquee.functions.numeric import (
    EXACT,
    exact,
    floor_div,
    round_ratio,
    round_ratio_units,
    round_sqrt_ratio,
    slope_num_den,
    slope_terms,
)
from marquee.functions.text import keyword_candidates
from marquee.operators.dispersion import rms_to_all_means, rounded_means
from marquee.operators.trends import slope, slopes
from marquee.operators.winners import winners, winners_by_type
from marquee.plans.views import country_genres, director_credits, genre_counts, yearly_releases
from marquee.schema import MOVIE, TV_SHOW


def percent_label(units: F.Column) -> F.Column:
    """Format hundredths of a percent as text with two decimals and ``%``."""
    whole = (units / 100).cast("long")
    frac = F.lpad((units % 100).cast("string"), 2, "0")
    return F.concat(whole.cast("string"), F.lit("."), frac, F.lit("%"))


def genre_share(titles: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Each genre's share of all genre *tags* (not titles), e.g. ``'54.55%'``.

    ``cnt / total * 100`` rounded half up to two decimals; the total rides
    along as a scalar subquery.
    """
    counts = counts or genre_counts(titles)
    total = counts.agg(F.sum("cnt")).scalar()
    with_total = counts.select("genre", "cnt", total.alias("_total"))
    units = floor_div(exact("cnt") * 20000 + exact("_total"), exact("_total") * 2)
    return with_total.select("genre", percent_label(units).alias("percent_of_total"))


def dominant_genre(titles: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """The single most frequent genre and its count; ties go to the smallest name."""
    counts = counts or genre_counts(titles)
    return counts.orderBy(F.desc("cnt"), F.asc("genre")).limit(1)


def genre_disparity(titles: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Largest genre count minus smallest; always one row, NULL with no genres."""
    counts = counts or genre_counts(titles)
    return counts.agg((F.max("cnt") - F.min("cnt")).alias("disparity"))


def genre_year_counts(titles: DataFrame) -> DataFrame:
    """Tags per trimmed genre and year added; undated titles form a NULL year."""
    tags = titles.select(F.explode(split_list("listed_in")).alias("_g"), year_added().alias("year_added"))
    return (
        tags.select(F.trim("_g").alias("genre"), "year_added")
        .groupBy("genre", "year_added")
        .agg(F.count(F.lit(1)).alias("genre_count"))
    )


def genre_variability(titles: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """RMS distance of each genre's yearly counts to *every* genre's mean.

    This is not a standard deviation: each genre's counts (the undated
    bucket included) are paired with the rounded mean of every genre (means
    over dated years only), as an unconditioned join of counts and means
    would. Rounded to 2 decimals, largest first.
    """
    counts = counts or genre_year_counts(titles)
    means = rounded_means(counts.filter(F.col("year_added").isNotNull()), ["genre"], "genre_count")
    out = rms_to_all_means(counts, ["genre"], "genre_count", means, "standard_deviation")
    return out.orderBy(F.desc_nulls_first("standard_deviation"), F.asc("genre"))


def genre_trend(titles: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Slope of yearly tag counts on year added per genre; undated titles dropped.

    Rounded to 2 decimals, ordered by slope descending with NULL first.
    """
    counts = counts or genre_year_counts(titles)
    out = slope(counts.filter(F.col("year_added").isNotNull()), ["genre"], "year_added", "genre_count", "slope", scale=2)
    return out.orderBy(F.desc_nulls_first("slope"), F.asc("genre"))


def type_variability(titles: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """RMS distance of each type's yearly release counts to *every* type's mean.

    Means are over all of a type's release-year groups, the NULL year
    included, rounded to 2 decimals.
    """
    counts = counts or yearly_releases(titles)
    means = rounded_means(counts, ["type"], "numbers_released")
    return rms_to_all_means(counts, ["type"], "numbers_released", means, "standard_deviation")


def type_trend(titles: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Slope of release counts on release year per type, rounded to 2 decimals."""
    counts = counts or yearly_releases(titles)
    return slope(counts, ["type"], "release_year", "numbers_released", "timely_trend", scale=2)


def era_addition_trend(titles: DataFrame) -> DataFrame:
    """Per type, slope of additions per year for releases before and from 2000.

    ``90s`` is every release year before 2000; ``2000s`` the rest, a NULL
    release year included. TV shows are included too. Unrounded.
    """
    era = F.when(F.col("release_year") < 2000, F.lit("90s")).otherwise(F.lit("2000s"))
    rows = titles.select("type", era.alias("era"), year_added().alias("year_added"))
    counts = (
        rows.filter(F.col("year_added").isNotNull())
        .groupBy("type", "era", "year_added")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return slopes(
        counts,
        ["type"],
        {
            "slope_2000s": ("year_added", "cnt", F.col("era") == "2000s"),
            "slope_90s": ("year_added", "cnt", F.col("era") == "90s"),
        },
    )


def recent_top_genres(titles: DataFrame) -> DataFrame:
    """Most frequent genres per country and type over the latest six release years.

    The cutoff is the latest release year of any country/genre row minus 5.
    Counts are of title rows; movie and TV winners are separate columns.
    """
    rows = country_genres(titles)
    cutoff = rows.agg(F.max("release_year") - 5).scalar()
    recent = rows.filter(F.col("release_year") >= cutoff)
    counts = recent.groupBy("country", "type", "genre").agg(F.count(F.lit(1)).alias("_n"))
    return winners_by_type(counts, ["country", "type"], ["country"], "_n", "genre")


def genre_release_stats(titles: DataFrame) -> DataFrame:
    """Release-year statistics per country, genre and type over ``country_genres``."""
    rows = country_genres(titles)
    year = F.col("release_year")
    stats = rows.groupBy("country", "genre", "type").agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.count_distinct(year).alias("total_years"),
        F.count(year).alias("total_releases"),
        F.percentile(year, [0.25, 0.75]).alias("_q"),
    )
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    year_range = F.col("last_year") - F.col("first_year")
    return stats.select(
        "country",
        "genre",
        "type",
        "first_year",
        "last_year",
        "total_years",
        "total_releases",
        q1.alias("q1"),
        q3.alias("q3"),
        year_range.alias("year_range"),
        (q3 - q1).alias("iqr"),
        (year_range + (q3 - q1)).alias("score"),
    )


def consistent_genres(titles: DataFrame) -> DataFrame:
    """Per country, the genre(s) whose release years spread widest.

    Score = release-year range + interquartile range. Movies and TV shows
    compete within a country, so one column is NULL unless both types tie;
    a NULL score (no known year) counts as highest. Ordered by country.
    """
    rows = country_genres(titles)
    year = F.col("release_year")
    stats = rows.groupBy("country", "genre", "type").agg(
        (F.max(year) - F.min(year)).alias("_range"),
        F.percentile(year, [0.25, 0.75]).alias("_q"),
    )
    scored = stats.withColumn("_score", F.col("_range") + (F.col("_q")[1] - F.col("_q")[0]))
    out = winners_by_type(scored, ["country"], ["country"], "_score", "genre", null_score_wins=True)
    return out.orderBy("country")


def top_directors_by_rating(titles: DataFrame) -> DataFrame:
    """Most credited (untrimmed) director tokens per rating, for each type."""
    credits = director_credits(titles).filter(F.col("rating").isNotNull())
    counts = credits.groupBy("type", "rating", "director").agg(F.count(F.lit(1)).alias("_n"))
    return winners_by_type(counts, ["type", "rating"], ["rating"], "_n", "director")


def biggest_titles_by_director(titles: DataFrame) -> DataFrame:
    """Per (untrimmed) director token, the titles with the largest crew weight.

    Weight = (directors on the title - 1) + cast size; a missing cast makes
    the weight NULL, and a NULL weight ranks as the biggest.
    """
    credits = director_credits(titles)
    weight = (token_count("other_director") - 1) + token_count("cast")
    weighted = credits.select("director", "title", weight.alias("_w"))
    return winners(weighted, ["director"], "_w", "title", "titles", null_score_wins=True)


def top_countries_by_rating(titles: DataFrame) -> DataFrame:
    """Per rating, the country tokens of the most common whole country lists.

    Rows are counted per (rating, whole country string) *before* splitting;
    each untrimmed token then carries its string's count, so blank and
    repeated tokens count and the same token may win twice. A NULL rating is
    a group of its own.
    """
    counts = titles.groupBy("rating", "country").agg(F.count(F.lit(1)).alias("_n"))
    tokens = counts.select("rating", F.explode(split_list("country")).alias("_token"), "_n")
    return winners(tokens, ["rating"], "_n", "_token", "countries")


def top_actors_by_rating(titles: DataFrame) -> DataFrame:
    """Most credited (untrimmed) cast tokens per non-NULL rating."""
    credits = titles.filter(F.col("rating").isNotNull()).select(
        "rating", F.explode(split_list("cast")).alias("_actor")
    )
    counts = credits.groupBy("rating", "_actor").agg(F.count(F.lit(1)).alias("_n"))
    return winners(counts, ["rating"], "_n", "_actor", "actors")


def rating_release_consistency(titles: DataFrame) -> DataFrame:
    """Spread and trend of yearly additions per rating, NULL rating included.

    The undated bucket counts toward the population standard deviation but
    not toward the slope. Both rounded to 2 decimals; most variable first.
    """
    counts = (
        titles.select("rating", year_added().alias("year_added"))
        .groupBy("rating", "year_added")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    n = F.col("n").cast(EXACT)
    agg = counts.groupBy("rating").agg(
        F.count(n).cast(EXACT).alias("_k"),
        F.sum(n).alias("_s1"),
        F.sum(n * n).alias("_s2"),
        *slope_terms("year_added", "n", prefix="_t_"),
    )
    k, s1, s2 = F.col("_k"), F.col("_s1"), F.col("_s2")
    num, den = slope_num_den(prefix="_t_")
    out = agg.select(
        "rating",
        round_sqrt_ratio(k * s2 - s1 * s1, k * k, 2).alias("release_variability"),
        round_ratio(num, den, 2).alias("release_trend_slope"),
    )
    return out.orderBy(F.desc_nulls_first("release_variability"), F.asc_nulls_last("rating"))


def duration_trend_by_rating(titles: DataFrame) -> DataFrame:
    """Per rating, slope on release year of the mean duration, per type.

    The mean per (release year, type, rating) is rounded to one decimal
    first, so every year weighs the same. Movies are in minutes and shows in
    seasons, so the two columns are not comparable. Rounded to 2 decimals.
    """
    value = F.split_part(F.col("duration"), F.lit(" "), F.lit(1)).try_cast("int")
    rows = titles.filter(F.col("rating").isNotNull()).select(
        "release_year", "type", "rating", value.alias("_d")
    )
    means = rows.groupBy("release_year", "type", "rating").agg(
        F.sum(exact("_d")).alias("_sum"), F.count("_d").alias("_cnt")
    )
    means = means.withColumn("_tenths", round_ratio_units("_sum", "_cnt", 1))
    return slopes(
        means,
        ["rating"],
        {
            "movie_duration_trend": ("release_year", "_tenths", F.col("type") == MOVIE),
            "tv_show_duration_trend": ("release_year", "_tenths", F.col("type") == TV_SHOW),
        },
        scale=2,
        y_scale=1,
    )


def genre_keywords(titles: DataFrame) -> DataFrame:
    """Most frequent non-stop description words per (untrimmed) genre token.

    Descriptions are lower-cased and split on single spaces once per row,
    before fanning out by genre. Ties are all kept. Ordered by genre.
    """
    rows = titles.select(
        split_list("listed_in").alias("_genres"), keyword_candidates("description").alias("_words")
    ).filter(F.col("_genres").isNotNull() & F.col("_words").isNotNull())
    words = rows.select("_genres", F.explode("_words").alias("word"))
    pairs = words.select(F.explode("_genres").alias("genre"), "word")
    counts = pairs.groupBy("genre", "word").agg(F.count(F.lit(1)).alias("_n"))
    return winners(counts, ["genre"], "_n", "word", "keywords").orderBy("genre")
