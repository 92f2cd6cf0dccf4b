"""Descriptive statistics of the catalog: counts, shares and distributions.

All of these aggregate first and only then apply windows, so every window
partition holds a handful of aggregated rows (years, ratings, genres), never
the raw rows of a popular country or type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import month_added, year_added
from marquee.functions.lists import pair_rows, people
from marquee.functions.numeric import EXACT, slope_num_den, slope_terms
from marquee.functions.text import keyword_candidates
from marquee.plans.analyses import genre_year_counts
from marquee.plans.catalog_tables import with_running_times
from marquee.plans.views import country_genres
from marquee.schema import MOVIE, TV_SHOW


def _count() -> F.Column:
    return F.count(F.lit(1))


def _by_type(col: str = "type") -> list[F.Column]:
    return [
        F.count(F.when(F.col(col) == MOVIE, 1)).alias("movies"),
        F.count(F.when(F.col(col) == TV_SHOW, 1)).alias("tv_shows"),
    ]


def country_counts(titles: DataFrame) -> DataFrame:
    """Rows listing each trimmed country at least once, split by type."""
    rows = titles.select(F.explode(people("country")).alias("country"), "type")
    return rows.groupBy("country").agg(_count().alias("titles"), *_by_type())


def genre_cooccurrence(titles: DataFrame) -> DataFrame:
    """Rows listing both genres of each unordered pair of distinct genres."""
    pairs = pair_rows(titles, F.array_sort(people("listed_in")), "genre_a", "genre_b")
    return pairs.groupBy("genre_a", "genre_b").agg(_count().alias("titles"))


def type_share(titles: DataFrame) -> DataFrame:
    """Rows per type and their fraction of all rows."""
    counts = titles.groupBy("type").agg(_count().alias("titles"))
    total = titles.agg(_count()).scalar()
    return counts.select("type", "titles", (F.col("titles") / total).cast("double").alias("share"))


def _dated(titles: DataFrame) -> DataFrame:
    return titles.select("type", "release_year", year_added().alias("year_added"), month_added().alias("month_added"))


def additions_by_month(titles: DataFrame) -> DataFrame:
    """Rows added per calendar year, month and type; undated rows dropped."""
    rows = _dated(titles).filter(F.col("year_added").isNotNull())
    return rows.groupBy("year_added", "month_added", "type").agg(_count().alias("titles"))


def release_to_add_lag(titles: DataFrame) -> DataFrame:
    """Years from release to addition per type: count, min, max, mean and median."""
    lag = (F.col("year_added") - F.col("release_year")).cast("bigint")
    rows = _dated(titles).select("type", lag.alias("lag")).filter(F.col("lag").isNotNull())
    return rows.groupBy("type").agg(
        _count().alias("titles"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").cast("double").alias("avg_lag"),
        F.percentile("lag", 0.5).cast("double").alias("median_lag"),
    )


def _yearly_added(titles: DataFrame) -> DataFrame:
    rows = _dated(titles).filter(F.col("year_added").isNotNull())
    return rows.groupBy("type", "year_added").agg(_count().alias("added"))


def cumulative_additions(titles: DataFrame) -> DataFrame:
    """Rows added per type and year with the running total over the years."""
    w = Window.partitionBy("type").orderBy("year_added").rowsBetween(Window.unboundedPreceding, 0)
    return _yearly_added(titles).withColumn("cumulative", F.sum("added").over(w))


def yearly_addition_growth(titles: DataFrame) -> DataFrame:
    """Year-over-year change of additions per type; NULL growth without a prior year."""
    yearly = _yearly_added(titles)
    w = Window.partitionBy("type").orderBy("year_added")
    prev_year, prev_added = F.lag("year_added").over(w), F.lag("added").over(w)
    prior = F.when(prev_year == F.col("year_added") - 1, prev_added).otherwise(F.lit(0)).cast("bigint")
    out = yearly.withColumn("prior_added", prior)
    growth = F.when(F.col("prior_added") != 0, F.col("added") / F.col("prior_added") - 1)
    return out.select("type", "year_added", "added", "prior_added", growth.cast("double").alias("growth"))


def movie_duration_histogram(titles: DataFrame) -> DataFrame:
    """Movies per ten-minute bin of running time (``N min`` durations only)."""
    minutes = F.regexp_extract("duration", r"^([0-9]+) min\z", 1).try_cast("int")
    rows = titles.filter(
        (F.col("type") == MOVIE) & F.col("duration").rlike(r"^[0-9]+ min\z")
    ).select(minutes.alias("_m"))
    return rows.groupBy(((F.col("_m") / 10).cast("int") * 10).alias("bin_start")).agg(
        _count().alias("movies")
    )


def season_count_distribution(titles: DataFrame) -> DataFrame:
    """TV shows per number of seasons (``1 Season`` / ``N Seasons`` only)."""
    valid = (F.col("duration") == "1 Season") | F.col("duration").rlike(r"^[0-9]+ Seasons\z")
    seasons = F.split_part(F.col("duration"), F.lit(" "), F.lit(1)).try_cast("int")
    rows = titles.filter((F.col("type") == TV_SHOW) & valid).select(seasons.alias("seasons"))
    return rows.groupBy("seasons").agg(_count().alias("shows"))


def rating_distribution(titles: DataFrame) -> DataFrame:
    """Rows per (rating, type) and their share of that type's rows."""
    counts = titles.groupBy("rating", "type").agg(_count().alias("titles"))
    total = F.sum("titles").over(Window.partitionBy("type"))
    return counts.select("rating", "type", "titles", (F.col("titles") / total).cast("double").alias("share"))


def rating_mix_by_country(titles: DataFrame) -> DataFrame:
    """Per trimmed country, rows per rating and their share of the country's rows."""
    rows = titles.select(F.explode(people("country")).alias("country"), "rating")
    counts = rows.groupBy("country", "rating").agg(_count().alias("titles"))
    total = F.sum("titles").over(Window.partitionBy("country"))
    return counts.select("country", "rating", "titles", (F.col("titles") / total).cast("double").alias("share"))


def country_genre_share(titles: DataFrame) -> DataFrame:
    """Per country, each genre's tags and share of the country's genre tags."""
    counts = country_genres(titles).groupBy("country", "genre").agg(_count().alias("tags"))
    total = F.sum("tags").over(Window.partitionBy("country"))
    return counts.select("country", "genre", "tags", (F.col("tags") / total).cast("double").alias("share"))


def genre_yearly_counts(titles: DataFrame) -> DataFrame:
    """Tags per trimmed genre and year added, undated titles in a NULL year."""
    return genre_year_counts(titles)


def description_term_frequency(titles: DataFrame) -> DataFrame:
    """Occurrences of each non-stop description word and rows containing it.

    One pass: each exploded word also says whether it is the word's first
    position in its row, so both counts come from one aggregation.
    """
    rows = titles.select(keyword_candidates("description").alias("_w")).filter(F.col("_w").isNotNull())
    words = rows.select("_w", F.posexplode("_w").alias("_pos", "word"))
    first = F.array_position(F.col("_w"), F.col("word")) == F.col("_pos") + 1
    return words.groupBy("word").agg(
        _count().alias("occurrences"), F.count(F.when(first, 1)).alias("titles")
    )


def genre_trend_forecast(titles: DataFrame) -> DataFrame:
    """Per genre with two or more dated years, the linear trend and next year's value.

    ``forecast = intercept + slope * (Y + 1)`` where ``Y`` is the latest year
    added in the catalog; computed from exact sums before one division.
    """
    counts = genre_year_counts(titles).filter(F.col("year_added").isNotNull())
    latest = titles.agg(F.max(year_added())).scalar()
    agg = counts.groupBy("genre").agg(*slope_terms("year_added", "genre_count", prefix="_l_"))
    agg = agg.withColumn("_next", (latest + 1).cast(EXACT))
    num, den = slope_num_den(prefix="_l_")
    sx, sy, sxx, sxy = (F.col(f"_l_{k}") for k in ("sx", "sy", "sxx", "sxy"))
    icpt_num = (sy * sxx - sx * sxy).cast(EXACT)
    forecast_num = (icpt_num + num * F.col("_next")).cast(EXACT)
    d = den.cast("double")
    return agg.filter(den != 0).select(
        "genre",
        (num.cast("double") / d).alias("slope"),
        (icpt_num.cast("double") / d).alias("intercept"),
        (forecast_num.cast("double") / d).alias("forecast"),
    )


def catalog_cube(titles: DataFrame) -> DataFrame:
    """Rows and mean running times for each combination of type, rating and decade, with all subtotals.

    ``grouped_by`` names the columns that a row is about; in it, null is a
    value like any other. The rows are summed once, by all three columns;
    subtotals are sums of those sums.
    """
    names = ["type", "rating", "decade"]
    rows = with_running_times(titles).withColumn("decade", F.col("release_year") - F.pmod("release_year", F.lit(10)))
    sums = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("minutes", "seasons")]
    counts = [F.count(c).alias(f"n_{c}") for c in ("minutes", "seasons")]
    finest = rows.groupBy(*names).agg(_count().alias("titles"), *sums, *counts)
    totals = [F.sum(c).alias(c) for c in ("titles", "minutes", "seasons", "n_minutes", "n_seasons")]
    grouped_by = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in names))
    means = [F.try_divide(F.col(c).cast("double"), F.col(f"n_{c}")).alias(f"mean_{c}") for c in ("minutes", "seasons")]
    return finest.cube(*names).agg(grouped_by.alias("grouped_by"), *totals).select("grouped_by", *names, "titles", *means)
