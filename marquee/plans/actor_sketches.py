"""Stored summaries that count different actors for any choice of countries and years.

One summary is kept for each country and release year: a HyperLogLog sketch,
of some kilobytes at most, in which each actor counts once. Sketches of any
countries and years can be merged, so a question reads a few small rows and
not the catalog. The standard error of an answer is below one percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.lists import people
from marquee.sources.sinks import replace_table

#: Registers of a sketch, as a power of two.
PRECISION = 14


def build(titles: DataFrame, path: str) -> DataFrame:
    """Store the summaries at ``path``: ``country``, ``release_year``, ``actors``. Those with a null country cover all."""
    listed = titles.filter("release_year is not null").select(people("country").alias("countries"), "release_year", people("cast").alias("names"))
    rows = listed.filter(F.size("countries") > 0)
    credited = rows.select(F.explode(F.array_append("countries", F.lit(None))).alias("country"), "release_year", "names")
    names = credited.select("country", "release_year", F.explode_outer("names").alias("actor"))
    return replace_table(names.groupBy("country", "release_year").agg(F.hll_sketch_agg("actor", PRECISION).alias("actors")), path)


def distinct_actors(spark: SparkSession, path: str, countries: list[str] | None = None, first: int | None = None, last: int | None = None) -> float:
    """About how many different actors are credited in ``countries`` (all if None) from year ``first`` to ``last``."""
    rows = spark.read.parquet(path)
    rows = rows.filter(F.col("country").isNull() if countries is None else F.col("country").isin(countries))
    rows = rows.filter((F.col("release_year") >= first) if first is not None else F.lit(True))
    rows = rows.filter((F.col("release_year") <= last) if last is not None else F.lit(True))
    return float(rows.agg(F.hll_sketch_estimate(F.hll_union_agg("actors"))).first()[0] or 0)


def actors_to_date(spark: SparkSession, path: str) -> DataFrame:
    """For every country and year the actors credited up to then, from the stored summaries alone."""
    so_far = Window.partitionBy("country").orderBy("release_year")
    merged = spark.read.parquet(path).withColumn("merged", F.hll_union_agg("actors").over(so_far))
    return merged.select("country", "release_year", F.hll_sketch_estimate("merged").cast("double").alias("actors_to_date_est"))
