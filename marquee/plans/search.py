"""Full-text search over titles and descriptions, ranked by BM25.

The index is two tables: ``listings`` (terms per listing) and ``postings``
(term, listing, occurrences), sorted by term so that a search reads only the
files that hold its terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.quality import exact_dedup
from marquee.session import shared_dir

SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Terms that one task counts.
TERMS_PER_TASK = 1_000_000


def terms(text: Column) -> Column:
    """Lower-cased runs of letters, marks and numbers; none for NULL."""
    found = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda t: t != "")
    return F.coalesce(found, F.array().cast("array<string>"))


def build_index(titles: DataFrame, path: str) -> None:
    """Write the search index of a catalog to ``path``, replacing an earlier one."""
    shared_dir(titles.sparkSession)
    documents = exact_dedup(titles).select("show_id", F.concat(terms(F.col("title")), terms(F.col("description"))).alias("terms")).checkpoint()
    documents.groupBy("show_id").agg(F.sum(F.array_size("terms").cast("long")).alias("length")).write.mode("overwrite").parquet(f"{path}/listings")
    listings = titles.sparkSession.read.parquet(f"{path}/listings")
    # A listing's terms move together, packed; counting them needs no further move.
    tasks = (listings.agg(F.sum("length")).first()[0] or 0) // TERMS_PER_TASK + 1
    together = documents.repartition(max(tasks, titles.sparkSession.sparkContext.defaultParallelism), "show_id")
    counts = together.select("show_id", F.explode("terms").alias("term")).groupBy("show_id", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    postings = counts.join(listings, "show_id").repartitionByRange("term", "show_id").sortWithinPartitions("term")
    postings.write.mode("overwrite").parquet(f"{path}/postings")


def search(spark: SparkSession, path: str, phrase: str) -> DataFrame:
    """Listings that hold any term of ``phrase``, the most relevant first."""
    wanted = spark.range(1).select(F.array_distinct(terms(F.lit(phrase)))).first()[0]
    total = spark.read.parquet(f"{path}/listings").agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    postings = spark.read.parquet(f"{path}/postings").filter(F.col("term").isin(wanted))
    # One row for each term of the phrase.
    having = postings.groupBy("term").agg(F.count(F.lit(1)).alias("m"))
    rarity = F.log(1 + (total.n - F.col("m") + 0.5) / (F.col("m") + 0.5))
    f, relative_length = F.col("occurrences"), F.col("length") / F.lit(total.mean)
    damped = f + SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * relative_length
    scored = postings.join(F.broadcast(having), "term").withColumn("score", rarity * (SATURATION + 1) * f / damped)
    return scored.groupBy("show_id").agg(F.sum("score").alias("score")).orderBy(F.desc("score"))
