"""Genres, directors and actors that often go together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.recommendations import feature_sets


def genre_rules(titles: DataFrame, min_listings: int = 5, min_share: float = 0.001, min_confidence: float = 0.2) -> DataFrame:
    """Rules from a set of features to one more, found with frequent-pattern trees.

    A set counts if ``min_listings`` listings and a share of ``min_share`` of
    all have it. Features are those of ``feature_sets``. Every tree holds the
    listings of one group of features, so the listings are spread over tasks;
    only the frequent single features reach the driver, of which there are at
    most 1 / ``min_share`` times the mean number of features a listing has.
    """
    ids = titles.select("show_id").filter("show_id is not null").distinct()
    features = feature_sets(titles).groupBy("show_id").agg(F.collect_list("feature").alias("items"))
    baskets = ids.join(features, "show_id", "left").select(F.coalesce("items", F.array().cast("array<string>")).alias("items")).checkpoint()
    n = baskets.count()
    least = max(min_listings, -(-n * round(min_share * 10**9) // 10**9), 1)
    # Half a listing less, so that rounding can't move the threshold.
    miner = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1)), minConfidence=min_confidence)
    rules = miner.fit(baskets).associationRules
    return rules.select(
        F.sort_array("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n).cast("long").alias("listings"), "confidence", "lift",
    )
