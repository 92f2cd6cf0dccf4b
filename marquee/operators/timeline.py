"""Carrying values along a timeline whose keys may be of any size.

A window over a key puts all its rows into one task. Here a key's timeline is
cut into days. What one day hands on to the next is worked out from one row
per key and day; the rows themselves are only ever looked at within a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _before(*partition: str, by: str):
    return Window.partitionBy(*partition).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)


def as_of(rows: DataFrame, facts: DataFrame, key: str, time: str, fact_time: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the latest of the key's ``facts`` that isn't later than ``time``, as a struct; null if none is.

    A key has one fact at a time at the most. Rows need a key and a time.
    """
    carried = F.struct(*(F.col(f"`{c}`") for c in facts.columns))
    known = facts.select(F.col(key).alias("_key"), F.col(fact_time).alias("_time"), F.to_date(fact_time).alias("_day"), carried.alias("_fact"))
    asking = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.to_date(time).alias("_day"), F.struct(*rows.columns).alias("_row"))
    days = known.groupBy("_key", "_day").agg(F.max_by("_fact", "_time").alias("_last"))
    days = days.unionByName(asking.select("_key", "_day").distinct(), allowMissingColumns=True)
    days = days.groupBy("_key", "_day").agg(F.first("_last", ignorenulls=True).alias("_last"))
    handed_on = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(_before("_key", by="_day")).alias("_earlier"))
    both = known.unionByName(asking, allowMissingColumns=True).withColumn("_asks", F.col("_row").isNotNull())
    so_far = Window.partitionBy("_key", "_day").orderBy("_time", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_fact", F.last("_fact", ignorenulls=True).over(so_far)).filter("_asks")
    return found.join(handed_on, ["_key", "_day"], "left").select("_row.*", F.coalesce("_fact", "_earlier").alias(out))


def running_periods(steps: DataFrame, key: str, time: str, step: str, total: str) -> DataFrame:
    """The sum of all steps so far for each period between two of a key's times: ``key``, ``since``, ``until``, ``total``.

    Steps at one moment are taken together, and a moment whose steps cancel
    out begins no period. The last period of a key has no ``until``.
    """
    moments = steps.groupBy(key, time).agg(F.sum(step).alias("_step")).filter("_step != 0").withColumn("_day", F.to_date(time))
    days = moments.groupBy(key, "_day").agg(F.sum("_step").alias("_sum"), F.min(time).alias("_first"))
    in_order = Window.partitionBy(key).orderBy("_day")
    handed_on = days.select(
        key, "_day", F.coalesce(F.sum("_sum").over(_before(key, by="_day")), F.lit(0)).alias("_base"),
        F.lead("_first").over(in_order).alias("_next"),
    )
    in_day = Window.partitionBy(key, "_day").orderBy(time)
    found = moments.withColumn("_own", F.sum("_step").over(in_day)).withColumn("_until", F.lead(time).over(in_day))
    return found.join(handed_on, [key, "_day"]).select(
        key, F.col(time).alias("since"), F.coalesce("_until", "_next").alias("until"), (F.col("_base") + F.col("_own")).alias(total)
    )
