"""Numbering rows 1..n within a group in the order of a key, without hot tasks.

``row_number()`` over a group puts the whole group into one task. Here the
group is split instead:

1. put every row into one of a fixed number of sub-buckets by a random draw,
   and store the rows with it, so that the steps below see the same draw;
2. count rows per (group, order key, sub-bucket), map-side first, and turn the
   counts into starting offsets with a running sum over those counts;
3. number rows inside each sub-bucket and add its offset.

However many rows share one group and key, they spread over all sub-buckets,
and the running sum sees one row per sub-bucket. Rows with equal keys are
numbered in an arbitrary order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import fresh_dir
from marquee.sources.sinks import replace_table

NULL_LAST = 9223372036854775807


def sequence_within(
    df: DataFrame,
    group: Sequence[str],
    order_key: str,
    out: str = "seq",
    buckets: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """``df`` with ``out`` = 1..n per ``group`` ordered by ``order_key`` (NULL last).

    ``buckets`` defaults to the session's number of shuffle partitions, which
    lets the largest group fill the cluster.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(order_key).cast("bigint"), F.lit(NULL_LAST))
    rows = df.withColumn("_key", key).withColumn("_u", F.rand(seed))
    rows = rows.withColumn("_sub", F.floor(F.col("_u") * buckets).cast("int"))
    rows = replace_table(rows, fresh_dir(df.sparkSession, "sequence"))
    part = [*group, "_key", "_sub"]
    per_sub = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_m"))
    running = Window.partitionBy(*group).orderBy("_key", "_sub").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_sub.withColumn("_offset", F.coalesce(F.sum("_m").over(running), F.lit(0))).drop("_m")
    inner = Window.partitionBy(*part).orderBy("_u")
    seq = (F.col("_offset") + F.row_number().over(inner)).cast("int")
    return rows.join(offsets, part).withColumn(out, seq).drop("_key", "_u", "_sub", "_offset")
