"""Spread of yearly counts, including the catalog's "every mean" variant.

Two analyses compare each group's yearly counts not with its own mean but
with the mean of *every* group: the root of the average of ``(n - m)^2``
over all pairs of one of the group's counts ``n`` and any group's mean
``m``. Expanding the square gives, for ``k`` counts and ``M`` means,

    sum_ij (c_i - m_j)^2 / (k M) = (M*S2 - 2*S1*H1 + k*H2) / (k M)

with ``S1, S2`` the sum and sum of squares of the counts and ``H1, H2`` those
of the means. So no pairing is ever built: the means reduce to one row of
totals that rides along as a scalar subquery. Means are rounded to two
decimals first and kept in hundredths, which keeps everything integer and
the final rounding exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numeric import EXACT, round_ratio_units, round_sqrt_ratio


def rounded_means(counts: DataFrame, by: Sequence[str], n: str) -> DataFrame:
    """Per group, the mean of ``n`` rounded half up to 2 decimals, in hundredths."""
    agg = counts.groupBy(*by).agg(
        F.sum(F.col(n).cast(EXACT)).alias("_sum"), F.count(n).cast(EXACT).alias("_cnt")
    )
    return agg.select(*by, round_ratio_units("_sum", "_cnt", 2).alias("mean_h"))


def rms_to_all_means(
    counts: DataFrame,
    by: Sequence[str],
    n: str,
    means: DataFrame,
    out: str,
) -> DataFrame:
    """Per group of ``counts``: root mean square distance of its ``n`` to every mean.

    ``means`` holds one ``mean_h`` (hundredths) per group. Rounded half up to
    2 decimals. No rows when there is no mean, as the pairing would be empty.
    """
    h = F.col("mean_h").cast(EXACT)
    totals = means.agg(
        F.struct(
            F.count(h).cast(EXACT).alias("m"),
            F.coalesce(F.sum(h), F.lit(0).cast(EXACT)).alias("h1"),
            F.coalesce(F.sum(h * h), F.lit(0).cast(EXACT)).alias("h2"),
        )
    ).scalar()
    c = F.col(n).cast(EXACT)
    per_group = counts.groupBy(*by).agg(
        F.count(c).cast(EXACT).alias("_k"),
        F.sum(c).alias("_s1"),
        F.sum(c * c).alias("_s2"),
    ).withColumn("_means", totals)
    m_count, h1, h2 = (F.col("_means").getField(f) for f in ("m", "h1", "h2"))
    k, s1, s2 = F.col("_k"), F.col("_s1"), F.col("_s2")
    # Work in hundredths: (n - m) = (100 n - h) / 100.
    numerator = (m_count * s2 * 10000 - s1 * h1 * 200 + k * h2).cast(EXACT)
    denominator = (k * m_count * 10000).cast(EXACT)
    return (
        per_group.withColumn("_num", numerator)
        .withColumn("_den", denominator)
        .filter(m_count > 0)
        .select(*by, round_sqrt_ratio("_num", "_den", 2).alias(out))
    )


def population_stddev(
    counts: DataFrame,
    by: Sequence[str],
    n: str,
    out: str,
) -> DataFrame:
    """Per group, population standard deviation of ``n``, rounded half up to 2 dp."""
    c = F.col(n).cast(EXACT)
    agg = counts.groupBy(*by).agg(
        F.count(c).cast(EXACT).alias("_k"), F.sum(c).alias("_s1"), F.sum(c * c).alias("_s2")
    )
    k, s1, s2 = F.col("_k"), F.col("_s1"), F.col("_s2")
    return (
        agg.withColumn("_num", (k * s2 - s1 * s1).cast(EXACT))
        .withColumn("_den", (k * k).cast(EXACT))
        .select(*by, round_sqrt_ratio("_num", "_den", 2).alias(out))
    )
