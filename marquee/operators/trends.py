"""Least-squares trend of a yearly series.

A yearly series is a set of ``(group, year, n)`` rows; years without rows are
absent, not zero. The slope is computed from exact integer sums, so a slope
of exactly ``0.125`` rounds to ``0.13`` as the decimal rule requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numeric import ratio_double, round_ratio, slope_num_den, slope_terms


def slope(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    y: str,
    out: str,
    scale: int | None = None,
    y_scale: int = 0,
) -> DataFrame:
    """Per ``by`` group, slope of integer ``y`` on integer ``x``.

    ``y_scale`` says that ``y`` holds the true value times ``10**y_scale``
    (a mean kept in tenths, say). With ``scale`` the slope is rounded half
    away from zero to that many decimals; otherwise it is unrounded. NULL
    when fewer than two distinct ``x`` have a ``y``.
    """
    return slopes(df, by, {out: (x, y, None)}, scale, y_scale)


def slopes(
    df: DataFrame,
    by: Sequence[str],
    specs: dict[str, tuple[str, str, Column | None]],
    scale: int | None = None,
    y_scale: int = 0,
) -> DataFrame:
    """Several slopes in one aggregation.

    ``specs`` maps an output name to ``(x, y, condition)``; only rows where
    the condition holds (all rows when it is None) feed that slope.
    """
    terms = []
    for i, (x, y, cond) in enumerate(specs.values()):
        xc, yc = F.col(x), F.col(y)
        if cond is not None:
            xc, yc = F.when(cond, xc), F.when(cond, yc)
        terms += slope_terms(xc, yc, prefix=f"_s{i}_")
    agg = df.groupBy(*by).agg(*terms)
    outs = []
    for i, name in enumerate(specs):
        num, den = slope_num_den(prefix=f"_s{i}_")
        agg = agg.withColumn(f"_num{i}", num).withColumn(f"_den{i}", den * (10**y_scale))
        value = ratio_double(f"_num{i}", f"_den{i}") if scale is None else round_ratio(f"_num{i}", f"_den{i}", scale)
        outs.append(value.alias(name))
    return agg.select(*by, *outs)


def line_fit(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group: unrounded ``slope`` and ``intercept`` of the least-squares line.

    Groups with fewer than two distinct ``x`` get NULL for both.
    """
    agg = df.groupBy(*by).agg(*slope_terms(x, y, prefix="_l_"))
    num, den = slope_num_den(prefix="_l_")
    n, sx, sy = F.col("_l_n"), F.col("_l_sx"), F.col("_l_sy")
    slope_value = F.when(den != 0, num.cast("double") / den.cast("double"))
    # intercept = (sy * sxx - sx * sxy) / den, exact before the division
    icpt_num = (sy * F.col("_l_sxx") - sx * F.col("_l_sxy")).cast("decimal(38,0)")
    icpt = F.when(den != 0, icpt_num.cast("double") / den.cast("double"))
    return agg.select(*by, slope_value.alias("slope"), icpt.alias("intercept"), n.alias("_points"))
