"""Exact rounding and least-squares helpers.

The analyses round shares, means, slopes and spreads half away from zero on
the exact decimal value. Each of these values is a ratio of integers
(counts, years, sums of squares), so the helpers keep numerator and
denominator as ``decimal(38,0)`` and round with exact integer division; no
double rounding error can move a value across a rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: str | Column) -> Column:
    """Cast an integer-valued column to ``decimal(38,0)``."""
    return _col(c).cast(EXACT)


def floor_div(a: str | Column, b: str | Column) -> Column:
    """Exact ``floor(a / b)`` of integer values for ``b > 0``, as ``decimal(38,0)``."""
    a, b = exact(a), exact(b)
    return ((a - F.pmod(a, b)) / b).cast(EXACT)


def round_ratio_units(num: str | Column, den: str | Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero, in units of ``10**-scale``.

    Returns a BIGINT: 1234 for 12.34 at ``scale=2``. NULL when ``den`` is 0
    or either side is NULL.
    """
    n, d = exact(num), exact(den)
    p = 10**scale
    magnitude = floor_div(F.abs(n) * p * 2 + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("long"))


def round_ratio(num: str | Column, den: str | Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as double."""
    return (round_ratio_units(num, den, scale) / float(10**scale)).cast("double")


def round_sqrt_ratio(num: str | Column, den: str | Column, scale: int) -> Column:
    """``sqrt(num / den)`` rounded half up to ``scale`` decimals, as double.

    ``num >= 0`` and ``den > 0`` are integer valued. The double square root
    gives a first guess ``r`` (in units of ``10**-scale``); the answer is the
    largest integer ``r`` with ``(2r - 1)^2 * den <= 4 * 10^(2*scale) * num``,
    checked exactly for the guess and its two neighbours.
    """
    n, d = exact(num), exact(den)
    p = 10**scale
    guess = F.round(F.sqrt(n.cast("double") / d.cast("double")) * p).cast("long")

    def fits(r: Column) -> Column:
        odd = (r * 2 - 1).cast(EXACT)
        return odd * odd * d <= n * (4 * p * p)

    units = (
        F.when(fits(guess + 1), guess + 1)
        .when((guess <= 0) | fits(guess), F.greatest(guess, F.lit(0)))
        .otherwise(guess - 1)
    )
    return F.when(d > 0, (units / float(p)).cast("double"))


def slope_terms(x: str | Column, y: str | Column, prefix: str = "") -> list[Column]:
    """Aggregates for the exact least-squares slope of ``y`` on ``x``.

    Only pairs with both values present take part. Returns the columns
    ``{prefix}n, {prefix}sx, {prefix}sy, {prefix}sxx, {prefix}sxy`` to be
    used inside one ``agg``; ``x`` and ``y`` must be integer valued.
    """
    xc, yc = _col(x), _col(y)
    both = xc.isNotNull() & yc.isNotNull()
    xe = F.when(both, xc.cast(EXACT))
    ye = F.when(both, yc.cast(EXACT))
    zero = F.lit(0).cast(EXACT)
    return [
        F.count(xe).cast(EXACT).alias(f"{prefix}n"),
        F.coalesce(F.sum(xe), zero).alias(f"{prefix}sx"),
        F.coalesce(F.sum(ye), zero).alias(f"{prefix}sy"),
        F.coalesce(F.sum(xe * xe), zero).alias(f"{prefix}sxx"),
        F.coalesce(F.sum(xe * ye), zero).alias(f"{prefix}sxy"),
    ]


def slope_num_den(prefix: str = "") -> tuple[Column, Column]:
    """Numerator and denominator of the slope from ``slope_terms`` columns.

    ``slope = num / den``; ``den`` is 0 when fewer than two distinct x occur.
    """
    n, sx, sy, sxx, sxy = (F.col(f"{prefix}{k}") for k in ("n", "sx", "sy", "sxx", "sxy"))
    return (n * sxy - sx * sy).cast(EXACT), (n * sxx - sx * sx).cast(EXACT)


def ratio_double(num: str | Column, den: str | Column) -> Column:
    """Unrounded ``num / den`` as double; NULL when ``den`` is 0."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))
