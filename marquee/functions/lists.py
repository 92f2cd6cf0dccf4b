"""Column helpers for the comma-separated list columns.

Catalog lists look like ``"Ann, Bob"``: tokens after the first carry a
leading space. Splitting follows the SQL rule that an empty string holds no
elements, so both NULL and ``''`` give a NULL array and explode to no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c: str | Column) -> Column:
    """Raw comma tokens, untrimmed; NULL for a NULL or empty list."""
    return F.split(F.nullif(_col(c), F.lit("")), ",")


def trimmed_tokens(c: str | Column) -> Column:
    """Comma tokens with U+0020 spaces stripped at both ends; blanks kept."""
    return F.transform(split_list(c), lambda x: F.trim(x))


def people(c: str | Column) -> Column:
    """Distinct non-blank trimmed tokens of a row: a row credits a name once."""
    return F.array_distinct(F.filter(trimmed_tokens(c), lambda x: x != F.lit("")))


def sorted_people(c: str | Column) -> Column:
    """``people`` in ascending code-point order, for pair generation."""
    return F.array_sort(people(c))


def token_count(c: str | Column) -> Column:
    """Number of comma tokens; NULL for a NULL or empty list."""
    return F.array_size(split_list(c))


def pair_rows(df: DataFrame, arr: Column, a: str, b: str) -> DataFrame:
    """One row ``(a, b)`` for each pair with ``a`` before ``b`` in a sorted, distinct array.

    Each element meets those after it in turn, so no row's pairs are ever in memory together.
    """
    first = df.select(arr.alias("_all")).select("_all", F.posexplode("_all").alias("_i", a))
    return first.select(a, F.explode(F.slice("_all", F.col("_i") + 2, F.array_size("_all"))).alias(b))
