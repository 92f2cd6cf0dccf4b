"""Top rows per group, with ties, joined into one string.

Several analyses report, per group, *all* values tied at the best score,
joined with ``", "`` in ascending code-point order, repeats kept. The rank
filter sits directly on the window, so Spark plans a partial group limit
before the shuffle: each map task forwards only its local leaders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.schema import MOVIE, TV_SHOW

SEPARATOR = ", "


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def joined_sorted(value: str, when_col: str | None = None, when_value: str | None = None) -> Column:
    """``listagg`` of ``value`` in ascending order; NULL when no value.

    With ``when_col``/``when_value`` only rows where that column equals the
    value contribute, which turns known categories into columns.
    """
    v = _q(value)
    if when_col is not None:
        lit = when_value.replace("'", "''")
        v = f"CASE WHEN {_q(when_col)} = '{lit}' THEN {_q(value)} END"
    sep = SEPARATOR.replace("'", "''")
    return F.expr(f"listagg({v}, '{sep}') WITHIN GROUP (ORDER BY {v})")


def leaders(
    df: DataFrame,
    by: Sequence[str],
    score: str,
    null_score_wins: bool = False,
) -> DataFrame:
    """Rows of ``df`` whose ``score`` is the best within their ``by`` group.

    Best means largest; with ``null_score_wins`` a NULL score beats every
    number. All tied rows are kept.
    """
    order = F.desc_nulls_first(score) if null_score_wins else F.desc_nulls_last(score)
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn("_rank", F.dense_rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def winners(
    df: DataFrame,
    by: Sequence[str],
    score: str,
    value: str,
    out: str,
    null_score_wins: bool = False,
) -> DataFrame:
    """One row per ``by`` group: the leaders' ``value`` joined into ``out``."""
    top = leaders(df, by, score, null_score_wins)
    return top.groupBy(*by).agg(joined_sorted(value).alias(out))


def winners_by_type(
    df: DataFrame,
    rank_by: Sequence[str],
    key: Sequence[str],
    score: str,
    value: str,
    null_score_wins: bool = False,
    type_col: str = "type",
) -> DataFrame:
    """Leaders per ``rank_by`` group, reported per ``key`` as movie/tv_show columns.

    ``rank_by`` usually includes the type; when it does not, movies and shows
    compete with each other and a column is NULL unless its type has a
    leader. Rows of other type values fill neither column.
    """
    top = leaders(df, rank_by, score, null_score_wins)
    return top.groupBy(*key).agg(
        joined_sorted(value, type_col, MOVIE).alias("movie"),
        joined_sorted(value, type_col, TV_SHOW).alias("tv_show"),
    )


def most_frequent(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Per ``by`` group, the ``value``(s) occurring on most rows, joined."""
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    return winners(counts, by, "_n", value, out)
