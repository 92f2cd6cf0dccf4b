"""Exported listings that the catalog probably has already, under another id.

Titles are compared only between listings that share a credited person, the
type and nearly the release year. That join spreads over people and years, so
no listing meets the whole catalog. Busy people still bring many unlike titles
together, so a title carries marks of its letter pairs: nearly all of those
pairs of listings are told apart by the marks, without comparing any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.quality import normalized_title


def _letter_pairs(title: str) -> Column:
    """64 bits, of which each two neighbouring characters of a title set one."""
    places = F.sequence(F.lit(1), F.greatest(F.length(title) - 1, F.lit(1)))

    def mark(bits: Column, place: Column) -> Column:
        pair = F.substring(title, place, F.lit(2))
        return bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), (F.crc32(pair.cast("binary")) % 64).cast("int")))

    return F.when(F.length(title) < 2, F.lit(0).cast("long")).otherwise(F.aggregate(places, F.lit(0).cast("long"), mark))


def _credits(rows: DataFrame, show_id: str, title: str, pairs: str) -> DataFrame:
    """One row for each person credited on a listing, as director or in the cast; a name credited twice has two."""
    named = rows.select(
        F.col("show_id").alias(show_id), normalized_title().alias(title), "type", "release_year",
        F.concat_ws(",", "director", "cast").alias("names"),
    ).filter(F.col(title) != "")
    marked = named.withColumn(pairs, _letter_pairs(title))
    each = marked.select(show_id, title, pairs, "type", "release_year", F.explode(F.split("names", ",")).alias("person"))
    return each.withColumn("person", F.trim("person")).filter(F.col("person") != "")


def export_title_matches(exported: DataFrame, titles: DataFrame) -> DataFrame:
    """Pairs of different ids whose listings are close, with the smallest ``edit_distance`` of their titles.

    Listings are close if they share a person and the type, their release
    years are at most one apart, and at most one character in five of the
    longer title differs. Case and extra white space don't count. Rows without
    an id, a type, a year, a title or people match nothing.
    """
    years = F.array("release_year", F.try_add("release_year", F.lit(1)), F.try_subtract("release_year", F.lit(1)))
    ours = _credits(exported, "export_show_id", "export_title", "export_pairs").withColumn("release_year", F.explode(years))
    pairs = ours.join(_credits(titles, "show_id", "title", "pairs"), ["person", "type", "release_year"])
    lengths = F.length("export_title"), F.length("title")
    longer = F.greatest(*lengths)
    # An edit takes two letter pairs from a title at the most, and adds two at the most.
    gone, new = (F.bit_count(F.col(a).bitwiseAND(F.bitwise_not(b))) for a, b in (("export_pairs", "pairs"), ("pairs", "export_pairs")))
    alike = (5 * gone <= 2 * longer) & (5 * new <= 2 * longer) & (5 * F.abs(lengths[0] - lengths[1]) <= longer)
    distance = F.levenshtein("export_title", "title")
    return (
        pairs.filter((F.col("export_show_id") != F.col("show_id")) & alike & (5 * distance <= longer))
        .groupBy("export_show_id", "show_id").agg(F.min(distance).alias("edit_distance"))
    )
