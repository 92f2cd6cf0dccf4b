"""Whole-catalog runs: numbering within groups and the full analysis run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.sequence import sequence_within
from marquee.plans import analyses
from marquee.plans.catalog_tables import clean_catalog, consolidate, unreadable, without_id
from marquee.plans.quality import quality_report
from marquee.plans.views import country_genres, genre_counts, yearly_releases
from marquee.schema import CATALOG_COLUMNS
from marquee.sources import csv_export
from marquee.sources.sinks import replace_table

# The seventeen analyses, in the order of their business questions.
ANALYSES = [
    "genre_share",
    "dominant_genre",
    "genre_disparity",
    "genre_variability",
    "genre_trend",
    "type_variability",
    "type_trend",
    "era_addition_trend",
    "recent_top_genres",
    "consistent_genres",
    "top_directors_by_rating",
    "biggest_titles_by_director",
    "top_countries_by_rating",
    "top_actors_by_rating",
    "rating_release_consistency",
    "duration_trend_by_rating",
    "genre_keywords",
]

# Counts that several analyses begin with, and these analyses.
SHARED_COUNTS = {
    "genre_counts": (genre_counts, ["genre_share", "dominant_genre", "genre_disparity"]),
    "genre_year_counts": (analyses.genre_year_counts, ["genre_variability", "genre_trend"]),
    "yearly_releases": (yearly_releases, ["type_variability", "type_trend"]),
}


def genre_release_sequence(titles: DataFrame, buckets: int | None = None) -> DataFrame:
    """Each ``country_genres`` row numbered 1..n within its country and genre by release year.

    NULL release years come last; rows of the same year are numbered in any
    order. Groups are spread over ``buckets`` sub-buckets, see ``sequence_within``.
    """
    rows = country_genres(titles)
    numbered = sequence_within(rows, ["country", "genre"], "release_year", "seq", buckets=buckets)
    return numbered.select("country", "genre", "type", "title", "release_year", "seq")


def _row_count(table: DataFrame, label: str, name: str) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")


def run_analyses(titles: DataFrame, out_dir: str, label: str = "analysis") -> DataFrame:
    """Write every analysis to ``out_dir/<name>``, replacing earlier results.

    Returns one row per analysis with its name, in the column ``label``, and
    the number of rows written, read back from the stored results. The counts
    that several analyses begin with are stored there too.
    """
    shared = {}
    for name, (count, users) in SHARED_COUNTS.items():
        shared |= dict.fromkeys(users, {"counts": replace_table(count(titles), f"{out_dir}/{name}")})
    written = {name: replace_table(getattr(analyses, name)(titles, **shared.get(name, {})), f"{out_dir}/{name}") for name in ANALYSES}
    return reduce(DataFrame.unionByName, (_row_count(table, label, name) for name, table in written.items()))


def write_consolidated(titles: DataFrame, export_records: DataFrame, changes: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write one current catalog from all sources to ``out_dir/catalog_consolidation``, and rejected export records to ``quarantine``."""
    # Stored once parsed, as two tables are made from it.
    parsed = replace_table(without_id(csv_export.data_records(export_records)), f"{out_dir}/parsed")
    quarantine = replace_table(csv_export.quarantined(parsed), f"{out_dir}/quarantine")
    exported = csv_export.catalog_rows(parsed, keep=["received_at", "record_id"])
    return replace_table(consolidate(titles, exported, changes), f"{out_dir}/catalog_consolidation"), quarantine


def refresh(titles: DataFrame, export_records: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Bring all deliveries into one current catalog, then clean, check and analyse it.

    Every table is written under ``out_dir`` by its name, in place of an
    earlier run's. ``unreadable`` holds the dates and durations that the clean
    catalog has no value for. Returns the number of rows of each other table.
    """
    merged, quarantine = write_consolidated(titles, export_records, changes, out_dir)
    current = merged.select(*CATALOG_COLUMNS)
    cleaned = replace_table(clean_catalog(current), f"{out_dir}/catalog_clean_build")
    replace_table(unreadable(cleaned), f"{out_dir}/unreadable")
    tables = {
        "catalog_consolidation": merged, "quarantine": quarantine, "catalog_clean_build": cleaned,
        "catalog_quality_report": replace_table(quality_report(current), f"{out_dir}/catalog_quality_report"),
    }
    counts = [_row_count(table, "table_name", name) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, [*counts, run_analyses(current, out_dir, "table_name")])
