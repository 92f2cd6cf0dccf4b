"""Runnable jobs: each takes a session and a catalog folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls; each reads the
tables it needs from ``data_dir`` and applies one library function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import (
    actor_sketches,
    analyses,
    approximate,
    catalog_stats,
    catalog_tables,
    changes,
    genre_model,
    history,
    matching,
    network,
    patterns,
    people,
    quality,
    recommendations,
    runs,
    search,
    similarity,
    views,
    works,
)
from marquee.session import fresh_dir, shared_dir
from marquee.sources import csv_export
from marquee.sources.sinks import replace_table
from marquee.sources.tables import read_changes, read_export_records, read_titles, table_glob
from marquee.streaming import catalog_stream, change_counts, change_rates, export_load, flaps


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_titles(spark, data_dir)


# Views and browsing


def catalog_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.catalog_by_release_year(_titles(spark, data_dir))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.genre_counts_sorted(_titles(spark, data_dir))


def yearly_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.yearly_releases_sorted(_titles(spark, data_dir))


def country_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.country_genres_sorted(_titles(spark, data_dir))


def director_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.director_credits(_titles(spark, data_dir))


def rating_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.rating_details(_titles(spark, data_dir))


# The seventeen analyses


def genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.genre_share(_titles(spark, data_dir))


def dominant_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.dominant_genre(_titles(spark, data_dir))


def genre_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.genre_disparity(_titles(spark, data_dir))


def genre_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.genre_variability(_titles(spark, data_dir))


def genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.genre_trend(_titles(spark, data_dir))


def type_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.type_variability(_titles(spark, data_dir))


def type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.type_trend(_titles(spark, data_dir))


def era_addition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.era_addition_trend(_titles(spark, data_dir))


def recent_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.recent_top_genres(_titles(spark, data_dir))


def consistent_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.consistent_genres(_titles(spark, data_dir))


def top_directors_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_directors_by_rating(_titles(spark, data_dir))


def biggest_titles_by_director(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.biggest_titles_by_director(_titles(spark, data_dir))


def top_countries_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_countries_by_rating(_titles(spark, data_dir))


def top_actors_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_actors_by_rating(_titles(spark, data_dir))


def rating_release_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.rating_release_consistency(_titles(spark, data_dir))


def duration_trend_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.duration_trend_by_rating(_titles(spark, data_dir))


def genre_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.genre_keywords(_titles(spark, data_dir))


def genre_country_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.genre_release_stats(_titles(spark, data_dir))


# Catalog statistics


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.country_counts(_titles(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.genre_cooccurrence(_titles(spark, data_dir))


def type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.type_share(_titles(spark, data_dir))


def additions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.additions_by_month(_titles(spark, data_dir))


def release_to_add_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.release_to_add_lag(_titles(spark, data_dir))


def cumulative_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.cumulative_additions(_titles(spark, data_dir))


def yearly_addition_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.yearly_addition_growth(_titles(spark, data_dir))


def movie_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.movie_duration_histogram(_titles(spark, data_dir))


def season_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.season_count_distribution(_titles(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.rating_distribution(_titles(spark, data_dir))


def rating_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.rating_mix_by_country(_titles(spark, data_dir))


def country_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.country_genre_share(_titles(spark, data_dir))


def genre_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.genre_yearly_counts(_titles(spark, data_dir))


def description_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.description_term_frequency(_titles(spark, data_dir))


def genre_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.genre_trend_forecast(_titles(spark, data_dir))


# People


def actor_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.actor_credits(_titles(spark, data_dir))


def director_credit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.director_credit_summary(_titles(spark, data_dir))


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.director_actor_pairs(_titles(spark, data_dir))


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.costar_pairs(_titles(spark, data_dir))


# Quality


def catalog_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_dedup(_titles(spark, data_dir))


def repeated_show_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_show_ids(_titles(spark, data_dir))


def duplicate_title_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_title_candidates(_titles(spark, data_dir))


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(_titles(spark, data_dir))


# Change feed


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_changes(spark, data_dir)


def change_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.dedup_feed(_changes(spark, data_dir))


def catalog_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the catalog and write the merged catalog table."""
    merged = changes.apply_changes(_titles(spark, data_dir), _changes(spark, data_dir))
    return replace_table(merged, fresh_dir(spark, "catalog_apply_changes"))


def deleted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.deleted_titles(_titles(spark, data_dir), _changes(spark, data_dir))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.late_change_report(_changes(spark, data_dir))


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.snapshot_diff(_titles(spark, data_dir), _changes(spark, data_dir))


# Export files


def _export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export_records(spark, data_dir)


def catalog_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest delivery of every export file; write catalog and quarantine tables."""
    out = fresh_dir(spark, "catalog_csv_ingest")
    # Stored once parsed, as two tables are made from it.
    parsed = replace_table(csv_export.data_records(_export_records(spark, data_dir)), f"{out}/parsed")
    replace_table(csv_export.quarantined(parsed), f"{out}/quarantine")
    return replace_table(csv_export.catalog_rows(parsed), f"{out}/catalog")


def export_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected export records with their reason, kept as a table for inspection."""
    out = fresh_dir(spark, "export_record_quarantine")
    parsed = csv_export.data_records(_export_records(spark, data_dir))
    return replace_table(csv_export.quarantined(parsed), out)


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_export.file_summary(_export_records(spark, data_dir))


def export_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported listings that the catalog probably has already, under another id."""
    exported = csv_export.catalog_rows(csv_export.data_records(_export_records(spark, data_dir)))
    return matching.export_title_matches(exported, _titles(spark, data_dir))


# Streams. Each run reads its source until all available input is processed. Its
# tables and checkpoint are in ``target``, where a later run takes up the work; by
# default that is a new folder under the shared folder.


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream_catalog(spark: SparkSession, data_dir: str, target: str) -> catalog_stream.CatalogTables:
    tables = catalog_stream.CatalogTables(target)
    catalog_stream.initialize(_titles(spark, data_dir), tables)
    _run(catalog_stream.start(spark, table_glob(data_dir, "title_changes"), tables, base_path=data_dir))
    return tables


def streaming_catalog_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    tables = _stream_catalog(spark, data_dir, target or fresh_dir(spark, "streaming_catalog_upsert"))
    return catalog_stream.read_catalog(spark, tables)


def streaming_genre_counts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    tables = _stream_catalog(spark, data_dir, target or fresh_dir(spark, "streaming_genre_counts"))
    return catalog_stream.read_genre_counts(spark, tables)


def daily_change_counts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    tables = change_counts.ChangeCountTables(target or fresh_dir(spark, "daily_change_counts"))
    _run(change_counts.start(spark, table_glob(data_dir, "title_changes"), tables, base_path=data_dir))
    return change_counts.read_counts(spark, tables)


def change_rate_windows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    tables = change_rates.ChangeRateTables(target or fresh_dir(spark, "change_rate_windows"))
    _run(change_rates.start(spark, table_glob(data_dir, "title_changes"), tables, base_path=data_dir))
    return change_rates.read_hours(spark, tables)


def listing_flaps(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Listings that were deleted and came back, among them those deleted by mistake."""
    tables = flaps.FlapTables(target or fresh_dir(spark, "listing_flaps"))
    flaps.initialize(_titles(spark, data_dir), tables)
    _run(flaps.start(spark, table_glob(data_dir, "title_changes"), tables, base_path=data_dir))
    return flaps.read_flaps(spark, tables)


def incremental_export_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    tables = export_load.ExportLoadTables(target or fresh_dir(spark, "incremental_export_load"))
    _run(export_load.start(spark, table_glob(data_dir, "export_records"), tables, base_path=data_dir))
    return export_load.read_catalog(spark, tables)


# Whole-catalog runs and storage


def genre_release_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.genre_release_sequence(_titles(spark, data_dir))


def catalog_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and store all seventeen analyses; rows written per analysis."""
    return runs.run_analyses(_titles(spark, data_dir), fresh_dir(spark, "catalog_analysis_run"))


def catalog_refresh_run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Consolidate, clean, check and analyse the catalog; ``target`` names the folder whose tables are replaced."""
    out = target or fresh_dir(spark, "catalog_refresh_run")
    return runs.refresh(_titles(spark, data_dir), _export_records(spark, data_dir), _changes(spark, data_dir), out)


def catalog_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog twice at one path; the second write replaces the first."""
    path = fresh_dir(spark, "catalog_table_replace")
    titles = _titles(spark, data_dir)
    replace_table(titles, path)
    return replace_table(titles, path)


def approx_distinct_actors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_actors_by_country(_titles(spark, data_dir))


def approx_release_year_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_release_year_quartiles(_titles(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_keywords(_titles(spark, data_dir))


# Co-star network


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.costar_components(_titles(spark, data_dir))


def actor_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.actor_pagerank(_titles(spark, data_dir))


def costar_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.costar_cores(_titles(spark, data_dir))


def actor_collaboration_distance(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Distances from ``source``; by default from the most credited actor."""
    titles = _titles(spark, data_dir)
    start = source if source is not None else network.most_credited_actor(titles)
    return network.actor_collaboration_distance(titles, start or "")


def similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_descriptions(_titles(spark, data_dir))


def genre_from_description_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on listings not held out, keep the model, predict the held-out listings."""
    model_path = fresh_dir(spark, "genre_model")
    return genre_model.train_and_predict(_titles(spark, data_dir), model_path=model_path)


def title_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations.title_recommendations(_titles(spark, data_dir))


# Whole-catalog tables and search


def catalog_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the catalog's views for SQL and list them."""
    return views.describe_views(_titles(spark, data_dir))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all versions of all listings with the periods in which they were valid."""
    versions = catalog_tables.listing_history(_titles(spark, data_dir), _changes(spark, data_dir))
    return replace_table(versions, fresh_dir(spark, "listing_history"))


def catalog_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one current catalog from loaded rows, exports and changes, and the rejected export records."""
    out = fresh_dir(spark, "catalog_consolidation")
    return runs.write_consolidated(_titles(spark, data_dir), _export_records(spark, data_dir), _changes(spark, data_dir), out)[0]


def catalog_clean_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed catalog, and the dates and durations that could not be read."""
    out = fresh_dir(spark, "catalog_clean_build")
    cleaned = replace_table(catalog_tables.clean_catalog(_titles(spark, data_dir)), f"{out}/catalog")
    replace_table(catalog_tables.unreadable(cleaned), f"{out}/unreadable")
    return cleaned.drop("date_text", "duration_text")


def catalog_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per film or show, merged from all rows that describe it."""
    return replace_table(works.catalog_works(_titles(spark, data_dir)), fresh_dir(spark, "catalog_works"))


def catalog_search(spark: SparkSession, data_dir: str, phrase: str = "haunted island detective") -> DataFrame:
    """Store the catalog's search index and rank its listings by relevance to ``phrase``."""
    path = fresh_dir(spark, "catalog_search")
    search.build_index(_titles(spark, data_dir), path)
    return search.search(spark, path, phrase)


# The catalog at other times


def live_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.live_listing_counts(_titles(spark, data_dir), _changes(spark, data_dir))


def export_as_of_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid records of all exports against the listings they met when they were received."""
    parsed = csv_export.data_records(_export_records(spark, data_dir))
    exported = csv_export.catalog_rows(parsed, keep=["record_id", "received_at"])
    return history.export_as_of_listing(exported, _titles(spark, data_dir), _changes(spark, data_dir))


def listing_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write which fields each change altered."""
    log = history.listing_change_log(_titles(spark, data_dir), _changes(spark, data_dir))
    return replace_table(log, fresh_dir(spark, "listing_change_log"))


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stats.catalog_cube(_titles(spark, data_dir))


# Patterns and stored summaries


def genre_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return patterns.genre_rules(_titles(spark, data_dir))


def stored_actor_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the actor summaries and list, from them, the actors credited up to each year."""
    path = fresh_dir(spark, "actor_sketches")
    actor_sketches.build(_titles(spark, data_dir), path)
    return actor_sketches.actors_to_date(spark, path)


def catalog_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as CSV files that other tools, and the export jobs here, can read."""
    return csv_export.write_csv(_titles(spark, data_dir), fresh_dir(spark, "catalog_csv_export"))
