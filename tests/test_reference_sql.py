"""Every job with reference SQL returns the same rows as that SQL on DuckDB."""

import pytest

from marquee import jobs
from tests.compare import SQL_DIR, assert_same_rows, reference_sql

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
ORDERED = {
    "catalog_by_release_year": 1,
    "genre_counts": 1,
    "yearly_releases": 1,
    "country_genres": 0,
    "consistent_genres": 1,
    "genre_keywords": 1,
}
STREAMS = {"streaming_catalog_upsert", "streaming_genre_counts", "daily_change_counts", "change_rate_windows", "listing_flaps", "incremental_export_load"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, reference_sql(name))


@pytest.mark.parametrize("name", [n for n in NAMES if n not in STREAMS])
def test_matches_reference_sql_on_small_catalog(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, reference_sql(name))


def _sorted_key_order(rows, idx, descending=False, nulls_last=True):
    keys = [r[idx] for r in rows]
    present = [k for k in keys if k is not None]
    if nulls_last:
        assert all(k is None for k in keys[len(present):])
    return present == sorted(present, reverse=descending)


def test_release_year_order(spark, data_root):
    rows = jobs.catalog_by_release_year(spark, f"{data_root}/sf0.01").collect()
    assert _sorted_key_order(rows, 7)


def test_genre_counts_largest_first(spark, data_root):
    rows = jobs.genre_counts(spark, f"{data_root}/sf0.01").collect()
    assert _sorted_key_order(rows, 1, descending=True)


def test_country_genres_order(spark, data_root):
    rows = jobs.country_genres(spark, f"{data_root}/sf0.01").collect()
    pairs = [(r.country, r.genre) for r in rows]
    assert pairs == sorted(pairs)


def test_ordered_analyses(spark, data_root):
    d = f"{data_root}/sf0.01"
    for name, col in [("consistent_genres", "country"), ("genre_keywords", "genre")]:
        values = [r[col] for r in getattr(jobs, name)(spark, d).collect()]
        assert values == sorted(values)
    for name, col in [("genre_variability", "standard_deviation"), ("rating_release_consistency", "release_variability")]:
        values = [r[col] for r in getattr(jobs, name)(spark, d).collect()]
        assert values == sorted(values, reverse=True)
    slopes = [r.slope for r in jobs.genre_trend(spark, d).collect()]
    nulls = [s for s in slopes if s is None]
    assert slopes[: len(nulls)] == nulls
    rest = slopes[len(nulls):]
    assert rest == sorted(rest, reverse=True)
