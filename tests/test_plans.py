"""Plan shape: no Python in the hot path, no Cartesian products, pruned scans."""

import pytest

from marquee import jobs

NAMES = [
    "genre_share", "genre_variability", "type_variability", "recent_top_genres", "consistent_genres",
    "top_directors_by_rating", "biggest_titles_by_director", "top_countries_by_rating",
    "top_actors_by_rating", "rating_release_consistency", "duration_trend_by_rating", "genre_keywords",
    "costar_pairs", "catalog_quality_report", "catalog_snapshot_diff",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_is_jvm_only(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.top_actors_by_rating(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<cast:string,rating:string>" in plan
    assert "PushedFilters: [IsNotNull(rating)]" in plan


def test_rank_filter_limits_before_shuffle(spark, data_root):
    plan = _plan(jobs.top_actors_by_rating(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from marquee.plans import analyses
    from marquee.sources.tables import read_titles

    titles = read_titles(spark, f"{data_root}/sf0.001")
    for name in ("genre_variability", "consistent_genres", "genre_keywords"):
        a = sorted(map(tuple, getattr(analyses, name)(titles).collect()), key=str)
        b = sorted(map(tuple, getattr(analyses, name)(titles.repartition(7, "title")).collect()), key=str)
        assert a == b


def test_quality_report_reads_the_catalog_once(spark, data_root):
    assert _plan(jobs.catalog_quality_report(spark, f"{data_root}/sf0.001")).count("FileScan parquet") == 1


def test_exported_records_are_parsed_once(spark, data_root):
    assert _plan(jobs.export_title_matches(spark, f"{data_root}/sf0.001")).count("regexp_extract_all") == 1
