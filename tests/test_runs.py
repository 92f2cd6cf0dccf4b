"""Sequence numbering and the stored analysis run."""

import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from marquee.plans import analyses, runs
from marquee.plans.views import country_genres
from marquee.sources.tables import  read_titles


@pytest.fixture(scope="module")
def titles(spark, data_root):
    return read_titles(spark, f"{data_root}/sf0.001")


@pytest.mark.parametrize("buckets", [1, 50, None])
def test_sequence_is_ordered_permutation(titles, buckets):
    rows = runs.genre_release_sequence(titles, buckets=buckets).collect()
    assert len(rows) == country_genres(titles).count()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.country, r.genre)].append((r.seq, r.release_year))
    for values in groups.values():
        values.sort()
        assert [s for s, _ in values] == list(range(1, len(values) + 1))
        years = [float("inf") if y is None else y for _, y in values]
        assert years == sorted(years)


def test_analysis_run_replaces_and_counts(spark, titles):
    out = tempfile.mkdtemp(prefix="marquee-run-")
    runs.run_analyses(titles, out)
    report = {r.analysis: r.row_count for r in runs.run_analyses(titles, out).collect()}
    assert list(report) == runs.ANALYSES
    for name in runs.ANALYSES:
        assert report[name] == getattr(analyses, name)(titles).count()
        assert spark.read.parquet(f"{out}/{name}").count() == report[name]
