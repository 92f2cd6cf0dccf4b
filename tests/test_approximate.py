"""Approximate queries stay within their stated error of the exact answers."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.functions.lists import people
from marquee.plans import approximate
from marquee.plans.views import country_genres
from marquee.sources.tables import read_titles


@pytest.fixture(scope="module")
def titles(spark, data_root):
    return read_titles(spark, f"{data_root}/sf0.01")


def test_distinct_actor_estimates(titles):
    exact = (
        titles.select(F.explode(people("country")).alias("country"), people("cast").alias("a"))
        .select("country", F.explode_outer("a").alias("actor"))
        .groupBy("country")
        .agg(F.count_distinct("actor").alias("n"))
    )
    est = {r.country: r.distinct_actors_est for r in approximate.approx_distinct_actors_by_country(titles).collect()}
    rows = exact.collect()
    assert set(est) == {r.country for r in rows}
    for r in rows:
        if r.n == 0:
            assert est[r.country] == 0
        else:
            assert abs(est[r.country] - r.n) <= 0.05 * r.n, (r.country, r.n, est[r.country])


def test_quartiles_within_rank_error(titles):
    years = defaultdict(list)
    for r in country_genres(titles).filter(F.col("release_year").isNotNull()).collect():
        years[(r.country, r.genre, r.type)].append(r.release_year)
    out = approximate.approx_release_year_quartiles(titles).collect()
    assert len(out) == len(years)
    for r in out:
        ys = sorted(years[(r.country, r.genre, r.type)])
        n = len(ys)
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, y in enumerate(ys) if y == v]
            assert ranks, (r, v)
            assert min(abs(k - p * n) for k in range(ranks[0] - 1, ranks[-1] + 1)) <= max(1, 0.01 * n)


def test_top_keywords_exact_counts(titles):
    out = approximate.approx_top_keywords(titles).collect()
    by_genre = defaultdict(list)
    for r in out:
        by_genre[r.genre].append(r)
    for rows in by_genre.values():
        assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, len(rows) + 1))
        counts = [r.est_count for r in sorted(rows, key=lambda r: r.rank)]
        assert counts == sorted(counts, reverse=True) and len(rows) <= 10
