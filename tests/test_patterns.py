"""Cores, rules and actor summaries against plain counting."""

import itertools
import random
from collections import defaultdict

import pytest

from marquee import jobs
from marquee.operators.graph import core_numbers, group_cores
from marquee.plans import actor_sketches, patterns
from marquee.schema import CATALOG_COLUMNS, TITLES_SCHEMA
from marquee.session import fresh_dir
from marquee.sources.tables import read_titles


def _tokens(text):
    return {t.strip(" ") for t in (text or "").split(",")} - {""}


def _cores(neighbours):
    """Peel the node with the fewest neighbours left, one at a time."""
    left, cores, k = {n: set(m) for n, m in neighbours.items()}, {}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        cores[node] = k
        for other in left.pop(node):
            left[other].discard(node)
    return cores


def test_cores_equal_peeling(spark, data_root):
    rng = random.Random(13)
    pairs = [(f"n{rng.randrange(40)}", f"n{int(rng.random() ** 2 * 40)}") for _ in range(200)]
    nodes = spark.createDataFrame([(f"n{i}",) for i in range(42)], "node string")
    neighbours = {f"n{i}": set() for i in range(42)}
    for a, b in pairs:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    found = core_numbers(nodes, spark.createDataFrame(pairs, "src string, dst string")).collect()
    assert {r.node: (r.core, r.degree) for r in found} == {n: (c, len(neighbours[n])) for n, c in _cores(neighbours).items()}


def test_cores_of_groups_that_share_pairs(spark):
    rng = random.Random(15)
    groups = [(i, sorted(rng.sample(range(30), rng.choice([1, 2, 3, 9])))) for i in range(25)] + [(25, list(range(60, 75))), (26, [80])]
    neighbours = defaultdict(set)
    for _, members in groups:
        for n in members:
            neighbours[n] |= set(members) - {n}
    found = group_cores(spark.createDataFrame(groups, "group long, members array<long>")).collect()
    assert {r.id: (r.core, r.degree) for r in found} == {n: (c, len(neighbours[n])) for n, c in _cores(neighbours).items()}


def test_costar_cores_of_a_catalog(spark, data_root):
    neighbours = defaultdict(set)
    for r in read_titles(spark, f"{data_root}/sf0.001").collect():
        cast = _tokens(r.cast)
        for a in cast:
            neighbours[a] |= cast - {a}
    found = {r.actor: (r.core, r.costars) for r in jobs.costar_cores(spark, f"{data_root}/sf0.001").collect()}
    assert found == {a: (c, len(neighbours[a])) for a, c in _cores(neighbours).items()}


def _listings(spark, rows):
    full = [dict.fromkeys(CATALOG_COLUMNS) | {"type": "Movie"} | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in CATALOG_COLUMNS) for r in full], TITLES_SCHEMA)


@pytest.mark.parametrize("least", [5, 9])
def test_rules_equal_counting_all_sets(spark, least):
    """A made-up catalog with few names, some rows repeated, some without any feature."""
    rng = random.Random(14)
    rows = [
        {"show_id": f"s{i % 150}", "listed_in": ", ".join(rng.choices(["G", "H", "É"], k=2)), "cast": ",".join(rng.choices("abcdef", k=rng.randrange(4)))}
        for i in range(170)
    ] + [{"show_id": f"none{i}"} for i in range(10)]
    sets = defaultdict(set)
    for r in rows:
        sets[r["show_id"]] |= {f"g:{t}" for t in _tokens(r.get("listed_in"))} | {f"a:{t}" for t in _tokens(r.get("cast"))}
    counts = defaultdict(int)
    for features in sets.values():
        for size in range(1, len(features) + 1):
            for group in itertools.combinations(sorted(features), size):
                counts[group] += 1
    expected = {}
    for group, n in counts.items():
        for c in group if len(group) > 1 and n >= least else ():
            rest = tuple(f for f in group if f != c)
            if 5 * n >= counts[rest]:
                expected[rest, c] = (n, n / counts[rest], n / counts[rest] * len(sets) / counts[c,])
    found = patterns.genre_rules(_listings(spark, rows), min_listings=least).collect()
    assert len(found) == len(expected) > 20
    for r in found:
        assert (r.listings, r.confidence, r.lift) == pytest.approx(expected[tuple(r.antecedent), r.consequent])


def test_actor_summaries_answer_any_question(spark, data_root):
    titles = read_titles(spark, f"{data_root}/sf0.01")
    path = fresh_dir(spark, "sketches_test")
    actor_sketches.build(titles, path)
    rows = [(_tokens(r.country), r.release_year, _tokens(r.cast)) for r in titles.collect() if r.release_year is not None and _tokens(r.country)]

    def exact(countries, first, last):
        return len(set().union(*(a for c, y, a in rows if first <= y <= last and (countries is None or c & set(countries)))))

    names = sorted({c for own, *_ in rows for c in own})
    for countries, first, last in [(None, 0, 9999), (names[:3], 1990, 2015), (names[5:6], 2019, 2020), (["nowhere"], 0, 9999)]:
        assert actor_sketches.distinct_actors(spark, path, countries, first, last) == pytest.approx(exact(countries, first, last), rel=0.05)
    found = {(r.country, r.release_year): r.actors_to_date_est for r in actor_sketches.actors_to_date(spark, path).collect()}
    assert set(found) == {(c, y) for own, y, _ in rows for c in {*own, None}}
    for (country, year), estimate in random.Random(15).sample(sorted(found.items(), key=str), 150):
        assert estimate == pytest.approx(exact(None if country is None else [country], 0, year), rel=0.05)
