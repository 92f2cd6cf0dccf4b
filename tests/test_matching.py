"""Exported listings matched with the catalog, against a comparison of all pairs."""

import random

from marquee.plans import matching
from marquee.schema import TITLES_SCHEMA


def _row(show_id, title, year=2000, kind="Movie", director=None, cast="Ann"):
    return [show_id, kind, title, director, cast, None, None, year, None, None, None, None]


def _distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def _people(row):
    return {t.strip(" ") for names in (row[3], row[4]) for t in (names or "").split(",")} - {""}


def _all_pairs(exported, titles):
    found = {}
    for a in exported:
        for b in titles:
            if None in (a[0], b[0], a[1], b[1], a[2], b[2], a[7], b[7]) or a[0] == b[0] or a[1] != b[1]:
                continue
            x, y = (" ".join(r[2].lower().split()) for r in (a, b))
            d, n = _distance(x, y), max(len(x), len(y))
            if abs(a[7] - b[7]) <= 1 and _people(a) & _people(b) and n and 5 * d <= n:
                found[a[0], b[0]] = min(d, found.get((a[0], b[0]), d))
    return found


def test_matches_all_pairs(spark):
    # Made-up listings: misspelt copies of a few titles, with odd and missing values.
    rng = random.Random(4)
    base = ["the long night", "harbour lights", "élan vital", "up", "a very long title about nothing"]

    def listings(prefix):
        rows = []
        for i in range(60):
            title = list(rng.choice(base))
            for _ in range(rng.randrange(4)):
                title[rng.randrange(len(title))] = rng.choice("abcé ")
            cast = ", ".join(rng.sample(["Ann", "Bob", "Cid", "Dee"], rng.randrange(3)))
            rows.append(_row(f"{prefix}{i % 50}", "".join(title).title(), rng.randrange(1999, 2004), rng.choice(["Movie", "TV Show"]), "Eve" if i % 7 == 0 else None, cast))
        odd = [(None, "up"), ("x1", None), ("x2", ""), ("x3", "  "), ("x4", " The  LONG night "), ("x5", "up", None), ("x6", "up", 2**63 - 1)]
        return rows + [_row(*o) for o in odd] + [_row("x7", "up", 2000, None), _row("x8", "up", cast=" , "), rows[0]]

    exported, titles = listings("e"), listings("t")
    got = matching.export_title_matches(*(spark.createDataFrame(r, TITLES_SCHEMA) for r in (exported, titles)))
    assert got.columns == ["export_show_id", "show_id", "edit_distance"]
    rows = got.collect()
    want = _all_pairs(exported, titles)
    assert len(want) > 20 and len(rows) == len(want)
    assert {(r.export_show_id, r.show_id): r.edit_distance for r in rows} == want


def test_an_edit_changes_two_letter_pairs_at_the_most(spark):
    titles = ["the long night", "the lung night", "the lng night", "the long  night", "harbour lights", "é", ""]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    marks = {r.title: r.m & (2**64 - 1) for r in df.select("title", matching._letter_pairs("title").alias("m")).collect()}
    for a in titles:
        for b in titles:
            assert (marks[a] & ~marks[b]).bit_count() <= 2 * _distance(a, b)
    assert 5 * (marks["the long night"] & ~marks["harbour lights"]).bit_count() > 2 * len("the long night")
    assert marks["é"] == marks[""] == 0
