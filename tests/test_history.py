"""Exports, change log and live counts against plain loops over a small history. All listings here are made up."""

import datetime as dt
import random

import pytest

from marquee.plans import history
from marquee.plans.catalog_tables import listing_history
from marquee.schema import CATALOG_COLUMNS, CHANGES_SCHEMA, TITLES_SCHEMA

EMPTY = {"", "NA", "null"}


@pytest.fixture(scope="module")
def tables(spark):
    """Few listings with many events, deletes included, so that most exports meet an earlier version."""
    rng = random.Random(12)

    def values():
        return [
            rng.choice(["Movie", "TV Show"]), rng.choice(["a", "b", "NA"]), *[rng.choice([None, "", "x"]) for _ in range(4)],
            rng.choice([2001, 2002, None]), *[rng.choice([None, "null", "y"]) for _ in range(2)], rng.choice(["G, H", "G,,G", "H", None]), None,
        ]

    def moment():
        return dt.datetime(2021, 10, rng.randrange(1, 9), rng.choice([0, 0, 7, 23]))

    titles = [(f"s{rng.randrange(6)}", *values()) for _ in range(14)] * 2
    changes = []
    for i in range(90):
        op, time = rng.choice(["upsert", " Upsert", "delete"]), moment()
        changes += [(i, f"s{rng.randrange(9)}", op, time, time, *([None] * 11 if op == "delete" else values()))] * rng.choice([1, 1, 2])
    # Half of the exports repeat what a listing had at some time.
    known = titles + [(c[1], *c[5:]) for c in changes if "up" in c[2].lower()]
    exported = [(i, moment(), *(rng.choice(known) if i % 2 else (f"s{rng.randrange(11)}", *values()))) for i in range(300)]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TITLES_SCHEMA)
    return (
        spark.createDataFrame(exported, f"record_id long, received_at timestamp, {columns}"),
        spark.createDataFrame(titles, TITLES_SCHEMA), spark.createDataFrame(changes, CHANGES_SCHEMA),
    )


def _same(a, b):
    return (None if a in EMPTY else a) == (None if b in EMPTY else b)


def test_exports_meet_the_listing_of_their_time(tables):
    exported, titles, changes = tables
    versions = listing_history(titles, changes).collect()
    found = {r.record_id: r for r in history.export_as_of_listing(exported, titles, changes).collect()}
    states = set()
    for r in exported.collect():
        valid = [
            v for v in versions
            if v.show_id == r.show_id and (v.valid_from is None or v.valid_from <= r.received_at) and (v.valid_to is None or v.valid_to > r.received_at)
        ]
        same = any(all(_same(v[c], r[c]) for c in CATALOG_COLUMNS) for v in valid)
        state = "unlisted" if not valid else "same" if same else "differs"
        differing = [c for c in CATALOG_COLUMNS if not any(_same(v[c], r[c]) for v in valid)] if state == "differs" else []
        expected = (r.show_id, valid[0].valid_from if valid else None, state, differing)
        assert tuple(found[r.record_id])[1:] == expected
        states.add((state, bool(valid) and valid[0].valid_from is None))
    assert len(found) == 300 and len(states) >= 4


def test_exports_are_placed_in_the_history_once(tables, capsys):
    exported, titles, changes = tables
    history.export_as_of_listing(exported, titles, changes).explain()
    plan = capsys.readouterr().out
    # Every state is told from stored matches, with no walk along the timeline left to do.
    assert "Scan ExistingRDD" in plan and "Window" not in plan


def test_identical_exports_are_the_same(tables):
    _, titles, changes = tables
    current = listing_history(titles, changes).filter("valid_to is null").drop("valid_from", "valid_to").toPandas()
    spark = titles.sparkSession
    rows = [(i, dt.datetime(2022, 1, 1), *(None if v != v else v for v in row)) for i, row in enumerate(current.itertuples(index=False))]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TITLES_SCHEMA)
    exported = spark.createDataFrame([(*r[:9], None if r[9] is None else int(r[9]), *r[10:]) for r in rows], f"record_id long, received_at timestamp, {columns}")
    assert {r.state for r in history.export_as_of_listing(exported, titles, changes).collect()} == {"same"}


def test_live_counts_hold_at_every_moment(tables):
    _, titles, changes = tables
    versions = listing_history(titles, changes).collect()
    periods = history.live_listing_counts(titles, changes).collect()
    assert {p.genre for p in periods} == {"G", "H"}
    moments = [dt.datetime(1990, 1, 1), *sorted({v.valid_from for v in versions} - {None})]
    for genre in ("G", "H"):
        for t in moments:
            live = {
                v.show_id for v in versions
                if genre in (v.listed_in or "").replace(" ", "").split(",") and (v.valid_from is None or v.valid_from <= t) and (v.valid_to is None or v.valid_to > t)
            }
            count = [p.listings for p in periods if p.genre == genre and (p.since is None or p.since <= t) and (p.until is None or p.until > t)]
            assert count == [len(live)]
    own = sorted((p for p in periods if p.genre == "G"), key=lambda p: p.since or dt.datetime(1, 1, 1))
    assert all(a.until == b.since and a.listings != b.listings for a, b in zip(own, own[1:], strict=False))


def test_change_log_names_old_and_new_values(tables):
    _, titles, changes = tables
    versions = listing_history(titles, changes).collect()
    expected = set()
    for e in history.counting_events(changes).collect():
        before = [v for v in versions if v.show_id == e.show_id and v.valid_to == e.changed_at]
        for c in CATALOG_COLUMNS[1:]:
            old, new = {v[c] for v in before} or {None}, None if e.op == "delete" else e[c]
            if old != {new}:
                text = tuple(sorted(str(v) for v in old if v is not None))
                expected.add((e.change_id, e.show_id, e.changed_at, e.op, c, text, None if new is None else str(new)))
    found = [(*r[:5], tuple(r.old_values), r.new_value) for r in history.listing_change_log(titles, changes).collect()]
    assert len(found) == len(expected) and set(found) == expected
