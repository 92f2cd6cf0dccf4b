"""Exact and near copies against brute force, with nulls, repeats and empty tables."""

import random
import re

from marquee.llm.exact_dedup import Bucket, CuckooFilter, copy_groups, drop_copies, live_digests, text_digest, update_index
from marquee.llm.near_dedup import drop_near_copies, near_copy_groups
from tests.llm.rows import by_id, documents


def test_exact_groups_and_rows_left(spark):
    docs = documents(spark, [(4, "a \t b"), (2, "a b"), (9, "a  b "), (7, None), (8, ""), (None, "a b"), (2, "a b"), (5, "x" * 200_000)])
    found = by_id(copy_groups(docs).filter("doc_id is not null"))
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in found.items()} == {
        4: (2, 4, False), 2: (2, 4, True), 9: (9, 1, True), 7: (7, 2, True), 8: (7, 2, False), 5: (5, 1, True),
    }
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 5, 7, 9]
    assert drop_copies(docs.limit(0)).count() == 0


def test_index_takes_batches_and_deletions(spark):
    def batch(*rows):
        return documents(spark, rows).select("doc_id", text_digest("text").alias("digest"))

    index = update_index(None, batch((3, "a"), (1, "b")), 2)
    index = update_index(index, batch((2, "a"), (5, "c")), 2)
    index = update_index(index, batch((1, "b"), (2, "a")), 2, remove=True)
    assert sorted((r.keep_id, r.group_size) for r in live_digests(index).collect()) == [(2, 1), (5, 1)]


def test_cuckoo_filter_grows_and_forgets():
    digests = [f"{random.Random(i).getrandbits(256):064x}" for i in range(3000)]
    bucket = Bucket(CuckooFilter(), {})
    for i, digest in enumerate(digests):
        bucket.add(digest, i, 1)
    assert len(bucket.filter.table) > 500 and all(Bucket.key(d) in bucket.filter for d in digests)
    for digest in digests[:2900]:
        bucket.remove(digest, 1)
    assert set(bucket.content) == set(digests[2900:]) and all(Bucket.key(d) in bucket.filter for d in digests[2900:])
    assert sum(Bucket.key(d) in bucket.filter for d in digests[:2900]) < 100


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for size in (1, 2, 6, 40, 40, 300):
        base = [rng.choice(words) for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 4, 6, 8, 12, 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy).upper() if edits == 1 else "\n".join(copy))
    rows = [*enumerate(texts, 10), (1, None), (2, " "), (3, "")]
    rng.shuffle(rows)
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[b] < component[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a], changed = component[b], True
    docs = documents(spark, rows)
    found = by_id(near_copy_groups(docs, width=2))
    assert {i: r.component_id for i, r in found.items()} == component
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    left = drop_near_copies(docs, width=2)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(component.values())
    assert near_copy_groups(docs.limit(0)).count() == 0
