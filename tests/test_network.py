"""Co-star network jobs against plain-Python graph algorithms."""

from collections import deque

import pytest

from marquee.operators.graph import bfs_distances, pagerank


def _reach(adj, start):
    seen = {start: 0}
    queue = deque([start])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in seen:
                seen[v] = seen[u] + 1
                queue.append(v)
    return seen


def test_pagerank_counts_a_pair_of_several_groups_once(spark):
    # A path 1 - 2 - 3 whose first link is in three groups, and 4 on its own.
    groups = [(0, [1, 2]), (1, [1, 2]), (2, [1, 2]), (3, [2, 3]), (4, [4])]
    found = {r.id: r.pagerank for r in pagerank(spark.createDataFrame(groups, "group long, members array<long>")).collect()}
    rank = dict.fromkeys([1, 2, 3, 4], 0.25)
    for _ in range(200):
        base = 0.15 / 4 + 0.85 * rank[4] / 4
        rank = {1: base + 0.85 * rank[2] / 2, 2: base + 0.85 * (rank[1] + rank[3]), 3: base + 0.85 * rank[2] / 2, 4: base}
    assert found == pytest.approx(rank, rel=1e-5)


def test_distances_pass_groups_in_a_row(spark):
    groups = [(0, [1, 2, 3]), (1, [3, 4]), (2, [4, 5, 1]), (3, [5, 6]), (4, [7, 8])]
    found = bfs_distances(spark.createDataFrame(groups, "group long, members array<long>"), 2).collect()
    assert sorted((r.id, r.distance) for r in found) == [(1, 1), (2, 0), (3, 1), (4, 2), (5, 2), (6, 3)]
