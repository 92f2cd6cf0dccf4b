"""Iterative graph algorithms over DataFrames of edges.

Graphs are given as DataFrames of undirected edges ``(src, dst)`` of string
node names plus a DataFrame of all nodes ``(node)``. Each round is a few
joins and aggregations; lineage is cut every round with ``checkpoint()``
into the session's checkpoint folder, so a lost executor recomputes at most
one round and plans stay small.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.groups import numbered_groups, repeated_pairs
from marquee.session import shared_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).filter(F.col("u") != F.col("v"))


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _state(edges: DataFrame) -> tuple:
    """Number of edges and sum of their hashes: equal for two edge sets only if these are equal."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node name reachable from each node.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until no edge
    changes, which takes a logarithmic number of rounds. Then every edge
    points from a node to its component's minimum.
    """
    current = _cut(_both_ways(edges).filter(F.col("u") > F.col("v")).select(
        F.col("u").alias("src"), F.col("v").alias("dst")
    ).distinct())
    state = _state(current)
    while state[0]:
        # Large star: every neighbour larger than u links to the minimum of u's neighbourhood.
        both = _both_ways(current)
        mins = both.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("u", "_mv").alias("m"))
        large = (
            both.filter(F.col("v") > F.col("u"))
            .join(mins, "u")
            .select(F.col("v").alias("src"), F.col("m").alias("dst"))
            .distinct()
        )
        # Small star: u and its smaller neighbours link to the minimum of those.
        mins = large.groupBy("src").agg(F.min("dst").alias("m"))
        small = (
            large.join(mins, "src")
            .select(F.explode(F.array("src", "dst")).alias("src"), F.col("m").alias("dst"))
            .filter(F.col("src") != F.col("dst"))
            .distinct()
        )
        current, before = _cut(small), state
        state = _state(current)
        if state == before:
            break
    return nodes.join(current.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component")
    )


def pagerank(
    sets: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """``(id, pagerank)`` by power iteration over ``(group, members)``; values sum to 1.

    All groups list their members in one common order, as ``numbered_groups`` does. Two members are linked if they share a group, once however many they
    share. Instead of along links, whose number grows with the square of a
    group's size, rank flows through groups: a group adds up what its members
    give and hands each the sum. Pairs that share several groups get too much
    that way, which is taken off again. A node without links spreads its rank
    uniformly over all nodes, as does the teleport. Iteration stops when no
    value changes by more than ``tolerance`` relative to itself.
    """
    twice = repeated_pairs(sets.withColumn("times", F.lit(1).cast("long")))
    excess = twice.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("_p"), (F.col("times") - 1).alias("extra"))
    excess = _cut(excess.select(F.col("_p.a").alias("id"), F.col("_p.b").alias("to"), "extra"))
    within = sets.select(F.explode("members").alias("id"), "group", (F.array_size("members") - 1).alias("others"))
    belongs = within.groupBy("id").agg(F.collect_list(F.when(F.col("others") > 0, F.col("group"))).alias("groups"), F.sum("others").alias("met"))
    counted = excess.groupBy("id").agg(F.sum("extra").alias("extra"))
    degree = F.col("met") - F.coalesce("extra", F.lit(0))
    nodes = _cut(belongs.join(counted, "id", "left").select("id", "groups", degree.alias("degree")))
    n, ends = nodes.agg(F.count(F.lit(1)), F.sum("degree")).first()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("pagerank"))
    # Without teleport, ranks would be in proportion to degrees; from there it isn't far.
    start = (1 - damping) / n + damping * F.when(F.lit(ends or 0) > 0, F.col("degree") / F.lit(float(ends or 1))).otherwise(1.0 / n)
    ranks = _cut(nodes.select("id", "groups", "degree", start.alias("r")))
    linked = sets.filter(F.array_size("members") > 1).select("group", "members")
    while True:
        spread = ranks.filter("degree = 0").agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
        share = F.col("r") / F.col("degree")
        given = ranks.filter("degree > 0").select("id", "groups", share.alias("x"))
        sums = given.select(F.explode("groups").alias("group"), "x").groupBy("group").agg(F.sum("x").alias("x"))
        back = sums.join(linked, "group").select(F.explode("members").alias("id"), "x")
        over = excess.join(given, "id").select(F.col("to").alias("id"), (-F.col("x") * F.col("extra")).alias("x"))
        flow = back.unionByName(over).groupBy("id").agg(F.sum("x").alias("inflow"))
        own = F.when(F.col("degree") > 0, share * F.array_size("groups")).otherwise(0.0)
        value = (1 - damping) / n + damping * (F.coalesce("inflow", F.lit(0.0)) - own + spread / n)
        new = _cut(ranks.join(flow, "id", "left").select("id", "groups", "degree", value.alias("r"), F.col("r").alias("old")))
        delta = new.agg(F.max(F.abs(F.col("r") - F.col("old")) / F.col("r"))).first()[0]
        ranks = new.drop("old")
        if delta is None or delta < tolerance:
            break
    return ranks.select("id", F.col("r").alias("pagerank"))


def bfs_distances(sets: DataFrame, source: int) -> DataFrame:
    """``(id, distance)``: fewest hops from ``source`` over ``(group, members)``.

    Two nodes are adjacent when they share a group. Each round moves from the
    frontier to its groups and from those to nodes not yet reached, so no node
    pairs are formed. A group is passed once: then all its members are reached.
    """
    belongs = _cut(sets.select(F.explode("members").alias("id"), "group").groupBy("id").agg(F.collect_list("group").alias("groups")))
    reached = frontier = _cut(belongs.filter(F.col("id") == source).select("id", F.lit(0).alias("distance")))
    passed = None
    for step in itertools.count(1):
        groups = belongs.join(frontier.select("id"), "id", "left_semi").select(F.explode("groups").alias("group")).distinct()
        groups = _cut(groups.join(passed, "group", "left_anti") if passed else groups)
        candidates = sets.join(groups, "group", "left_semi").select(F.explode("members").alias("id")).distinct()
        frontier = _cut(candidates.join(reached, "id", "left_anti").withColumn("distance", F.lit(step)))
        if frontier.isEmpty():
            return reached
        reached = reached.unionByName(frontier)
        passed = passed.unionByName(groups) if passed else groups


#: Shares of its value at which a node counts its neighbours, besides just below the value.
SHARES = (15 / 16, 7 / 8, 3 / 4, 1 / 2, 1 / 4)


def _marks(value, floor) -> list:
    return [value, value - 1, value - 3, *(floor(value * share) for share in SHARES)]


def _count_above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each member of each group: how many others hold each of its marks or more, times the group's weight."""
    for batch in batches:
        members = batch.column("members")
        size = np.diff(members.offsets.to_numpy())
        ids, held = (c.to_numpy() for c in members.flatten().flatten())
        group = np.repeat(np.arange(len(size)), size)
        # Groups lie one after another, and each mark is looked up within its own.
        step = int(held.max(initial=0)) + 5
        ranked, ends = np.sort(group * step + held), np.cumsum(size)[group]
        weight = np.repeat(batch.column("weight").to_numpy(), size)
        marks = (np.maximum(m, 0).astype(np.int64) for m in _marks(held, np.floor))
        above = [(ends - np.searchsorted(ranked, group * step + m) - 1) * weight for m in marks]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, *above)], ["id", *(f"n{i}" for i in range(len(above)))])


def group_cores(sets: DataFrame) -> DataFrame:
    """``(id, core, degree)``: the largest k for which a node is in a part of the network where all have k neighbours or more.

    ``sets`` are ``(group, members)``, as ``numbered_groups`` gives them; two
    members of a group are neighbours. Every node starts with its degree and
    lowers its value while fewer neighbours than that hold as much (Lue et
    al., "The H-index of a network node and its relation to degree and
    coreness", 2016). Neighbours are counted by group, so that work grows with
    the groups' members and not with their pairs. A pair that shares several
    groups is a group of its own, whose weight takes off what was counted too
    often.

    A count at a few marks below a value bounds the next one from both sides.
    The least lower bound of all that changed is a level that nobody falls
    below any more: all who hold it have as many neighbours who hold it. Who
    has come down to it is settled and left out from then on.
    """
    twice = _cut(repeated_pairs(sets.withColumn("times", F.lit(1).cast("long"))))
    pairs = twice.select((-1 - F.monotonically_increasing_id()).alias("group"), (1 - F.col("times")).alias("weight"), F.array("a", "b").alias("members"))
    groups = sets.select("group", F.lit(1).cast("long").alias("weight"), "members").unionByName(pairs)
    others = F.array_size("members") - 1
    within = groups.select(F.explode("members").alias("id"), F.when(others > 0, F.struct("group", "weight")).alias("in"), (others * F.col("weight")).alias("met"))
    nodes = within.groupBy("id").agg(F.collect_list("in").alias("groups"), F.sum("met").alias("degree"))
    nodes = _cut(nodes.withColumn("core", F.col("degree")))
    marks = _marks(F.col("core"), F.floor)
    counts = [F.col(f"n{i}") for i in range(len(marks))]
    columns = "id long, " + ", ".join(f"n{i} long" for i in range(len(marks)))
    # With n neighbours at a mark or above, a node can hold neither more than both n and all below the mark, nor less than both n and the mark.
    most = F.least("core", *(F.greatest(m - 1, n) for m, n in zip(marks, counts, strict=True)))
    least = F.greatest(*(F.least(m, n) for m, n in zip(marks, counts, strict=True)))
    level = 0
    while level is not None:
        held = nodes.filter(F.col("core") > level).select("id", "core", F.explode("groups").alias("in")).select("in.*", "id", "core")
        gathered = held.groupBy("group", "weight").agg(F.collect_list(F.struct("id", "core")).alias("members"))
        above = gathered.mapInArrow(_count_above, columns).groupBy("id").agg(*(F.sum(n).alias(f"n{i}") for i, n in enumerate(counts)))
        value = F.when(F.col("n0").isNull(), F.col("core")).otherwise(F.greatest(F.lit(level), most))
        new = nodes.join(above, "id", "left").select("id", "groups", "degree", value.alias("core"), F.when(value < F.col("core"), F.greatest(F.lit(level), least)).alias("least"))
        new = _cut(new)
        level = new.agg(F.min("least")).first()[0]
        nodes = new.select("id", F.when(F.col("core") > F.lit(level), F.col("groups")).alias("groups"), "degree", "core")
    return nodes.select("id", "core", "degree")


def core_numbers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, core, degree)`` as ``group_cores`` finds them, for a network given by its edges."""
    pairs = edges.filter(F.col("src") != F.col("dst")).select(F.array_sort(F.array("src", "dst")).alias("members")).distinct()
    names, sets = numbered_groups(pairs.withColumn("times", F.lit(1).cast("long")))
    found = names.join(group_cores(sets), "id").select(F.col("name").alias("node"), "core", "degree")
    zero = F.lit(0).cast("long")
    return nodes.join(found, "node", "left").select("node", F.coalesce("core", zero).alias("core"), F.coalesce("degree", zero).alias("degree"))
