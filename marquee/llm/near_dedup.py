"""Near-duplicate texts by one-permutation MinHash.

A text is the set of its word shingles, kept as 64-bit hashes. One hash per
shingle serves all bins of the sketch: a shingle belongs to the bin that its
high bits name, and the bin holds the smallest. An empty bin borrows from a
full one, which the bin's own fixed random order of bins picks (optimal
densification). Texts that agree on all bins of a band share a bucket.

Within a bucket texts aren't paired with one another but with a hub, so the
candidates grow with the bucket and not with its square. Candidates are
confirmed on the full shingle sets. The hub may be unlike texts that another
member would link. So where a cluster of buckets still holds several
components, the texts outside its largest one are looked up in the cluster's
shingles, block by block. Equal sets are one text in all of this. At 32 bands of 6 bins a pair with similarity 0.8 is missed with a
chance of 6 in 100,000, and more alike pairs far less often.

A null text, or one without words, has no shingles and is linked with nothing.
Rows with a null id are grouped too, but don't name a component.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import split_by_keys, stored, without_rows
from marquee.operators.graph import connected_components

GOLDEN, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    runs = hashes[: len(hashes) - width + 1].copy()
    for i in range(1, width):
        runs = (runs ^ (runs >> np.uint64(29))) * GOLDEN + hashes[i : len(hashes) - width + 1 + i]
    runs = (runs ^ (runs >> np.uint64(31))) * MIX
    return np.unique(runs ^ (runs >> np.uint64(30)))


@functools.cache
def _borrow_order(bins: int) -> np.ndarray:
    """For each bin a random order of all bins, the same everywhere."""
    return np.random.default_rng(20140621).permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The smallest shingle of every bin, with empty bins filled from others."""
    owner = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    full, first = np.unique(owner.astype(np.int64), return_index=True)
    values = np.zeros(bins, np.uint64)
    values[full] = shingles[first]
    if len(full) < bins:
        held = np.zeros(bins, bool)
        held[full] = True
        order = _borrow_order(bins)[~held]
        source = order[np.arange(len(order)), held[order].argmax(axis=1)]
        values[~held] = values[source]
    return values


def _band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    rows = values.reshape(bands, -1)
    key = np.arange(bands, dtype=np.uint64) * GOLDEN
    for column in rows.T:
        key = ((key ^ (key >> np.uint64(29))) * MIX) + column
    return (key ^ (key >> np.uint64(32))).view(np.int64)


def _describe(width: int, bands: int, rows: int):
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch.text:
                shingles = shingle_set(text, width)
                if len(shingles):
                    node = np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))
                    out.append((len(shingles), node, _band_keys(sketch(shingles, bands * rows), bands)))
                else:
                    out.append((0, None, None))
            found = pd.DataFrame(out, columns=["n_shingles", "node", "bands"], index=batch.index)
            found["node"] = found.node.astype("Int64")
            yield pd.concat([batch[["doc_id", "text_key"]], found], axis=1)

    return describe


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (``src``, ``dst``) of nodes whose full shingle sets are alike enough."""
    ends = (("src", "asks"), ("dst", "is_hub"))
    a, b = (sets.filter(role).select(F.col("node").alias(n), F.col("shingles").alias(f"{n}_set")) for n, role in ends)
    shared = F.array_size(F.array_intersect("src_set", "dst_set"))
    union = F.array_size("src_set") + F.array_size("dst_set") - shared
    return pairs.join(a, "src").join(b, "dst").filter(100 * shared >= percent * union).select("src", "dst")


def _shingle_sets(source: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The full shingle set of each of ``nodes``, from the one row that ``row`` names, with the node's roles."""

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, width).view(np.int64) for t in texts])

    rows = stored(nodes.select("node", "asks", "is_hub", F.col("row.text_key").alias("k"), F.col("row.doc_id").alias("i")), "looked_up")
    maybe, _ = split_by_keys(source, F.col("text_key"), rows, F.col("k"))
    found = maybe.join(rows, (F.col("text_key") == F.col("k")) & F.col("doc_id").eqNullSafe(F.col("i")))
    return stored(found.dropDuplicates(["k", "i", "node"]).select("node", "asks", "is_hub", shingles("text").alias("shingles")), "shingle_sets")


def _look_up(percent: int):
    """Links from texts of one share of a cluster to texts of one block that are in other components."""

    def look_up(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(asking):
            sizes = block.shingles.map(len).to_numpy()
            flat, owner = np.concatenate(block.shingles.tolist()), np.repeat(np.arange(len(block)), sizes)
            order = np.argsort(flat, kind="stable")
            flat, owner = flat[order], owner[order]
            nodes, components = block.node.to_numpy(), block.component.to_numpy()
            for node, component, shingles in zip(asking.node, asking.component, asking.shingles, strict=True):
                low, high = (np.searchsorted(flat, shingles, side) for side in ("left", "right"))
                n = high - low
                hits = owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
                shared = np.bincount(hits, minlength=len(block))
                alike = (100 * shared >= percent * (sizes + len(shingles) - shared)) & (components != component)
                _, first = np.unique(components[alike], return_index=True)
                out += [(node, other) for other in nodes[alike][first]]
        return pd.DataFrame(out, columns=["src", "dst"])

    return look_up


def _links_left(
    members: DataFrame, stars: DataFrame, components: DataFrame, sets: DataFrame, percent: int,
    block: int = 400_000, share: int = 4_000_000,
) -> DataFrame:
    """Links between components that share buckets, which the comparison with hubs alone can miss.

    Blocks and shares hold about as many shingles as stated, which bounds a task however large its cluster is.
    """
    sized = sets.select("node", F.array_size("shingles").alias("size"))
    placed = connected_components(members, stars).withColumnRenamed("component", "cluster").join(components, "node").join(sized, "node")
    each = placed.groupBy("cluster", "component").agg(F.sum("size").alias("size"))
    clusters = each.groupBy("cluster").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.count(F.lit(1)).alias("n"),
        F.ceil(F.sum("size") / block).alias("blocks"), F.ceil((F.sum("size") - F.max("size")) / share).alias("shares"),
    ).filter("n > 1").drop("n")
    split = stored(placed.join(clusters, "cluster").drop("size"), "split_clusters")
    full = split.join(sets, "node").withColumn("h", F.xxhash64("node"))

    def dealt(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1))
        rows = rows.withColumn(own, F.pmod("h", own_count)).withColumn(other, every)
        return rows.select(*(F.col(c).alias(c) for c in ("cluster", "block", "share", "node", "component", "shingles")))

    blocks = dealt(full, "block", "blocks", "share", "shares")
    asking = dealt(full.filter("component != main"), "share", "shares", "block", "blocks")
    key = ["cluster", "block", "share"]
    return blocks.groupBy(*key).cogroup(asking.groupBy(*key)).applyInPandas(_look_up(percent), "src long, dst long")


def near_copy_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80,
    bands: int = 32, rows: int = 6,
) -> DataFrame:
    """For every row of ``docs`` the component of linked texts that it is in.

    Texts are linked when ``percent`` of the shingles in either are in both.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id that links
    lead to), ``kept`` (whether the row has that id) and ``text_key``.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    source = source.withColumn("text_key", F.xxhash64("text"))
    sketches = stored(
        source.mapInPandas(
            _describe(width, bands, rows), "doc_id long, text_key long, n_shingles long, node long, bands array<long>"
        ),
        "sketches",
    )
    each = sketches.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("doc_id", "text_key")).alias("row"), F.first("bands").alias("bands"), F.first("n_shingles").alias("size"),
    )
    nodes = stored(each, "distinct_sets")
    buckets = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min(F.struct("node", "size")).alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = buckets.join(hubs, "bucket").select("node", "size", F.col("hub.node").alias("hub"), F.col("hub.size").alias("hub_size"))
    # Sets of too different sizes can't be alike enough, whatever they hold.
    possible = 100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size")
    shared = stored(shared.distinct().select("node", "hub", possible.alias("possible")), "stars")
    stars = shared.filter("node != hub").select(F.col("node").alias("src"), F.col("hub").alias("dst"), "possible")
    roles = shared.groupBy("node").agg(F.expr("bool_or(possible and node != hub)").alias("asks"), F.expr("bool_or(node = hub)").alias("is_hub"))
    members = roles.select("node")
    sets = _shingle_sets(source, nodes.join(roles, "node"), width)
    links = stored(_linked(stars.filter("possible"), sets, percent), "links")
    components = connected_components(members, links)

    more = stored(_links_left(members, stars, components, sets, percent), "links_left")
    if not more.isEmpty():
        components = connected_components(members, links.unionByName(more))

    named = nodes.select("node", "first_id", "copies").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("n")).filter("n > 1")
    groups = named.join(smallest.drop("n"), "component").select("node", "component_id", F.lit(True).alias("grouped"))
    component_id = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return sketches.drop("bands").join(groups, "node", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"), "text_key",
    )


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **how: int) -> DataFrame:
    """``docs`` with the row of smallest id left of every component, all its columns unchanged.

    Rows that repeat that id stay with it; exact deduplication removes those.
    """
    dropped = stored(near_copy_groups(docs, doc_id, text, **how).filter("not kept").select("text_key", "doc_id").distinct(), "dropped")
    return without_rows(docs, dropped, text_key=F.xxhash64(F.coalesce(F.col(text), F.lit(""))), doc_id=F.col(doc_id).cast("long"))
