"""A Merkle manifest of a dataset: one digest for all rows, and for each row a witness that ties it to that digest.

Rows of one source are the leaves of a tree of their own, in the order of
their ids; 16 neighbours at a time are hashed into their parent. The roots of
all sources, in the order of their names, are the leaves of one more tree.

A tree is built by appending. A node that is appended joins an open run of
siblings, and the leaves below it keep a witness that is complete so far. When
the run fills up, it closes: each of those witnesses grows by the siblings on
both sides, and the parent is appended one level up. Leaves come in aligned
blocks of 4096, each built in one task; the roots of the blocks are appended in
the same way, until one is left. So no task depends on the size of a source.

Witnesses hold about 1 KB for each level and are never shuffled. Rows that
repeat an id are leaves of their own, in the order of their digests. A null
source is a source of its own, and null ids come first.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import numbered, stored

RUN = 16
BLOCK_LEVELS = 3
BLOCK = RUN**BLOCK_LEVELS
ROOTS = "tree string, at long, size long, digest string"
ABOVE = "before array<string>, after array<string>, subroot string, root string"


def leaf_digest(*fields: str | Column) -> Column:
    """The digest of one row: each field as its length in bytes, a colon and its value, or a dash if it is null."""

    def framed(field: str | Column) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf's digest and its witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


class OpenRuns:
    """The open run of siblings on each level of a tree that is being appended to."""

    def __init__(self, depth: int):
        self.depth = depth
        self.runs: list[list[tuple[str, list]]] = [[] for _ in range(depth + 1)]

    def append(self, digest: str) -> tuple[list[str], list[str]]:
        """Add a leaf; its witness, the siblings before and after it by level, grows as later leaves come."""
        witness: tuple[list[str], list[str]] = ([], [])
        self._push(0, digest, [witness])
        return witness

    def _push(self, level: int, digest: str, below: list) -> None:
        self.runs[level].append((digest, below))
        if level < self.depth and len(self.runs[level]) == RUN:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        joined = "".join(digest for digest, _ in run)
        place = 0
        for digest, below in run:
            left, right = joined[:place], joined[place + len(digest) :]
            for before, after in below:
                before.append(left)
                after.append(right)
            place += len(digest)
        self._push(level + 1, hashlib.sha256(joined.encode()).hexdigest(), [leaf for _, below in run for leaf in below])

    def root(self) -> str:
        """Close what is open and return the digest of the whole."""
        for level in range(self.depth):
            if self.runs[level]:
                self._close(level)
        return self.runs[self.depth][0][0]


def _depth(size: int) -> int:
    """Levels to build in a block of a tree of ``size`` nodes."""
    depth = 0
    while depth < BLOCK_LEVELS and RUN**depth < size:
        depth += 1
    return depth


def _blocks(nodes: pd.DataFrame):
    """The blocks in a task's share of nodes: tree, number, tree's size, rows, their witnesses and the block's root."""
    nodes = nodes.sort_values(["tree", "at"], kind="stable")
    for (tree, block), rows in nodes.groupby(["tree", nodes["at"] // BLOCK], sort=False):
        size = int(rows["size"].iloc[0])
        runs = OpenRuns(_depth(size))
        witnesses = [runs.append(digest) for digest in rows.digest]
        yield tree, block, size, rows, witnesses, runs.root()


def _binned(nodes: DataFrame, block: Column, bins: int):
    return nodes.withColumn("bin", F.pmod(F.xxhash64("tree", block.cast("long")), F.lit(bins))).groupBy("bin")


def _bins(nodes: DataFrame) -> int:
    return max(1, nodes.count() // BLOCK)


def _block_roots(nodes: DataFrame) -> DataFrame:
    def close(rows: pd.DataFrame) -> pd.DataFrame:
        roots = [(tree, block, -(-size // BLOCK), root) for tree, block, size, _, _, root in _blocks(rows)]
        return pd.DataFrame(roots, columns=["tree", "at", "size", "digest"])

    slim = nodes.select("tree", "at", "size", "digest")
    return stored(_binned(slim, F.floor(F.col("at") / BLOCK), _bins(nodes)).applyInPandas(close, ROOTS), "block_roots")


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """``leaves``, the roots of their blocks, the roots of those, and so on until each tree has one."""
    levels = [leaves, _block_roots(leaves)]
    while not levels[-1].filter("size > 1").isEmpty():
        levels.append(_block_roots(levels[-1]))
    return levels


def _extend(nodes: DataFrame, above: DataFrame, *kept: str) -> DataFrame:
    """Witnesses of ``nodes``: the siblings within the block, followed by the witness of the block's root."""

    def extend(rows: pd.DataFrame, higher: pd.DataFrame) -> pd.DataFrame:
        found = {(r.tree, r.at): r for r in higher.itertuples()}
        out = []
        for tree, block, _, members, witnesses, _ in _blocks(rows):
            top = found[tree, block]
            members = members[["tree", "at", "digest", *kept]].copy()
            members["before"] = [[*before, *top.before] for before, _ in witnesses]
            members["after"] = [[*after, *top.after] for _, after in witnesses]
            out.append(members.assign(subroot=top.subroot, root=top.root))
        return pd.concat(out)

    columns = ["tree", "at", "size", "digest", *kept]
    bins = _bins(nodes)
    pairs = _binned(nodes.select(*columns), F.floor(F.col("at") / BLOCK), bins).cogroup(_binned(above, F.col("at"), bins))
    schema = ", ".join(["tree string, at long, digest string", *(f"{c} string" for c in kept), ABOVE])
    return pairs.applyInPandas(extend, schema)


def witnesses(
    docs: DataFrame, fields: list[str], doc_id: str = "doc_id", source: str = "source", received: Column | None = None
) -> DataFrame:
    """For every row of ``docs`` its leaf, the roots above it and the witness that leads there.

    ``witness`` holds for each level the siblings ``before`` and ``after``, as
    joined digests; ``fold`` takes it. ``received`` is the digest of the row as
    someone else has it, and is passed through for comparison.
    """
    leaves = stored(
        docs.select(
            F.coalesce(F.concat(F.lit("+"), F.col(source).cast("string")), F.lit("")).alias("tree"),
            F.col(doc_id).alias("doc_id"), leaf_digest(*fields).alias("digest"),
            (F.lit(None).cast("string") if received is None else received).alias("received"),
        ),
        "leaves",
    )
    id_type = leaves.schema["doc_id"].dataType
    leaves = stored(numbered(leaves, "tree", "doc_id", "digest").withColumn("doc_id", F.col("doc_id").cast("string")), "numbered_leaves")
    sources = _climb(leaves)
    named = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    whole = _climb(stored(numbered(named, "tree", "name"), "sources"))

    none = F.array().cast("array<string>")
    above = whole[-1].select("tree", "at", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for level in whole[-2:0:-1]:
        above = stored(_extend(level, above).drop("digest"), "witnesses_above")
    tops = _extend(whole[0], above, "name")
    above = stored(
        tops.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "before", "after", F.col("digest").alias("subroot"), "root"),
        "witnesses_of_sources",
    )
    for level in sources[-2:0:-1]:
        above = stored(_extend(level, above).drop("digest"), "witnesses_above")
    return _extend(leaves, above, "doc_id", "received").select(
        F.col("doc_id").cast(id_type).alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.arrays_zip("before", "after").alias("witness"), "received",
    )


def witness_digest(witness: Column) -> Column:
    """One digest of all siblings in a witness, from the leaf's up to those below the root, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)
