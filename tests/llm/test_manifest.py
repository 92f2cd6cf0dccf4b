"""Every row's witness against a tree that is built plainly, level by level."""

import hashlib

from pyspark.sql import functions as F

from marquee.llm.manifest import fold, leaf_digest, witness_digest, witnesses

FIELDS = ["doc_id", "source", "text"]


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for every leaf all siblings on its way there."""
    siblings: list[list[str]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    siblings[leaf] += [nodes[j] for j in run if j != k]
        nodes = [_hash(*(nodes[j] for j in run)) for run in runs]
        below = [[leaf for j in run for leaf in below[j]] for run in runs]
    return nodes[0], siblings


def _check(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    received = leaf_digest("doc_id", "source", F.replace("text", F.lit("7"), F.lit("8")))
    found = witnesses(docs.repartition(5), FIELDS, received=received)
    found = found.select("leaf", "subroot", "root", witness_digest(F.col("witness")), fold(F.col("received"), F.col("witness")) == F.col("root"))
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([_leaf(r) for r in groups[name]]) for name in names]
    root, above = _tree([subroot for subroot, _ in trees])
    expected = [
        (_leaf(row), subroot, root, _hash(*own, *top), "7" not in (row[2] or ""))
        for name, (subroot, siblings), top in zip(names, trees, above, strict=True)
        for row, own in zip(groups[name], siblings, strict=True)
    ]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_small_and_odd_sources(spark):
    rows = [(i, f"s{i % 3}", f"text {i}") for i in range(100)]
    rows += [(None, "s1", None), (5, None, ""), (6, None, None), (500, "", "é"), (7, "s1", "same"), (7, "s1", "same"), (8, "alone", "x" * 100_000)]
    _check(spark, rows)


def test_source_of_several_blocks(spark):
    _check(spark, [(i, "hot" if i % 3 else "other", f"t{i}") for i in range(14_000)])


def test_single_row_and_empty_table(spark):
    _check(spark, [(1, "a", "only")])
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert witnesses(docs, FIELDS).count() == 0


def test_many_sources(spark):
    _check(spark, [(i, f"source {i}", "7" * (i % 2)) for i in range(5_000)])
