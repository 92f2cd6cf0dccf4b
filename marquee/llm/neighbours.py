"""Nearest vectors by inner product, searched in a few random projections.

Vectors are lengthened by one component to equal norms, which turns the
largest inner product into the smallest distance, and projected with Gaussian
weights to a few dimensions. There, a squared distance is the true one times a
chi-square variable. So neighbours are visited in the order of their projected
distance and verified on the original vectors until the next one is so far
that a vector as near as the k-th best would be projected there only with a
chance of ``1 - confidence``.

A kd-tree splits the projected space into cells, one task each, and a smaller
kd-tree orders the vectors within a cell. The split points come from a bounded
sample; every vector is indexed. A query searches its own cell first and then
only the cells that the stopping test leaves open. Equal vectors are searched
once, however many rows have them, and named by their smallest ids.

Vectors that are null, empty, zero, of another length than most, or that hold
null or non-finite components take no part.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import stored

LEAF = 64


def chi_square_quantile(p: float, dims: int) -> float:
    """Wilson and Hilferty's approximation."""
    return dims * (1 - 2 / (9 * dims) + NormalDist().inv_cdf(p) * (2 / (9 * dims)) ** 0.5) ** 3


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero, and finite throughout."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Cells:
    """A kd-tree over the whole projected space; its leaves are numbered cells."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        dims = sample.shape[1]
        self.low, self.high = np.full((1, dims), -np.inf), np.full((1, dims), np.inf)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        groups = [sample]
        for _ in range(depth):
            axis = np.array([int(np.ptp(g, axis=0).argmax()) if len(g) else 0 for g in groups])
            at = np.array([np.median(g[:, a]) if len(g) else 0.0 for g, a in zip(groups, axis, strict=True)])
            groups = [part for g, a, x in zip(groups, axis, at, strict=True) for part in (g[g[:, a] < x], g[g[:, a] >= x])]
            self.levels.append((axis, at))
            self.low, self.high = np.repeat(self.low, 2, axis=0), np.repeat(self.high, 2, axis=0)
            cell = np.arange(len(axis))
            self.high[2 * cell, axis] = np.minimum(self.high[2 * cell, axis], at)
            self.low[2 * cell + 1, axis] = np.maximum(self.low[2 * cell + 1, axis], at)

    def of(self, points: np.ndarray) -> np.ndarray:
        cell = np.zeros(len(points), int)
        for axis, at in self.levels:
            cell = 2 * cell + (points[np.arange(len(points)), axis[cell]] >= at[cell])
        return cell

    def within(self, point: np.ndarray, squared: float) -> np.ndarray:
        gap = np.maximum(0, np.maximum(self.low - point, point - self.high))
        return np.flatnonzero((gap * gap).sum(axis=1) <= squared)


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of a kd-tree's leaves, split at the median of the widest axis."""
    todo, done = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        axis = int(np.ptp(points[rows], axis=0).argmax())
        rows = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
        todo += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return done


class Projection:
    """Equal-norm lengthening and Gaussian weights for vectors of norm ``longest`` at the most."""

    def __init__(self, length: int, longest: float, dims: int) -> None:
        self.longest = longest
        self.weights = np.random.default_rng(8).standard_normal((length + 1, dims))

    def points(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest**2 - (vectors * vectors).sum(axis=1)))
        return np.column_stack([vectors, rest]) @ self.weights

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors * (self.longest / np.sqrt((vectors * vectors).sum(axis=1)))[:, None]) @ self.weights[:-1]

    def squared_distance(self, score: float, norm: float) -> float:
        """The distance in the lengthened space that an inner product with a query of this norm means."""
        return max(0.0, 2 * self.longest * (self.longest - score / norm))


def _search(projection: Projection, k: int, reach: float):
    """Search one cell's vectors for all queries that came to it.

    ``floor`` is a score that ``k`` vectors elsewhere reach, so vectors below
    it needn't be returned.
    """

    def search(key: tuple, points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(points) and len(queries):
            vectors = np.stack(points.v.to_numpy())
            projected = projection.points(vectors)
            leaves = _leaves(projected)
            low, high = (np.stack([f(projected[r], axis=0) for r in leaves]) for f in (np.min, np.max))
            # Rows in the order of the leaves, each of which is then a slice.
            by_leaf = np.concatenate(leaves)
            vectors, first, nodes = vectors[by_leaf], points.first_id.to_numpy()[by_leaf], points.node.to_numpy()[by_leaf]
            ends = np.cumsum([len(r) for r in leaves])
            leaves = [slice(end - len(r), end) for r, end in zip(leaves, ends, strict=True)]
            numbers = np.arange(len(vectors))
            wanted = np.stack(queries.v.to_numpy())
            # More than a matrix product and a sum of products can differ by, for a query of norm 1.
            rounding = 4 * wanted.shape[1] * np.finfo(float).eps * projection.longest
            for node, q, at, floor in zip(queries.node, wanted, projection.queries(wanted), queries.floor, strict=True):
                gap = np.maximum(0, np.maximum(low - at, at - high))
                far = (gap * gap).sum(axis=1)
                order, done, step = np.argsort(far), 0, 4
                rows, scores, norm = np.empty(0, int), np.empty(0), np.sqrt((q * q).sum())
                while done < len(order) and far[order[done]] <= reach * projection.squared_distance(floor, norm):
                    visited = [leaves[i] for i in order[done : done + step]]
                    done, step = done + step, step * 2
                    # The product is fast and picks the few rows that are then scored, always by the same sum, and sorted.
                    near = np.concatenate([vectors[leaf] @ q for leaf in visited]) >= floor - rounding * norm
                    if near.any():
                        new = np.concatenate([numbers[leaf] for leaf in visited])[near]
                        rows = np.concatenate([rows, new])
                        scores = np.concatenate([scores, (vectors[new] * q).sum(axis=1)])
                        best = np.lexsort((first[rows], -scores))[:k]
                        rows, scores = rows[best], scores[best]
                        if len(rows) == k:
                            floor = max(floor, scores[-1])
                out += [(node, p, s) for p, s in zip(nodes[rows], scores, strict=True)]
        return pd.DataFrame(out, columns=["query", "point", "score"])

    return search


def nearest(
    vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 20,
    dims: int = 12, confidence: float = 0.98, sample_rows: int = 20_000, cell_rows: int = 8192, max_cells: int = 4096,
    query_rows: int = 8192,
) -> DataFrame:
    """For each row that ``is_query`` picks, the ``k`` other rows with the largest inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision. Ties go to the smaller id. A task searches a
    cell for about ``query_rows`` queries; a cell that more come to is searched
    by several tasks. Rows that repeat an id count as one where their vectors
    are equal.
    """
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks")
    ).filter(F.col("id").isNotNull() & usable(F.col("v")))
    lengths = rows.groupBy(F.array_size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    rows = rows.filter(F.array_size("v") == lengths.length).withColumn("node", F.xxhash64("v"))
    # Only a vector's k + 1 smallest ids can be among the k nearest of another row.
    smallest = rows.select("node", "id", "v").withColumn("n", F.dense_rank().over(Window.partitionBy("node").orderBy("id")))
    points = stored(
        smallest.filter(F.col("n") <= k + 1).groupBy("node")
        .agg(F.first("v").alias("v"), F.array_sort(F.collect_set("id")).alias("ids")).withColumn("first_id", F.col("ids")[0]),
        "distinct_vectors",
    )
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    size = points.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.max(squares)).alias("longest")).first()
    projection = Projection(lengths.length, size.longest, dims)
    sample = points.select("v").orderBy(F.xxhash64("node")).limit(sample_rows).toPandas()
    wanted = min(max_cells, -(-size.n // cell_rows))
    cells = Cells(projection.points(np.stack(sample.v.to_numpy())), int(np.ceil(np.log2(max(1, wanted)))))
    # Beyond the most cells a driver should hold, each cell is searched in several parts.
    parts = max(1, -(-size.n // (len(cells.low) * cell_rows * 2)))
    reach = chi_square_quantile(confidence, dims)

    @F.pandas_udf("int")
    def cell_of(column: pd.Series) -> pd.Series:
        return pd.Series(cells.of(projection.points(np.stack(column.to_numpy()))) if len(column) else [], dtype="int32")

    @F.pandas_udf("int")
    def home_of(column: pd.Series) -> pd.Series:
        return pd.Series(cells.of(projection.queries(np.stack(column.to_numpy()))) if len(column) else [], dtype="int32")

    @F.pandas_udf("array<int>")
    def others_of(column: pd.Series, floor: pd.Series, home: pd.Series) -> pd.Series:
        found = []
        for q, least, own in zip(column, floor, home, strict=True):
            squared = reach * projection.squared_distance(least, float(np.sqrt((q * q).sum())))
            near = cells.within(projection.queries(q[None, :])[0], squared)
            found.append(near[near != own].astype(np.int32))
        return pd.Series(found)

    indexed = points.select("node", "v", "first_id", cell_of("v").alias("cell"), F.pmod("node", F.lit(parts)).alias("part"))
    asked = points.join(rows.filter("asks").select("node").distinct(), "node", "left_semi").select("node", "v", home_of("v").alias("home"))
    search = _search(projection, k + 1, reach)

    def numbers(upto: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), upto - 1))

    def searched(queries: DataFrame) -> DataFrame:
        # One row per cell at the most, so never more than ``max_cells``. Cells without queries take no part.
        blocks = queries.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / query_rows).alias("blocks"))
        own = queries.join(F.broadcast(blocks), "cell").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        # Named anew to be told from the same rows' columns in ``indexed``.
        own = own.select(numbers(F.lit(parts).cast("long")).alias("part"), *(F.col(c).alias(c) for c in ("cell", "block", "node", "v", "floor")))
        held = indexed.join(F.broadcast(blocks), "cell").withColumn("block", numbers(F.col("blocks"))).drop("blocks")
        task = ["cell", "part", "block"]
        return held.groupBy(*task).cogroup(own.groupBy(*task)).applyInPandas(search, "query long, point long, score double")

    nothing = F.lit(float("-inf"))
    near = stored(searched(asked.select("node", "v", F.col("home").alias("cell"), nothing.alias("floor"))), "near")
    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "point"))
    floors = near.withColumn("n", ranked).filter(F.col("n") == k + 1).select(F.col("query").alias("node"), F.col("score").alias("floor"))
    bounded = asked.join(floors, "node", "left").withColumn("floor", F.coalesce("floor", nothing))
    still_open = stored(bounded.select("node", "v", "floor", others_of("v", "floor", "home").alias("cells")), "open_cells")
    found = near.unionByName(searched(still_open.select("node", "v", "floor", F.explode("cells").alias("cell"))))

    named = found.join(points.select(F.col("node").alias("point"), "ids", "first_id"), "point")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first_id"))
    named = named.withColumn("n", best).filter(F.col("n") <= k + 1).select("query", "score", F.explode("ids").alias("vec_id"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    named = named.withColumn("n", best).filter(F.col("n") <= k + 1).drop("n")
    queries = rows.filter("asks").select(F.col("id").alias("query_id"), F.col("node").alias("query")).distinct()
    answers = queries.join(named, "query").filter("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
