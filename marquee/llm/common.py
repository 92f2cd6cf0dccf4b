"""Helpers shared by the training-data operators."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import fresh_dir


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """True where CRC-32 of the id's text leaves remainder ``fold``; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds == fold


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the cluster's shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read, and what follows sees
    one fixed copy of the rows even if an earlier step is run again.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_order(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` stored in the order of ``keys`` (nulls first), with ``place``, a number that rises in this order.

    Places have gaps where a task's share ends. No key needs to fit in one
    task, if the last ones tell its rows apart. ``df`` is read twice.
    """
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    return stored(placed, "in_order")


def numbered(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` with ``at``, which counts from 0 within ``group`` in the given order, and ``size``, the group's rows.

    Each task counts its own share of a group, so that a group may fill all of
    them. ``group`` must not be null.
    """
    placed = in_order(df, group, *order).withColumn("task", F.shiftright("place", 33))
    each = placed.groupBy(group, "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("task")) - F.col("n")
    shares = each.select(group, "task", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return placed.join(shares, [group, "task"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "task", "shift")


#: Bits in a bitmap of keys. It is broadcast as two million words of 64 bits at the most, however many keys are marked.
BITMAP_BITS = 1 << 27


def split_by_keys(df: DataFrame, key: Column, keys: DataFrame, other: Column) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` may be among ``other`` in ``keys``, and those where it surely isn't.

    Both columns are hashes. One bit of a bitmap stands for each that
    ``keys`` has. Whatever has to be joined with ``keys`` is among the first
    rows, so the others need no shuffle.
    """
    bit = F.pmod(other, F.lit(BITMAP_BITS))
    mask = F.expr("shiftleft(1L, int(bit % 64))")
    marked = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(mask).alias("bits"))
    own, word, bits = (free_name(df, n) for n in ("bit", "word", "bits"))
    marked = stored(marked.select(F.col("word").alias(word), F.col("bits").alias(bits)), "key_bitmap")
    placed = df.withColumn(own, F.pmod(key, F.lit(BITMAP_BITS)))
    placed = placed.join(F.broadcast(marked), F.shiftright(own, 6) == F.col(word), "left")
    maybe = F.coalesce(F.getbit(bits, (F.col(own) % 64).cast("int")) == 1, F.lit(False))
    return placed.filter(maybe).drop(own, word, bits), placed.filter(~maybe).drop(own, word, bits)


def without_rows(df: DataFrame, dropped: DataFrame, **keys: Column) -> DataFrame:
    """``df`` less the rows whose ``keys`` are a row of ``dropped``, which has columns of those names; nulls are equal.

    Hardly any rows are shuffled but those that go.
    """
    names = {k: free_name(df, k) for k in keys}
    keyed = df.withColumns({names[k]: c for k, c in keys.items()})
    dropped = dropped.select(*(F.col(k).alias(f"{n}_dropped") for k, n in names.items()))
    key, other = F.xxhash64(*names.values()), F.xxhash64(*dropped.columns)
    maybe, stays = split_by_keys(keyed, key, dropped, other)
    same = functools.reduce(Column.__and__, (F.col(n).eqNullSafe(F.col(f"{n}_dropped")) for n in names.values()))
    return stays.unionByName(maybe.join(dropped, same, "left_anti")).drop(*names.values())


def runs_of(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to ``most`` at the most, or that hold one larger item."""
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
