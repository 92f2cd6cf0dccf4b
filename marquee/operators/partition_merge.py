"""Replacing only the partitions of a Parquet table that a batch touches.

Incremental jobs keep their tables partitioned by a bucket (a hash of the
key) or a date. Each batch reads the partitions it affects, computes their
new contents and writes them to a version folder of its own; nothing is
overwritten in place. A batch may write several tables under one root. It ends
with a commit, which names for every partition the version that holds it now.
Readers go by the latest commit. So an interrupted batch leaves the previous
contents of all tables, and running it again replaces only what it had begun
to write.

A batch opens only the versions that hold the partitions it touches, however
many came before. Earlier ones stay on disk and serve readers that started
before the latest commit; ``superseded_versions`` lists those that no
partition needs any more, for the storage's retention rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADAPTIVE = "spark.sql.adaptive.enabled"


def bucket_of(key: str | Column, buckets: int) -> Column:
    """Stable bucket number in ``[0, buckets)`` of a key column."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(buckets)).cast("int")


def _holders(spark: SparkSession, root: str, version: int) -> dict[str, int]:
    """The version that holds each partition as of a commit. Partitions not named are as they were created, in version 0."""
    rows = spark.read.schema("part string, holder long").parquet(f"{root}/commits/version={version}").collect()
    return {row.part: row.holder for row in rows}


def _name(partition_col: str) -> Column:
    return F.coalesce(F.col(partition_col).cast("string"), F.lit(""))


def touched_partitions(rows: DataFrame, partition_col: str) -> list[str]:
    """The names of the partitions that ``rows`` fall in."""
    return [row[0] for row in rows.select(_name(partition_col)).distinct().collect()]


def commit(spark: SparkSession, root: str, version: int, touched: Iterable[str] = ()) -> None:
    """Make ``version`` the current one of the partitions in ``touched``, in all tables under ``root``."""
    holders = _holders(spark, root, version - 1) if version else {}
    holders |= dict.fromkeys(touched, version)
    rows = spark.createDataFrame(list(holders.items()), "part string, holder long")
    rows.coalesce(1).write.mode("overwrite").parquet(f"{root}/commits/version={version}")


def committed_version(spark: SparkSession, root: str) -> int | None:
    """The current version of the tables under ``root``; None before the first commit."""
    try:
        versions = spark.read.schema("version long").parquet(f"{root}/commits").inputFiles()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return max((int(re.search(r"/version=(\d+)/[^/]*$", file)[1]) for file in versions), default=None)


def _read(spark: SparkSession, path: str, schema: T.StructType, versions: set[int]) -> DataFrame:
    stored = T.StructType([*schema.fields, T.StructField("version", T.LongType())])
    folders = [f"{path}/version={version}" for version in sorted(versions)]
    return spark.read.schema(stored).option("basePath", path).parquet(*folders)


def read_version(spark: SparkSession, path: str, schema: T.StructType, version: int) -> DataFrame:
    """Just the rows that ``version`` wrote."""
    return _read(spark, path, schema, {version}).select(*schema.names)


def read_partitions(
    spark: SparkSession, root: str, path: str, schema: T.StructType, partition_col: str, touched: Iterable[str], version: int
) -> DataFrame:
    """Rows of the partitions in ``touched``, as the commit of ``version`` left them."""
    holders = _holders(spark, root, version)
    wanted = {name: holders.get(name, 0) for name in touched}
    # A filter on partition columns alone: other partitions aren't opened.
    held = F.concat_ws(" ", "version", _name(partition_col)).isin([f"{holder} {name}" for name, holder in wanted.items()])
    return _read(spark, path, schema, set(wanted.values()) or {0}).filter(held).select(*schema.names)


def read_live(spark: SparkSession, root: str, path: str, schema: T.StructType, partition_col: str) -> DataFrame:
    """All rows of a table under ``root``, as of its last commit."""
    version = committed_version(spark, root)
    holders = {} if version is None else _holders(spark, root, version)
    held = F.concat_ws(" ", "version", _name(partition_col)).isin([f"{holder} {name}" for name, holder in holders.items()])
    untouched = (F.col("version") == 0) & ~_name(partition_col).isin(list(holders))
    return _read(spark, path, schema, {0, *holders.values()}).filter(held | untouched).select(*schema.names)


def superseded_versions(spark: SparkSession, root: str, oldest: int) -> list[int]:
    """Versions that no commit from ``oldest`` on refers to. Their folders may go once no reader is older than that."""
    current = committed_version(spark, root)
    if current is None:
        return []
    needed = {0, *range(oldest, current + 1)}
    for version in range(oldest, current + 1):
        needed.update(_holders(spark, root, version).values())
    return [version for version in range(1, current + 1) if version not in needed]


def write_partitions(rows: DataFrame, path: str, partition_col: str, version: int = 0) -> None:
    """Write one version of a partitioned table, replacing what an interrupted run left of it.

    Each partition's rows are brought together first, in several tasks if they
    are many, so that it doesn't get a small file from every task. Only adaptive
    execution does that. A stream's session has it off for the stream's own
    plan, so it is on for the write alone.
    """
    conf = rows.sparkSession.conf
    before = conf.get(ADAPTIVE)
    conf.set(ADAPTIVE, "true")
    try:
        rows.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(f"{path}/version={version}")
    finally:
        conf.set(ADAPTIVE, before)
