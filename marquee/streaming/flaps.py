"""Listings that were deleted and came back, reported as the change feed streams in.

For every listing the moments at which it was changed or deleted are kept,
without its values. A batch adds its events to the buckets they fall in and
works out the gaps of those buckets anew. So a gap is there as soon as the
restoring event is, and a late event adds, splits or removes gaps that were
reported before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.partition_merge import (
    bucket_of,
    commit,
    committed_version,
    read_live,
    read_partitions,
    read_version,
    touched_partitions,
    write_partitions,
)
from marquee.plans.changes import DELETE, normalized_op
from marquee.plans.history import listing_gaps
from marquee.schema import CHANGES_SCHEMA

MOMENTS_SCHEMA = T.StructType().add("show_id", "string").add("changed_at", "timestamp").add("change_id", "long").add("listed", "boolean").add("bucket", "integer")
FLAPS_SCHEMA = T.StructType().add("show_id", "string").add("deleted_at", "timestamp").add("restored_at", "timestamp").add("within_day", "boolean").add("bucket", "integer")


@dataclass(frozen=True)
class FlapTables:
    root: str
    buckets: int = 64

    @property
    def moments(self) -> str:
        return f"{self.root}/moments"

    @property
    def flaps(self) -> str:
        return f"{self.root}/flaps"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def initialize(titles: DataFrame, tables: FlapTables) -> None:
    """Note which listings were there from the beginning, unless that has been done."""
    spark = titles.sparkSession
    if committed_version(spark, tables.root) is not None:
        return
    loaded = titles.filter("show_id is not null").select("show_id").distinct().select(
        "show_id", F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("long").alias("change_id"),
        F.lit(True).alias("listed"), bucket_of("show_id", tables.buckets).alias("bucket"),
    )
    write_partitions(loaded, tables.moments, "bucket")
    write_partitions(spark.createDataFrame([], FLAPS_SCHEMA), tables.flaps, "bucket")
    commit(spark, tables.root, 0)


def merge_batch(batch: DataFrame, tables: FlapTables, version: int) -> None:
    """Add a batch of events to the moments of their buckets, and find these buckets' gaps anew."""
    spark = batch.sparkSession
    events = batch.filter("show_id is not null and changed_at is not null").select(
        "show_id", "changed_at", "change_id", F.coalesce(normalized_op() != DELETE, F.lit(False)).alias("listed"),
        bucket_of("show_id", tables.buckets).alias("bucket"),
    ).persist()
    try:
        touched = touched_partitions(events, "bucket")
        known = read_partitions(spark, tables.root, tables.moments, MOMENTS_SCHEMA, "bucket", touched, version - 1)
        # Of changes at one moment the one with the largest id counts; redeliveries fall together.
        moments = known.unionByName(events).groupBy("show_id", "changed_at", "bucket").agg(F.max(F.struct("change_id", "listed")).alias("last"))
        write_partitions(moments.select("show_id", "changed_at", "last.*", "bucket"), tables.moments, "bucket", version)
        gaps = listing_gaps(read_version(spark, tables.moments, MOMENTS_SCHEMA, version))
        write_partitions(gaps.withColumn("bucket", bucket_of("show_id", tables.buckets)), tables.flaps, "bucket", version)
        commit(spark, tables.root, version, touched)
    finally:
        events.unpersist()


def start(
    spark: SparkSession,
    changes_path: str,
    tables: FlapTables,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    base_path: str | None = None,
) -> StreamingQuery:
    """Start the reports from Parquet change files under ``changes_path``, in any order of events.

    ``base_path`` names the folder above ``changes_path`` when that is a
    single file or a glob.
    """
    reader = spark.readStream.schema(CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    rows = reader.parquet(changes_path).select("change_id", "show_id", "changed_at", "op")
    writer = rows.writeStream.option("checkpointLocation", tables.checkpoint).foreachBatch(
        lambda batch, batch_id: merge_batch(batch, tables, batch_id + 1)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_flaps(spark: SparkSession, tables: FlapTables) -> DataFrame:
    """Every gap known so far: when a listing was deleted, when it came back, and whether that took a day at the most."""
    return read_live(spark, tables.root, tables.flaps, FLAPS_SCHEMA, "bucket").drop("bucket")
