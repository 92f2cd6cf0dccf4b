"""Daily counts of change events, maintained from the feed read as a stream.

Events are kept, deduplicated by ``change_id``, in a table partitioned by the
UTC day they happened (``change_date``). Each micro-batch merges its events
into the days it touches, late events included, then recomputes those days'
counts. A redelivered event lands in the same day as its first copy, so the
per-day dedup is exact however late it arrives, and re-running an
interrupted batch yields the same partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.partition_merge import (
    commit,
    committed_version,
    read_live,
    read_partitions,
    read_version,
    touched_partitions,
    write_partitions,
)
from marquee.plans.changes import normalized_op
from marquee.schema import CHANGES_SCHEMA

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("show_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("change_date", T.DateType()),
    ]
)
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("shows", T.LongType()),
        T.StructField("change_date", T.DateType()),
    ]
)


@dataclass(frozen=True)
class ChangeCountTables:
    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def counts(self) -> str:
        return f"{self.root}/daily_counts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def event_rows(changes: DataFrame) -> DataFrame:
    """Change events reduced to id, listing, normalized op and UTC day."""
    return changes.select(
        "change_id", "show_id", normalized_op().alias("op"), F.to_date("changed_at").alias("change_date")
    )


def merge_batch(batch: DataFrame, tables: ChangeCountTables, version: int) -> None:
    """Merge one batch of events into the event and count tables, as their next ``version``."""
    spark = batch.sparkSession
    events = batch.dropDuplicates(["change_id"]).persist()
    try:
        touched = touched_partitions(events, "change_date")
        current = read_partitions(spark, tables.root, tables.events, EVENTS_SCHEMA, "change_date", touched, version - 1)
        merged = current.unionByName(events).dropDuplicates(["change_id"])
        write_partitions(merged, tables.events, "change_date", version)
        fresh = read_version(spark, tables.events, EVENTS_SCHEMA, version)
        counts = (
            fresh.groupBy("change_date", "op")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("show_id").alias("shows"))
            .select("op", "events", "shows", "change_date")
        )
        write_partitions(counts, tables.counts, "change_date", version)
        commit(spark, tables.root, version, touched)
    finally:
        events.unpersist()


def start(
    spark: SparkSession,
    changes_path: str,
    tables: ChangeCountTables,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    base_path: str | None = None,
) -> StreamingQuery:
    """Start counting from Parquet change files under ``changes_path``.

    ``base_path`` names the folder above ``changes_path`` when that is a
    single file or a glob.
    """
    if committed_version(spark, tables.root) is None:
        write_partitions(spark.createDataFrame([], EVENTS_SCHEMA), tables.events, "change_date")
        write_partitions(spark.createDataFrame([], COUNTS_SCHEMA), tables.counts, "change_date")
        commit(spark, tables.root, 0)
    reader = spark.readStream.schema(CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    rows = event_rows(reader.parquet(changes_path))
    writer = (
        rows.writeStream.option("checkpointLocation", tables.checkpoint)
        .foreachBatch(lambda batch, batch_id: merge_batch(batch, tables, batch_id + 1))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_counts(spark: SparkSession, tables: ChangeCountTables) -> DataFrame:
    """Events and distinct listings per (change_date, op)."""
    return read_live(spark, tables.root, tables.counts, COUNTS_SCHEMA, "change_date").select(
        "change_date", "op", "events", "shows"
    )
