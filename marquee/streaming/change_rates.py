"""Change events per hour from the feed, read as a stream; an hour is final a day after it ended.

An event that arrives more than a day after its change is set aside, once,
and counts in no hour. So once arrivals have passed an hour's end by a day, its
row can't change any more. The events behind the hourly counts are kept by day,
to tell redeliveries and to count listings once, and only until the whole day
is final; then nothing but its counts is left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.partition_merge import commit, committed_version, read_live, read_partitions, touched_partitions, write_partitions
from marquee.schema import CHANGES_SCHEMA

LATEST = "INTERVAL 24 HOURS"
EVENTS_SCHEMA = T.StructType().add("change_id", "long").add("show_id", "string").add("hour_start", "timestamp").add("day", "date")
HOURS_SCHEMA = T.StructType().add("hour_start", "timestamp").add("events", "long").add("listings", "long").add("final", "boolean").add("day", "date")
LATE_SCHEMA = T.StructType().add("change_id", "long").add("show_id", "string").add("changed_at", "timestamp").add("arrived_at", "timestamp").add("day", "date")


@dataclass(frozen=True)
class ChangeRateTables:
    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/open_events"

    @property
    def hours(self) -> str:
        return f"{self.root}/hours"

    @property
    def late(self) -> str:
        return f"{self.root}/late_events"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def merge_batch(batch: DataFrame, tables: ChangeRateTables, version: int) -> None:
    """Merge one batch of events into the days it touches, and close the days that its arrivals have made final."""
    spark = batch.sparkSession
    events = batch.dropDuplicates(["change_id"]).withColumns({"day": F.to_date("changed_at"), "hour_start": F.date_trunc("hour", "changed_at")})
    events = events.persist()
    try:
        final_before = events.agg(F.max("arrived_at") - F.expr(LATEST)).first()[0]
        open_days = read_live(spark, tables.root, tables.events, EVENTS_SCHEMA, "day").select("day").distinct()
        is_final = F.coalesce((F.col("day") + F.expr("INTERVAL 1 DAY")).cast("timestamp") <= F.lit(final_before), F.lit(False))
        touched = touched_partitions(events.select("day").unionByName(open_days.filter(is_final)), "day")

        def current(path: str, schema: T.StructType) -> DataFrame:
            return read_partitions(spark, tables.root, path, schema, "day", touched, version - 1)

        too_late = F.col("arrived_at") > F.col("changed_at") + F.expr(LATEST)
        late = current(tables.late, LATE_SCHEMA).unionByName(events.filter(too_late).select(*LATE_SCHEMA.names))
        write_partitions(late.dropDuplicates(["change_id"]), tables.late, "day", version)

        closed = current(tables.hours, HOURS_SCHEMA).filter("final")
        counted = current(tables.events, EVENTS_SCHEMA).unionByName(events.filter(~too_late).select(*EVENTS_SCHEMA.names))
        counted = counted.dropDuplicates(["change_id"]).join(closed.select("day").distinct(), "day", "left_anti")
        hours = counted.groupBy("day", "hour_start").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("show_id").alias("listings"))
        write_partitions(hours.withColumn("final", is_final).select(*HOURS_SCHEMA.names).unionByName(closed), tables.hours, "day", version)
        write_partitions(counted.filter(~is_final).select(*EVENTS_SCHEMA.names), tables.events, "day", version)
        commit(spark, tables.root, version, touched)
    finally:
        events.unpersist()


def start(
    spark: SparkSession,
    changes_path: str,
    tables: ChangeRateTables,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    base_path: str | None = None,
) -> StreamingQuery:
    """Start counting from Parquet change files under ``changes_path``, which arrive in the order of ``arrived_at``.

    ``base_path`` names the folder above ``changes_path`` when that is a
    single file or a glob.
    """
    if committed_version(spark, tables.root) is None:
        for path, schema in ((tables.events, EVENTS_SCHEMA), (tables.hours, HOURS_SCHEMA), (tables.late, LATE_SCHEMA)):
            write_partitions(spark.createDataFrame([], schema), path, "day")
        commit(spark, tables.root, 0)
    reader = spark.readStream.schema(CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    rows = reader.parquet(changes_path).select("change_id", "show_id", "changed_at", "arrived_at")
    writer = rows.writeStream.option("checkpointLocation", tables.checkpoint).foreachBatch(
        lambda batch, batch_id: merge_batch(batch, tables, batch_id + 1)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hours(spark: SparkSession, tables: ChangeRateTables) -> DataFrame:
    """Events and distinct listings per hour of change, final or not."""
    return read_live(spark, tables.root, tables.hours, HOURS_SCHEMA, "day").select("hour_start", "events", "listings")


def read_late(spark: SparkSession, tables: ChangeRateTables) -> DataFrame:
    """The events that came too late to count."""
    return read_live(spark, tables.root, tables.late, LATE_SCHEMA, "day").drop("day")
