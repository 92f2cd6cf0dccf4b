"""Keeping the catalog table current from the change feed, read as a stream.

The catalog table is Parquet partitioned by ``bucket = hash(show_id) mod B``.
The stream keeps, in Spark's checkpointed state store, the winning event per
``show_id`` (a ``max`` over ``(changed_at, change_id, ...)``), so redelivered
and late events never overwrite a newer state, whatever the arrival order.
Each micro-batch receives the updated winners and rewrites only the buckets
they fall in: rows of changed listings are replaced by their winning upsert
or removed by a delete. The same batch also recomputes the genre tag counts
of those buckets, so genre counts of the live catalog stay current.

Restarts resume from the checkpoint: offsets and state are committed by
Spark. Each batch writes a new version of its buckets and commits it last, so
an interrupted batch changes nothing and is run again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.lists import split_list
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
from marquee.plans.changes import DELETE, VALUE_COLUMNS, normalized_op
from marquee.schema import CATALOG_COLUMNS, CHANGES_SCHEMA, TITLES_SCHEMA

CATALOG_TABLE_SCHEMA = T.StructType(TITLES_SCHEMA.fields + [T.StructField("bucket", T.IntegerType())])
GENRE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("genre", T.StringType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class CatalogTables:
    """Where a continuously maintained catalog lives."""

    root: str
    buckets: int = 64

    @property
    def catalog(self) -> str:
        return f"{self.root}/catalog"

    @property
    def genre_counts(self) -> str:
        return f"{self.root}/genre_counts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _bucket_genre_counts(rows: DataFrame) -> DataFrame:
    tags = rows.select("bucket", F.explode(split_list("listed_in")).alias("_g"))
    return (
        tags.select("bucket", F.trim("_g").alias("genre"))
        .groupBy("bucket", "genre")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("genre", "cnt", "bucket")
    )


def initialize(titles: DataFrame, tables: CatalogTables) -> None:
    """Write the starting catalog (exact repeats removed) and its genre counts, unless they are there."""
    spark = titles.sparkSession
    if committed_version(spark, tables.root) is not None:
        return
    base = titles.select(*CATALOG_COLUMNS).distinct().withColumn(
        "bucket", bucket_of("show_id", tables.buckets)
    )
    write_partitions(base, tables.catalog, "bucket")
    # Counted from what was written, so that repeats aren't looked for twice.
    written = read_version(spark, tables.catalog, CATALOG_TABLE_SCHEMA, 0)
    write_partitions(_bucket_genre_counts(written), tables.genre_counts, "bucket")
    commit(spark, tables.root, 0)


def winner_updates(changes: DataFrame) -> DataFrame:
    """Streaming aggregation: the winning event per ``show_id`` seen so far."""
    event = F.struct(
        F.col("changed_at"),
        F.col("change_id"),
        normalized_op().alias("op"),
        *[F.col(c) for c in VALUE_COLUMNS],
    )
    return changes.groupBy("show_id").agg(F.max(event).alias("_e"))


def apply_winners(winners: DataFrame, tables: CatalogTables, version: int) -> None:
    """Write the next ``version`` of the buckets that ``winners`` (``show_id, _e``) fall in."""
    spark = winners.sparkSession
    w = winners.select("show_id", "_e.*").withColumn("bucket", bucket_of("show_id", tables.buckets))
    w = w.persist()
    try:
        touched = touched_partitions(w, "bucket")
        current = read_partitions(spark, tables.root, tables.catalog, CATALOG_TABLE_SCHEMA, "bucket", touched, version - 1)
        kept = current.join(w.select("show_id"), "show_id", "left_anti")
        upserts = w.filter(F.col("op") != DELETE).select(*CATALOG_COLUMNS, "bucket")
        write_partitions(kept.unionByName(upserts), tables.catalog, "bucket", version)
        counts = _bucket_genre_counts(read_version(spark, tables.catalog, CATALOG_TABLE_SCHEMA, version))
        write_partitions(counts, tables.genre_counts, "bucket", version)
        commit(spark, tables.root, version, touched)
    finally:
        w.unpersist()


def start(
    spark: SparkSession,
    changes_path: str,
    tables: CatalogTables,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    base_path: str | None = None,
) -> StreamingQuery:
    """Start the stream from Parquet change files under ``changes_path``.

    ``base_path`` names the folder above ``changes_path`` when that is a
    single file or a glob.
    """
    reader = spark.readStream.schema(CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    updates = winner_updates(reader.parquet(changes_path))
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", tables.checkpoint)
        .foreachBatch(lambda batch, batch_id: apply_winners(batch, tables, batch_id + 1))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_catalog(spark: SparkSession, tables: CatalogTables) -> DataFrame:
    """The current catalog, twelve columns."""
    return read_live(spark, tables.root, tables.catalog, CATALOG_TABLE_SCHEMA, "bucket").select(*CATALOG_COLUMNS)


def read_genre_counts(spark: SparkSession, tables: CatalogTables) -> DataFrame:
    """Genre tag counts of the current catalog, one row per genre with a positive count."""
    counts = read_live(spark, tables.root, tables.genre_counts, GENRE_COUNTS_SCHEMA, "bucket")
    return counts.groupBy("genre").agg(F.sum("cnt").alias("cnt")).filter(F.col("cnt") > 0)
