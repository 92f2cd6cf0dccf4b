"""Loading catalog export files into the catalog as their records stream in.

Records are kept in a table partitioned by ``file_bucket`` (a hash of the
file name). Each micro-batch merges its records into the buckets it touches
and keeps, per file, only the latest delivery seen so far, so a later
delivery replaces the file's earlier rows even when its records arrive over
several batches. The touched buckets of the catalog and quarantine tables
are then rebuilt from the kept records, and every delivery seen is logged.
Records are deduplicated by ``record_id``, so replaying a batch after a
restart loads nothing twice.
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
from marquee.schema import CATALOG_COLUMNS, EXPORT_RECORDS_SCHEMA, TITLES_SCHEMA
from marquee.sources.csv_export import catalog_rows, latest_deliveries, parse_records

BUCKET = "file_bucket"
RECORDS_SCHEMA = T.StructType(EXPORT_RECORDS_SCHEMA.fields + [T.StructField(BUCKET, T.IntegerType())])
CATALOG_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType())] + TITLES_SCHEMA.fields + [T.StructField(BUCKET, T.IntegerType())]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField(BUCKET, T.IntegerType()),
    ]
)
DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField(BUCKET, T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class ExportLoadTables:
    root: str
    buckets: int = 64

    @property
    def records(self) -> str:
        return f"{self.root}/kept_records"

    @property
    def catalog(self) -> str:
        return f"{self.root}/catalog"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def deliveries(self) -> str:
        return f"{self.root}/deliveries"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def merge_batch(batch: DataFrame, tables: ExportLoadTables, version: int) -> None:
    """Merge one batch of export records and write the next ``version`` of the touched buckets."""
    spark = batch.sparkSession
    records = batch.withColumn(BUCKET, bucket_of("file_name", tables.buckets)).persist()
    try:
        touched = touched_partitions(records, BUCKET)
        seen = read_partitions(spark, tables.root, tables.deliveries, DELIVERIES_SCHEMA, BUCKET, touched, version - 1)
        deliveries = (
            seen.select("file_name", "received_at", BUCKET)
            .unionByName(records.select("file_name", "received_at", BUCKET))
            .distinct()
        )
        current = read_partitions(spark, tables.root, tables.records, RECORDS_SCHEMA, BUCKET, touched, version - 1)
        kept = latest_deliveries(current.unionByName(records).dropDuplicates(["record_id"]))
        write_partitions(kept, tables.records, BUCKET, version)

        latest = deliveries.groupBy("file_name").agg(F.max("received_at").alias("_latest"))
        log = deliveries.join(latest, "file_name").select(
            "file_name", "received_at", (F.col("received_at") == F.col("_latest")).alias("is_current"), BUCKET
        )
        write_partitions(log, tables.deliveries, BUCKET, version)

        fresh = read_version(spark, tables.records, RECORDS_SCHEMA, version)
        parsed = parse_records(fresh.filter(F.col("record_no") > 0))
        write_partitions(catalog_rows(parsed, keep=["file_name", BUCKET]), tables.catalog, BUCKET, version)
        rejected = parsed.filter(F.col("reason").isNotNull()).select(
            "record_id", "file_name", "record_no", "reason", BUCKET
        )
        write_partitions(rejected, tables.quarantine, BUCKET, version)
        commit(spark, tables.root, version, touched)
    finally:
        records.unpersist()


def start(
    spark: SparkSession,
    records_path: str,
    tables: ExportLoadTables,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    base_path: str | None = None,
) -> StreamingQuery:
    """Start loading from Parquet files of export records under ``records_path``.

    ``base_path`` names the folder above ``records_path`` when that is a
    single file or a glob.
    """
    if committed_version(spark, tables.root) is None:
        for path, schema in (
            (tables.records, RECORDS_SCHEMA), (tables.catalog, CATALOG_SCHEMA),
            (tables.quarantine, QUARANTINE_SCHEMA), (tables.deliveries, DELIVERIES_SCHEMA),
        ):
            write_partitions(spark.createDataFrame([], schema), path, BUCKET)
        commit(spark, tables.root, 0)
    reader = spark.readStream.schema(EXPORT_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    writer = (
        reader.parquet(records_path)
        .writeStream.option("checkpointLocation", tables.checkpoint)
        .foreachBatch(lambda batch, batch_id: merge_batch(batch, tables, batch_id + 1))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_catalog(spark: SparkSession, tables: ExportLoadTables) -> DataFrame:
    """Catalog rows loaded so far, with the file each came from."""
    return read_live(spark, tables.root, tables.catalog, CATALOG_SCHEMA, BUCKET).select("file_name", *CATALOG_COLUMNS)


def read_quarantine(spark: SparkSession, tables: ExportLoadTables) -> DataFrame:
    return read_live(spark, tables.root, tables.quarantine, QUARANTINE_SCHEMA, BUCKET).drop(BUCKET)


def read_deliveries(spark: SparkSession, tables: ExportLoadTables) -> DataFrame:
    return read_live(spark, tables.root, tables.deliveries, DELIVERIES_SCHEMA, BUCKET).drop(BUCKET)
