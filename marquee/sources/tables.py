"""Reading the catalog tables from a folder of Parquet files.

A catalog folder holds one Parquet dataset per table, named
``<table>.parquet``. Reads project to the catalog's own columns so that
scans prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schema import CATALOG_COLUMNS, CHANGES_SCHEMA, EXPORT_RECORDS_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching the table's file or folder, for streaming sources.

    File stream sources need a folder or a glob; with a glob the catalog
    folder can serve as ``basePath``.
    """
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog: one row per listing, twelve columns."""
    df = read_table(spark, data_dir, "titles")
    return df.select(
        *[F.col(c).cast("bigint" if c == "release_year" else "string").alias(c) for c in CATALOG_COLUMNS]
    )


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed, with UTC timestamps."""
    df = read_table(spark, data_dir, "title_changes")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CHANGES_SCHEMA.fields])


def read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV export records, one per row."""
    df = read_table(spark, data_dir, "export_records")
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in EXPORT_RECORDS_SCHEMA.fields]
    )
