"""Schemas of the catalog tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve catalog columns, in the order of the catalog layout.
CATALOG_COLUMNS = [
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
]

TITLES_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "release_year" else T.StringType(), True)
        for c in CATALOG_COLUMNS
    ]
)

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("show_id", T.StringType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
    + [f for f in TITLES_SCHEMA.fields if f.name != "show_id"]
)

EXPORT_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("record_no", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("record", T.StringType(), True),
    ]
)

# Header record of a catalog export file.
EXPORT_HEADER = ",".join(CATALOG_COLUMNS)

MOVIE = "Movie"
TV_SHOW = "TV Show"
