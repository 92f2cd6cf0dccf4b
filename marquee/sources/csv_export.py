"""Parsing catalog export files delivered as one CSV record per row.

Each export file arrives as rows of ``export_records``: a header record
(``record_no`` 0) and data records, each holding the raw CSV text of one
record. A file may be delivered more than once; only its latest delivery
counts. Parsing happens on the executors with Spark's regular expressions:

* a record is *parseable* when it is a comma-separated sequence of fields,
  each either unquoted (not starting with a quote, no comma) or quoted
  (``"..."`` with inner quotes doubled, commas and newlines allowed);
* fields are extracted by matching ``,field`` repeatedly against the
  record with a comma prepended, so every match is non-empty;
* quoted fields lose their quotes and have doubled quotes undone; empty
  fields and NA markers become NULL.

A data record becomes a catalog row when it parses, has exactly twelve
fields and its ``release_year`` is NULL or a signed integer that fits in a
BIGINT. Other records are quarantined with the first failing reason; a
missing record doesn't parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.schema import CATALOG_COLUMNS, EXPORT_HEADER

# Field values read as missing, as in the pandas CSV reader's defaults.
NA_MARKERS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_QUOTED = r'"(?:[^"]|"")*+"'
_UNQUOTED = r'[^",][^,]*+'
_FIELD = rf"(?:{_QUOTED}|{_UNQUOTED}|)"
RECORD_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+\z"
FIELD_PATTERN = rf",({_QUOTED}|{_UNQUOTED}|)"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
BOM = "\ufeff"

UNPARSEABLE = "unparseable"
FIELD_COUNT = "field_count"
RELEASE_YEAR = "release_year"


def latest_deliveries(records: DataFrame) -> DataFrame:
    """Records of each file's latest delivery (largest ``received_at``).

    The latest time per file is a small aggregate; joining it back keeps a
    file's records spread over tasks however large the file is.
    """
    latest = records.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return records.join(latest, ["file_name", "received_at"], "left_semi")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def _known(value: Column) -> Column:
    return F.when((value != "") & ~value.isin(*NA_MARKERS), value)


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``fields`` (array of values, NULLs for missing) and ``reason`` (NULL when valid).

    Works on data records; the caller drops header records first.
    """
    record = F.col("record")
    parses = F.coalesce(record.rlike(RECORD_PATTERN), F.lit(False))
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    # Exploding an array of one keeps its row, and makes Spark parse the record once, not for each use of a field.
    parsed = records.select("*", F.explode(F.array(F.when(parses, F.transform(F.transform(raw, _unquote), _known)))).alias("fields"))
    fields = F.col("fields")
    year_field = fields[CATALOG_COLUMNS.index("release_year")]
    year_ok = year_field.isNull() | (
        year_field.rlike(INTEGER_PATTERN) & year_field.try_cast("bigint").isNotNull()
    )
    reason = (
        F.when(fields.isNull(), F.lit(UNPARSEABLE))
        .when(F.array_size(fields) != len(CATALOG_COLUMNS), F.lit(FIELD_COUNT))
        .when(~year_ok, F.lit(RELEASE_YEAR))
    )
    return parsed.withColumn("reason", reason)


def catalog_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed catalog rows of the valid parsed records, in header order."""
    cols = [
        F.col("fields")[i].cast("bigint" if c == "release_year" else "string").alias(c)
        for i, c in enumerate(CATALOG_COLUMNS)
    ]
    return parsed.filter(F.col("reason").isNull()).select(*(keep or []), *cols)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid records with the reason they were rejected."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "record_id", "file_name", "record_no", "reason"
    )


def data_records(records: DataFrame) -> DataFrame:
    """Parsed data records (header excluded) of each file's latest delivery."""
    return parse_records(latest_deliveries(records).filter(F.col("record_no") > 0))


def file_summary(records: DataFrame) -> DataFrame:
    """Per file: deliveries, data records, accepted/rejected counts, header check, last arrival."""
    deliveries = records.groupBy("file_name").agg(
        F.count_distinct("received_at").alias("deliveries"),
        F.max("received_at").alias("last_received_at"),
    )
    latest = latest_deliveries(records)
    header = F.regexp_replace(F.col("record"), "^" + BOM, "")
    parsed = parse_records(latest.filter(F.col("record_no") > 0))
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_records"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )
    headers = (
        latest.filter(F.col("record_no") == 0)
        .groupBy("file_name")
        .agg(F.max(header == EXPORT_HEADER).alias("header_ok"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        deliveries.join(counts, "file_name", "left")
        .join(headers, "file_name", "left")
        .select(
            "file_name",
            "deliveries",
            F.coalesce("data_records", zero).alias("data_records"),
            F.coalesce("accepted", zero).alias("accepted"),
            F.coalesce("rejected", zero).alias("rejected"),
            F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
            "last_received_at",
        )
    )


def csv_record() -> Column:
    """A catalog row as a CSV record: quotes only around fields that need them, nothing for a missing value."""

    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when((text == "") | text.rlike('[,"\\n\\r]'), quoted).otherwise(text), F.lit(""))

    return F.concat_ws(",", *map(field, CATALOG_COLUMNS))


def write_csv(titles: DataFrame, path: str) -> DataFrame:
    """Write the catalog as CSV files in the layout of the exports, replacing earlier ones at ``path``; returns the records.

    Each task writes one file, and the header goes in front of its first
    record. One more file has just the header, also for an empty catalog.
    """
    records = titles.select(csv_record().alias("record"))
    first_of_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = records.select(F.when(first_of_task, F.concat(F.lit(EXPORT_HEADER + "\n"), "record")).otherwise(F.col("record")).alias("line"))
    # Spark writes a file for the first task even if it has no rows, so that task gets the header.
    header = titles.sparkSession.range(0, 1, 1, 1).select(F.lit(EXPORT_HEADER).alias("line"))
    header.unionByName(lines).write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)
    return records
