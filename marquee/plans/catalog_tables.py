"""Whole-catalog tables built from the loaded catalog, the exports and the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import is_valid_date_text, parse_date_added
from marquee.functions.lists import people
from marquee.plans.changes import DELETE, VALUE_COLUMNS, normalized_op
from marquee.plans.quality import DURATION_PATTERN, exact_dedup
from marquee.schema import CATALOG_COLUMNS

MISSING_ID = "show_id"


def listing_history(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each listing with the period in which it was valid.

    Loaded rows are valid from the beginning (``valid_from`` NULL), a change
    from its ``changed_at``. A version ends with the listing's next change,
    deletes included; ``valid_to`` is NULL for current versions. Of changes
    to a listing at the same moment the one with the largest id counts.
    """
    event = F.struct("change_id", normalized_op().alias("op"), *VALUE_COLUMNS)
    events = changes.groupBy("show_id", "changed_at").agg(F.max(event).alias("_e"))
    following = F.lead("changed_at").over(Window.partitionBy("show_id").orderBy("changed_at"))
    changed = events.select("show_id", "_e.*", F.col("changed_at").alias("valid_from"), following.alias("valid_to"))
    first = changes.groupBy("show_id").agg(F.min("changed_at").alias("valid_to"))
    loaded = titles.select(*CATALOG_COLUMNS).join(first, "show_id", "left").distinct()
    columns = [*CATALOG_COLUMNS, "valid_from", "valid_to"]
    return loaded.withColumn("valid_from", F.lit(None).cast("timestamp")).select(*columns).unionByName(
        changed.filter(F.col("op") != DELETE).select(*columns)
    )


def without_id(parsed: DataFrame) -> DataFrame:
    """Parsed export records in which a missing ``show_id`` is a reason for rejection too."""
    missing = F.col("reason").isNull() & F.col("fields")[CATALOG_COLUMNS.index("show_id")].isNull()
    return parsed.withColumn("reason", F.when(missing, F.lit(MISSING_ID)).otherwise(F.col("reason")))


def consolidate(titles: DataFrame, exported: DataFrame, changes: DataFrame) -> DataFrame:
    """One current catalog, with the ``source`` that each row comes from.

    ``exported`` holds catalog rows with their ``received_at`` and
    ``record_id``. A listing's latest export or change replaces its loaded
    rows; at equal times a change beats an export. A delete leaves no row.
    """
    def versions(rows: DataFrame, time: str, number: str, source: str, op: Column) -> DataFrame:
        return rows.select("show_id", F.struct(
            F.col(time).alias("time"), F.lit(source == "change").alias("is_change"), F.col(number).alias("number"),
            op.alias("op"), F.lit(source).alias("source"), *VALUE_COLUMNS,
        ).alias("_v"))

    later = versions(exported, "received_at", "record_id", "export", F.lit("upsert")).unionByName(
        versions(changes, "changed_at", "change_id", "change", normalized_op())
    )
    winners = later.groupBy("show_id").agg(F.max("_v").alias("_v")).select("show_id", "_v.*")
    untouched = titles.select(*CATALOG_COLUMNS).join(winners.select("show_id"), "show_id", "left_anti").distinct()
    return untouched.withColumn("source", F.lit("titles")).unionByName(
        winners.filter(F.col("op") != DELETE).select(*CATALOG_COLUMNS, "source")
    )


def with_running_times(titles: DataFrame) -> DataFrame:
    """``titles`` with ``minutes`` and ``seasons`` read from ``duration_text``.

    That is the duration, or the rating if a duration stands there and its own
    place is empty; such a rating becomes null.
    """
    moved = F.col("duration").isNull() & F.coalesce(F.col("rating").rlike(DURATION_PATTERN), F.lit(False))
    rows = titles.withColumns({
        "duration_text": F.when(moved, F.col("rating")).otherwise(F.col("duration")), "rating": F.when(~moved, F.col("rating")),
    })
    text = F.col("duration_text")
    number = F.when(text.rlike(DURATION_PATTERN), F.regexp_extract(text, "^[0-9]+", 0).try_cast("bigint"))
    in_minutes = text.endswith(" min")
    return rows.withColumns({"minutes": F.when(in_minutes, number), "seasons": F.when(~in_minutes, number)})


def clean_catalog(titles: DataFrame) -> DataFrame:
    """The distinct catalog rows typed: dates, numeric durations and lists.

    A duration that stands in ``rating`` is moved to its place. The texts
    that dates and durations were read from stay in ``date_text`` and
    ``duration_text``, from which ``unreadable`` reports.
    """

    def names(c: str) -> Column:
        return F.coalesce(people(c), F.array().cast("array<string>"))

    return with_running_times(exact_dedup(titles)).select(
        "show_id", "type", "title", names("director").alias("directors"), names("cast").alias("actors"),
        names("country").alias("countries"), F.when(is_valid_date_text(), parse_date_added()).alias("date_added"),
        "release_year", "rating", "minutes", "seasons",
        names("listed_in").alias("genres"), "description", F.col("date_added").alias("date_text"), "duration_text",
    )


def unreadable(cleaned: DataFrame) -> DataFrame:
    """Dates and durations of ``clean_catalog`` that are there but could not be read."""
    date = F.expr("date_text is not null and date_added is null")
    duration = F.expr("duration_text is not null and minutes is null and seasons is null")

    def unread(failed: Column, column: str, text: str) -> Column:
        return F.when(failed, F.struct(F.lit(column).alias("column"), F.col(text).alias("value")))

    values = F.array(unread(date, "date_added", "date_text"), unread(duration, "duration", "duration_text"))
    return cleaned.filter(date | duration).select("show_id", F.inline(F.array_compact(values)))
