"""Applying the change feed to the catalog.

The feed is delivered at least once and out of order. An event is a
distinct ``change_id``; for each listing the *winning* event is the one with
the latest ``changed_at``, ties broken by the larger ``change_id``, whatever
order events arrived in. Picking the winner is a ``max`` over a struct that
starts with those two fields, so redelivered copies collapse by themselves
and the aggregation combines map-side even for a popular listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.schema import CATALOG_COLUMNS

VALUE_COLUMNS = [c for c in CATALOG_COLUMNS if c != "show_id"]
DELETE = "delete"


def normalized_op(c: str = "op") -> Column:
    """The operation with surrounding spaces stripped, lower-cased."""
    return F.lower(F.trim(F.col(c)))


def dedup_feed(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; redeliveries are identical copies."""
    return changes.dropDuplicates(["change_id"])


def winning_events(changes: DataFrame) -> DataFrame:
    """Per ``show_id`` the winning event: ``show_id, changed_at, change_id, op`` and values.

    ``op`` is normalized. Events other than upserts and deletes still win
    by time; callers decide what they mean.
    """
    event = F.struct(
        F.col("changed_at"),
        F.col("change_id"),
        normalized_op().alias("op"),
        *[F.col(c) for c in VALUE_COLUMNS],
    )
    latest = changes.groupBy("show_id").agg(F.max(event).alias("_e"))
    return latest.select("show_id", "_e.*")


def apply_changes(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after the feed: winners replace all rows of their listing.

    Exact repeated rows are removed. A winning delete leaves no row; a
    winning upsert leaves exactly the event's row; listings without events
    keep their rows, and new listings with a winning upsert are added.
    """
    winners = winning_events(changes)
    # Repeats share their show_id, so removing them after the join needs no second shuffle.
    untouched = titles.select(*CATALOG_COLUMNS).join(winners.select("show_id"), "show_id", "left_anti").distinct()
    upserts = winners.filter(F.col("op") != DELETE).select(*CATALOG_COLUMNS)
    return untouched.unionByName(upserts)


def deleted_titles(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """Listings whose winning event is a delete, with when and whether they were listed."""
    deletes = winning_events(changes).filter(F.col("op") == DELETE)
    listed = titles.select("show_id").distinct().withColumn("was_listed", F.lit(True))
    return deletes.join(listed, "show_id", "left").select(
        "show_id",
        F.col("changed_at").alias("deleted_at"),
        F.coalesce(F.col("was_listed"), F.lit(False)).alias("was_listed"),
    )


DAY_MICROS = 24 * 3600 * 1_000_000


def late_change_report(changes: DataFrame) -> DataFrame:
    """Per UTC day of change: events, events arriving over a day late, longest delay."""
    events = dedup_feed(changes.select("change_id", "changed_at", "arrived_at"))
    delay = F.unix_micros("arrived_at") - F.unix_micros("changed_at")
    rows = events.select(F.to_date("changed_at").alias("change_date"), delay.alias("_delay"))
    return rows.groupBy("change_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("_delay") > DAY_MICROS, 1)).alias("late_events"),
        F.floor(F.max("_delay") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


def snapshot_diff(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """Listings whose set of distinct rows the feed changes: added, removed or changed.

    Only listings with events can differ, so the catalog is reduced to those
    listings before comparing; a listing whose single row equals its winning
    upsert is unchanged.
    """
    winners = winning_events(changes)
    before = (
        titles.select(*CATALOG_COLUMNS)
        .join(winners.select("show_id"), "show_id", "left_semi")
        .distinct()
        .groupBy("show_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.max(F.struct(*VALUE_COLUMNS)).alias("_row"))
    )
    after_row = F.when(F.col("op") != DELETE, F.struct(*VALUE_COLUMNS))
    joined = winners.select("show_id", after_row.alias("_after")).join(before, "show_id", "left")
    had, has = F.coalesce(F.col("_rows"), F.lit(0)) > 0, F.col("_after").isNotNull()
    same = (F.col("_rows") == 1) & F.col("_row").eqNullSafe(F.col("_after"))
    change = (
        F.when(~had & has, F.lit("added"))
        .when(had & ~has, F.lit("removed"))
        .when(had & has & ~same, F.lit("changed"))
    )
    return joined.select("show_id", change.alias("change")).filter(F.col("change").isNotNull())
