"""What the catalog held at each moment, from the versions of its listings."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.lists import people
from marquee.operators.timeline import as_of, running_periods
from marquee.plans.catalog_tables import listing_history
from marquee.plans.changes import DELETE, VALUE_COLUMNS, normalized_op
from marquee.schema import CATALOG_COLUMNS
from marquee.session import shared_dir
from marquee.sources.csv_export import NA_MARKERS

#: Stands for the beginning of the history, before every change.
BEGINNING = "0001-01-01 00:00:00"


def counting_events(changes: DataFrame) -> DataFrame:
    """One event per listing and moment, the one with the largest id: ``change_id``, ``op`` and the new values."""
    event = F.struct("change_id", normalized_op().alias("op"), *VALUE_COLUMNS)
    return changes.groupBy("show_id", "changed_at").agg(F.max(event).alias("_e")).select("show_id", "changed_at", "_e.*")


def live_listing_counts(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """How many listings of each genre the catalog held, as periods of unchanged count.

    A version adds one to its genres when it begins and takes one when it
    ends, so the counts are running sums; versions and moments are never
    joined. ``since`` is null for what was there from the beginning, ``until``
    for what lasts.
    """
    history = listing_history(titles, changes).select("show_id", F.explode(people("listed_in")).alias("genre"), "valid_from", "valid_to").distinct()
    begins = history.select("genre", F.coalesce("valid_from", F.lit(BEGINNING).cast("timestamp")).alias("moment"), F.lit(1).alias("step"))
    ends = history.filter("valid_to is not null").select("genre", F.col("valid_to").alias("moment"), F.lit(-1).alias("step"))
    periods = running_periods(begins.unionByName(ends), "genre", "moment", "step", "listings")
    since = F.when(F.col("since") > F.lit(BEGINNING).cast("timestamp"), F.col("since"))
    return periods.select("genre", since.alias("since"), "until", "listings")


def listing_gaps(moments: DataFrame) -> DataFrame:
    """The times between a listing's deletion and its return.

    ``moments`` holds one row per listing and change: ``show_id``,
    ``changed_at`` and whether the listing was there from then on
    (``listed``). A null ``changed_at`` stands for the beginning. All moments
    up to a listing's return share the version before them, so the first
    deletion and the return are found by grouping on that version.
    """
    moment = F.coalesce("changed_at", F.lit(BEGINNING).cast("timestamp"))
    versions = moments.filter("listed").select("show_id", moment.alias("since"))
    events = moments.filter("changed_at is not null").select(
        "show_id", "changed_at", "listed", (F.col("changed_at") - F.expr("INTERVAL 0.000001 SECOND")).alias("just_before")
    )
    follows = as_of(events, versions, "show_id", "just_before", "since", "version").filter("version is not null")
    gaps = follows.groupBy("show_id", F.col("version.since").alias("since")).agg(
        F.min(F.when(~F.col("listed"), F.col("changed_at"))).alias("deleted_at"),
        F.min(F.when(F.col("listed"), F.col("changed_at"))).alias("restored_at"),
    )
    within_day = F.col("restored_at") <= F.col("deleted_at") + F.expr("INTERVAL 24 HOURS")
    return gaps.filter("deleted_at is not null and restored_at is not null").select("show_id", "deleted_at", "restored_at", within_day.alias("within_day"))


def _known(column: str) -> Column:
    """A catalog value as text, null if it stands for a missing one."""
    text = F.col(column).cast("string")
    return F.when((text != "") & ~text.isin(*NA_MARKERS), text)


def export_as_of_listing(exported: DataFrame, titles: DataFrame, changes: DataFrame) -> DataFrame:
    """Each exported record against its listing as it stood when the record was received.

    ``exported`` holds catalog rows with ``record_id`` and ``received_at``.
    The latest change before that moment tells what the listing was. Where
    there is none, the loaded rows count: each of the record's values is looked
    up among theirs, so a listing with many rows isn't compared row by row.
    """
    values = [c for c in CATALOG_COLUMNS if c != "show_id"]
    records = exported.filter("show_id is not null").select("record_id", "received_at", "show_id", *(_known(c).alias(c) for c in values))
    events = counting_events(changes).select("show_id", "changed_at", "op", *(_known(c).alias(c) for c in values))
    shared_dir(titles.sparkSession)
    # All that follows reads this, so it is worked out once.
    found = as_of(records, events, "show_id", "received_at", "changed_at", "event").checkpoint()

    def named(differs: dict[str, Column]) -> Column:
        return F.filter(F.array(*(F.when(d, F.lit(c)) for c, d in differs.items())), lambda c: c.isNotNull())

    changed = found.filter(F.col("event").isNotNull() & (F.col("event.op") != DELETE))
    differing = named({c: ~F.col(c).eqNullSafe(F.col("event")[c]) for c in values})
    after_change = changed.select("record_id", "show_id", F.col("event.changed_at").alias("valid_from"), F.lit(True).alias("listed"), (F.size(differing) == 0).alias("same"), differing.alias("differing"))
    deleted = found.filter(F.col("event.op") == DELETE).select("record_id", "show_id", F.lit(False).alias("listed"))

    before = found.filter("event is null").drop("event")
    asked = titles.join(before.select("show_id"), "show_id", "left_semi")
    loaded = asked.select("show_id", *(_known(c).alias(c) for c in values)).distinct()
    before = before.join(loaded.select("show_id").distinct().withColumn("listed", F.lit(True)), "show_id", "left")
    unlisted = before.filter("listed is null").select("record_id", "show_id", F.lit(False).alias("listed"))
    before = before.filter("listed")

    def cells(rows: DataFrame, *kept: str) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(i).alias("place"), F.sha2(F.coalesce(F.concat(F.lit("+"), c), F.lit("")), 256).alias("value")) for i, c in enumerate(values)))
        whole = F.struct(F.lit(-1).alias("place"), F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256).alias("value"))
        return rows.select(*kept, "show_id", F.inline(F.array_append(pairs, whole)))

    held = cells(loaded).distinct().withColumn("held", F.lit(True))
    missing = cells(before, "record_id").join(held, ["show_id", "place", "value"], "left").filter("held is null")
    missing = missing.groupBy("record_id").agg(F.sort_array(F.collect_set("place")).alias("places"))
    names = F.array(*map(F.lit, values))
    columns = F.transform(F.filter("places", lambda p: p >= 0), lambda p: F.get(names, p))
    no_columns = F.array().cast("array<string>")
    as_loaded = before.join(missing, "record_id", "left").select(
        "record_id", "show_id", F.lit(True).alias("listed"), F.col("places").isNull().alias("same"), F.coalesce(columns, no_columns).alias("differing")
    )
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [after_change, deleted, unlisted, as_loaded])
    state = F.when(~F.col("listed"), "unlisted").when(F.col("same"), "same").otherwise("differs")
    return every.select("record_id", "show_id", "valid_from", state.alias("state"), F.coalesce("differing", no_columns).alias("differing"))


def listing_change_log(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """Every field that a change altered, with the values it had before and has now.

    A listing's first change is compared with its loaded rows, of which there
    may be several, every other change with the one before it. A null among
    the earlier values isn't listed in ``old_values``.
    """
    def cells(value: Callable[[str], Column]) -> Column:
        return F.array(*(F.struct(F.lit(c).alias("column_name"), value(c).cast("string").alias("value")) for c in VALUE_COLUMNS))

    # A delete leaves nothing, whatever values it carries.
    events = counting_events(changes).select(
        "change_id", "show_id", "changed_at", "op", cells(lambda c: F.when(F.col("op") != DELETE, F.col(c))).alias("new"),
        (F.col("changed_at") - F.expr("INTERVAL 0.000001 SECOND")).alias("just_before"),
    )
    event = ["change_id", "show_id", "changed_at", "op"]
    events = as_of(events, events.select("show_id", "changed_at", F.col("new").alias("old")), "show_id", "just_before", "changed_at", "previous")
    later = events.filter("previous is not null").select(*event, F.inline(F.arrays_zip("previous.old", "new")))
    later = later.select(
        *event, "new.column_name", F.array_compact(F.array("old.value")).alias("old_values"), F.lit(1).alias("kinds"), F.col("new.value").alias("new_value")
    )
    first = events.filter("previous is null").select(*event, F.inline("new"))
    loaded = titles.filter("show_id is not null").select("show_id", F.inline(cells(F.col))).distinct()
    had = loaded.groupBy("show_id", "column_name").agg(F.sort_array(F.collect_list("value")).alias("old_values"), F.count(F.lit(1)).alias("kinds"))
    first = first.join(had, ["show_id", "column_name"], "left").select(
        *event, "column_name", F.coalesce("old_values", F.array().cast("array<string>")).alias("old_values"),
        F.coalesce("kinds", F.lit(1)).alias("kinds"), F.col("value").alias("new_value"),
    )
    unchanged = (F.col("kinds") == 1) & F.get("old_values", F.lit(0)).eqNullSafe(F.col("new_value"))
    return later.unionByName(first).filter(~unchanged).drop("kinds")
