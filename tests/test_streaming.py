"""Streams reach the batch answers across restarts, late events and redeliveries."""

import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.partition_merge import (
    commit,
    read_live,
    read_partitions,
    superseded_versions,
    touched_partitions,
    write_partitions,
)
from marquee.plans import changes, views
from marquee.plans.catalog_tables import listing_history
from marquee.sources import csv_export
from marquee.sources.tables import read_changes, read_export_records, read_titles
from marquee.streaming import catalog_stream, change_counts, change_rates, export_load, flaps


def _land(df, order, parts, folder):
    """Write ``df`` as ``parts`` files in ``order``, as deliveries would arrive."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_a_bucket_is_written_by_one_task(spark):
    root = tempfile.mkdtemp(prefix="marquee-partitions-")
    rows = spark.range(400, numPartitions=8).withColumn("bucket", (F.col("id") % 4).cast("int"))
    write_partitions(rows, root, "bucket")
    stored = spark.read.parquet(f"{root}/version=0")
    assert stored.count() == 400 and len(stored.inputFiles()) == 4


def test_a_stream_writes_each_bucket_by_one_task(spark, data_dir):
    root = tempfile.mkdtemp(prefix="marquee-stream-")
    read_changes(spark, data_dir).write.parquet(f"{root}/landing/part01")
    tables = catalog_stream.CatalogTables(f"{root}/tables", buckets=4)
    catalog_stream.initialize(read_titles(spark, data_dir), tables)
    catalog_stream.start(spark, f"{root}/landing/part*", tables).awaitTermination()
    for table in (tables.catalog, tables.genre_counts):
        assert len(spark.read.parquet(f"{table}/version=1").inputFiles()) == 4


def test_a_batch_names_its_partitions_once(spark):
    """The names found for reading also serve the commit; a partition may be that of null."""
    root = tempfile.mkdtemp(prefix="marquee-partitions-")
    rows = spark.createDataFrame([(1, 7), (2, 8), (3, None)], "id long, bucket int")
    write_partitions(rows, f"{root}/table", "bucket")
    commit(spark, root, 0)
    later = rows.filter("id != 2").withColumn("id", F.col("id") + 10)
    touched = touched_partitions(later.unionAll(later), "bucket")
    assert sorted(touched) == ["", "7"]
    assert _rows(read_partitions(spark, root, f"{root}/table", rows.schema, "bucket", touched, 0)) == Counter([(1, 7), (3, None)])
    write_partitions(later, f"{root}/table", "bucket", 1)
    commit(spark, root, 1, touched)
    assert _rows(read_live(spark, root, f"{root}/table", rows.schema, "bucket")) == Counter([(11, 7), (2, 8), (13, None)])


def test_catalog_upsert_survives_restart(spark, data_dir):
    root = tempfile.mkdtemp(prefix="marquee-stream-")
    titles, feed = read_titles(spark, data_dir), read_changes(spark, data_dir)
    _land(feed, ["arrived_at", "change_id"], 4, f"{root}/landing")
    tables = catalog_stream.CatalogTables(f"{root}/tables", buckets=8)
    catalog_stream.initialize(titles, tables)
    catalog_stream.start(spark, f"{root}/landing/part0[1-2]", tables, max_files_per_trigger=1).awaitTermination()
    catalog_stream.start(spark, f"{root}/landing/part*", tables, max_files_per_trigger=1).awaitTermination()
    # Running again over already-seen files changes nothing.
    catalog_stream.start(spark, f"{root}/landing/part*", tables).awaitTermination()
    merged = changes.apply_changes(titles, feed)
    assert _rows(catalog_stream.read_catalog(spark, tables)) == _rows(merged)
    assert _rows(catalog_stream.read_genre_counts(spark, tables)) == _rows(views.genre_counts(merged))


def test_interrupted_batch_changes_nothing_and_is_run_again(spark, data_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="marquee-stream-")
    titles, feed = read_titles(spark, data_dir), read_changes(spark, data_dir)
    feed.coalesce(1).write.parquet(f"{root}/landing/part01")
    tables = catalog_stream.CatalogTables(f"{root}/tables", buckets=4)
    catalog_stream.initialize(titles, tables)
    write = catalog_stream.write_partitions

    def write_some_and_fail(rows, *where):
        write(rows.filter("bucket = 1"), *where)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(catalog_stream, "write_partitions", write_some_and_fail)
        with pytest.raises(StreamingQueryException):
            catalog_stream.start(spark, f"{root}/landing/part*", tables).awaitTermination()
    assert _rows(catalog_stream.read_catalog(spark, tables)) == _rows(titles.distinct())
    catalog_stream.start(spark, f"{root}/landing/part*", tables).awaitTermination()
    merged = changes.apply_changes(titles, feed)
    assert _rows(catalog_stream.read_catalog(spark, tables)) == _rows(merged)
    assert _rows(catalog_stream.read_genre_counts(spark, tables)) == _rows(views.genre_counts(merged))


def test_listings_without_id_survive_and_old_versions_end(spark, data_dir):
    root = tempfile.mkdtemp(prefix="marquee-stream-")
    titles, feed = read_titles(spark, data_dir), read_changes(spark, data_dir)
    nameless = titles.limit(3).withColumn("show_id", F.lit(None).cast("string"))
    titles = titles.unionByName(nameless)
    _land(feed, ["arrived_at", "change_id"], 3, f"{root}/landing")
    tables = catalog_stream.CatalogTables(f"{root}/tables", buckets=1)
    catalog_stream.initialize(titles, tables)
    catalog_stream.start(spark, f"{root}/landing/part*", tables, max_files_per_trigger=1).awaitTermination()
    assert _rows(catalog_stream.read_catalog(spark, tables)) == _rows(changes.apply_changes(titles, feed))
    assert superseded_versions(spark, tables.root, 3) == [1, 2]
    assert superseded_versions(spark, tables.root, 2) == [1]


def test_daily_counts_survive_restart(spark, data_dir):
    root = tempfile.mkdtemp(prefix="marquee-stream-")
    feed = read_changes(spark, data_dir)
    _land(feed, ["arrived_at", "change_id"], 3, f"{root}/landing")
    tables = change_counts.ChangeCountTables(f"{root}/tables")
    change_counts.start(spark, f"{root}/landing/part01", tables).awaitTermination()
    change_counts.start(spark, f"{root}/landing/part*", tables, max_files_per_trigger=1).awaitTermination()
    events = changes.dedup_feed(feed).select(
        F.to_date("changed_at").alias("change_date"), changes.normalized_op().alias("op"), "show_id"
    )
    want = events.groupBy("change_date", "op").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("show_id").alias("shows")
    )
    assert _rows(change_counts.read_counts(spark, tables)) == _rows(want)


def test_export_load_replaces_redelivered_files(spark, data_dir):
    root = tempfile.mkdtemp(prefix="marquee-stream-")
    records = read_export_records(spark, data_dir)
    _land(records, ["received_at", "record_id"], 4, f"{root}/landing")
    tables = export_load.ExportLoadTables(f"{root}/tables", buckets=8)
    export_load.start(spark, f"{root}/landing/part0[1-2]", tables, max_files_per_trigger=1).awaitTermination()
    export_load.start(spark, f"{root}/landing/part*", tables).awaitTermination()
    parsed = csv_export.data_records(records)
    assert _rows(export_load.read_catalog(spark, tables)) == _rows(csv_export.catalog_rows(parsed, keep=["file_name"]))
    assert _rows(export_load.read_quarantine(spark, tables)) == _rows(csv_export.quarantined(parsed))


def test_hourly_rates_become_final_and_keep_no_events(spark, data_dir):
    root = tempfile.mkdtemp(prefix="marquee-stream-")
    feed = read_changes(spark, data_dir)
    _land(feed, ["arrived_at", "change_id"], 4, f"{root}/landing")
    tables = change_rates.ChangeRateTables(f"{root}/tables")
    change_rates.start(spark, f"{root}/landing/part0[1-2]", tables, max_files_per_trigger=1).awaitTermination()
    early = _rows(change_rates.read_live(spark, tables.root, tables.hours, change_rates.HOURS_SCHEMA, "day").filter("final").select("hour_start", "events", "listings"))
    change_rates.start(spark, f"{root}/landing/part*", tables, max_files_per_trigger=1).awaitTermination()
    late = F.col("arrived_at") > F.col("changed_at") + F.expr("INTERVAL 24 HOURS")
    events = changes.dedup_feed(feed)
    want = events.filter(~late).groupBy(F.date_trunc("hour", "changed_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("show_id").alias("listings")
    )
    found = _rows(change_rates.read_hours(spark, tables))
    assert found == _rows(want) and early and not early - found
    assert change_rates.read_late(spark, tables).count() == events.filter(late).count() > 0
    left = change_rates.read_live(spark, tables.root, tables.events, change_rates.EVENTS_SCHEMA, "day")
    last = feed.agg(F.max("arrived_at")).first()[0]
    assert 0 < left.count() < events.count() / 2 and (last.date() - left.agg(F.min("day")).first()[0]).days <= 2


def test_flaps_are_corrected_by_late_events(spark, data_dir):
    """The final report equals the gaps between each listing's versions, whatever the order of delivery."""
    root = tempfile.mkdtemp(prefix="marquee-stream-")
    titles, feed = read_titles(spark, data_dir), read_changes(spark, data_dir)
    # Few listings with many changes, so that deletions and returns follow each other.
    feed = feed.withColumn("show_id", F.concat(F.lit("s"), F.pmod("change_id", F.lit(5)))).withColumn(
        "op", F.when(F.pmod(F.hash("change_id"), F.lit(3)) == 0, " Delete").otherwise(F.col("op"))
    )
    titles = titles.limit(2).withColumn("show_id", F.lit("s1"))
    _land(feed, [F.hash("change_id"), "arrived_at"], 3, f"{root}/landing")
    tables = flaps.FlapTables(f"{root}/tables", buckets=4)
    flaps.initialize(titles, tables)
    flaps.start(spark, f"{root}/landing/part01", tables).awaitTermination()
    early = _rows(flaps.read_flaps(spark, tables))
    flaps.start(spark, f"{root}/landing/part*", tables, max_files_per_trigger=1).awaitTermination()
    versions = {}
    for row in listing_history(titles, feed).select("show_id", "valid_from", "valid_to").distinct().collect():
        versions.setdefault(row.show_id, []).append(row)
    want = Counter()
    for show_id, rows in versions.items():
        rows.sort(key=lambda r: (r.valid_from is not None, r.valid_from))
        for before, after in zip(rows, rows[1:], strict=False):
            if before.valid_to < after.valid_from:
                want[show_id, before.valid_to, after.valid_from, (after.valid_from - before.valid_to).total_seconds() <= 86400] += 1
    assert _rows(flaps.read_flaps(spark, tables)) == want
    assert early - want and len({key[3] for key in want}) == 2
