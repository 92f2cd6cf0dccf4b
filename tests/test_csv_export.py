"""CSV export parsing, checked against Python's strict csv reader."""

import csv
import datetime as dt
import io
import re
import tempfile
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from marquee.schema import EXPORT_HEADER, EXPORT_RECORDS_SCHEMA
from marquee.sources import csv_export
from marquee.sources.tables import read_export_records, read_titles

INTEGER = re.compile(r"[+-]?[0-9]+")


def python_parse(record: str):
    """(fields, reason) of one record by the csv module, for comparison."""
    try:
        lines = list(csv.reader(io.StringIO(record, newline=""), strict=True))
    except csv.Error:
        return None, csv_export.UNPARSEABLE
    fields = lines[0] if lines else [""]
    if len(lines) > 1:
        return None, csv_export.UNPARSEABLE
    values = [None if (f == "" or f in csv_export.NA_MARKERS) else f for f in fields]
    if len(values) != 12:
        return None, csv_export.FIELD_COUNT
    year = values[7]
    if year is not None:
        if not INTEGER.fullmatch(year) or not (-(2**63) <= int(year) < 2**63):
            return None, csv_export.RELEASE_YEAR
        values[7] = int(year)
    return tuple(values), None


def expected(path):
    rows = duckdb.connect().execute(
        f"SELECT record_id, file_name, record_no, received_at, record FROM read_parquet('{path}')"
    ).fetchall()
    latest = {}
    for _, name, _, received, _ in rows:
        latest[name] = max(latest.get(name, received), received)
    ok, bad = Counter(), {}
    for rid, name, no, received, record in rows:
        if received != latest[name] or no == 0:
            continue
        values, reason = python_parse(record)
        if reason:
            bad[rid] = reason
        else:
            ok[values] += 1
    return ok, bad


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_python_csv(spark, data_root, scale):
    parsed = csv_export.data_records(read_export_records(spark, f"{data_root}/{scale}"))
    ok, bad = expected(f"{data_root}/{scale}/export_records.parquet")
    assert Counter(tuple(r) for r in csv_export.catalog_rows(parsed).collect()) == ok
    assert {r.record_id: r.reason for r in csv_export.quarantined(parsed).collect()} == bad


def test_hand_made_records(spark):
    t0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc)
    good = 's1,Movie,"x ""q"", y",,NA,"a\nb", padded ,2019,PG,90 min,Drama,""'
    records = [
        (1, "f1", 0, t0, "\ufeff" + EXPORT_HEADER),
        (2, "f1", 1, t0, good),
        (3, "f1", 2, t0, 's2,Movie,"open,,,,,,,,,,'),
        (4, "f1", 3, t0, 's3,Movie,"a"b,,,,,,,,,'),
        (5, "f1", 4, t0, "s4,Movie,t,,,,,,,,"),
        (6, "f1", 5, t0, "s5,Movie,t,,,,,20I9,,,,"),
        (7, "f1", 6, t0, "s6,Movie,t,,,,,99999999999999999999,,,,"),
        (8, "f1", 7, t0, "s7,Movie,t,,,,,+12,,,,"),
        (13, "f1", 8, t0, None),
        (9, "f2", 0, t0, EXPORT_HEADER),
        (10, "f2", 1, t0, "old,Movie,t,,,,,,,,,"),
        (11, "f2", 0, t1, "show_id,type"),
        (12, "f2", 1, t1, "new,Movie,t,,,,,,,,,"),
    ]
    df = spark.createDataFrame(records, EXPORT_RECORDS_SCHEMA)
    parsed = csv_export.data_records(df)
    rows = {r.show_id: r for r in csv_export.catalog_rows(parsed).collect()}
    assert set(rows) == {"s1", "s7", "new"}
    s1 = rows["s1"]
    assert s1.title == 'x "q", y' and s1.director is None and s1.cast is None
    assert s1.country == "a\nb" and s1.date_added == " padded " and s1.release_year == 2019
    assert s1.description is None and rows["s7"].release_year == 12
    reasons = {r.record_id: r.reason for r in csv_export.quarantined(parsed).collect()}
    assert reasons == {3: "unparseable", 4: "unparseable", 5: "field_count", 6: "release_year", 7: "release_year", 13: "unparseable"}
    summary = {r.file_name: r for r in csv_export.file_summary(df).collect()}
    assert summary["f1"].header_ok and not summary["f2"].header_ok
    assert (summary["f1"].deliveries, summary["f1"].data_records, summary["f1"].accepted) == (1, 8, 2)
    assert (summary["f2"].deliveries, summary["f2"].data_records, summary["f2"].rejected) == (2, 1, 0)


def test_written_files_give_the_catalog_back(spark, data_root):
    titles = read_titles(spark, f"{data_root}/sf0.001").repartition(3)
    odd = [("s\\", "Movie", ' "q", ', "", None, "a\r\nb", " x ", None, "#", "'", ",", "\\"), ("", *[None] * 11)]
    titles = titles.unionByName(spark.createDataFrame(odd, titles.schema))
    path = tempfile.mkdtemp(prefix="marquee-csv-") + "/catalog"
    csv_export.write_csv(titles.limit(5), path)
    records = csv_export.write_csv(titles, path)
    rows, lines = Counter(), Counter()
    for file in Path(path).glob("part-*"):
        text = file.read_bytes().decode()
        assert text.startswith(EXPORT_HEADER + "\n")
        rows.update(map(tuple, list(csv.reader(io.StringIO(text, newline=""), strict=True))[1:]))
        lines.update(text)
    expected = Counter(tuple("" if v is None else str(v) for v in r) for r in titles.collect())
    assert rows == expected
    written = [r.record for r in records.collect()]
    assert len(written) == titles.count() and ('s\\,Movie," ""q"", ","",,"a\r\nb", x ,,#,\',",",\\') in written
    files = len(list(Path(path).glob("part-*")))
    assert lines == Counter("\n".join(written) + "\n") + Counter((EXPORT_HEADER + "\n") * files)
    csv_export.write_csv(titles.limit(0), path)
    assert [f.read_text() for f in Path(path).glob("part-*")] == [EXPORT_HEADER + "\n"]
