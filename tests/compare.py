"""Helpers that compare a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "marquee" / "plans" / "sql"
TABLES = ["titles", "title_changes", "export_records"]


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered_by: int = 0) -> None:
    """Multiset equality of rows; with ``ordered_by=k`` the first k columns' order too."""
    got = normalize(spark_df.collect())
    cols, want = duck_rows(data_dir, sql)
    want = normalize(want)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    assert len(got) == len(want), (len(got), len(want))
    g, w = Counter(got), Counter(want)
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(f"rows differ; missing {missing} extra {extra}")
    if ordered_by:
        assert [r[:ordered_by] for r in got] == [r[:ordered_by] for r in want]
