"""Helpers that compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = (
    "all_events", "pageviews", "sessions", "users", "user_migrations", "user_migration_log", "utm_channel_mapping",
    "outlet_events", "outlet_pageviews", "outlet_sessions",
)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, source_dir: str, columns: list[str] | None = None):
    cols, expected = duckdb_rows(sql, source_dir)
    if columns is None:
        columns = list(spark_df.columns)
    assert cols == columns, f"columns differ: {cols} != {columns}"
    got = [tuple(r) for r in spark_df.select(*columns).collect()]
    want, have = normalized(expected), normalized(got)
    missing = want - have
    extra = have - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
