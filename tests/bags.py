"""Compare query results as bags of rows, with Spark and DuckDB values normalised."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = ("startup_messages", "event_lines", "text_lines")


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_bag(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_bag(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    return f"only in spark: {only_left}\nonly in duckdb: {only_right}"
