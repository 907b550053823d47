"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("bonus_ranks", "bonus_users", "bonus_outbox", "user_docs", "restaurant_docs",
          "order_docs", "courier_feed", "delivery_feed")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.fetchall()
    idx = [rel.columns.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in got), key=repr)


def assert_same(df, con, sql: str) -> None:
    columns = df.columns
    left = rows_of_spark(df)
    right = rows_of_sql(con, sql, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} sql {len(right)}"
    diff = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diff, f"{len(diff)} rows differ, e.g. {diff[:3]}"
