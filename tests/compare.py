"""Compare a Spark DataFrame with the result of DuckDB SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "snapshots",
    "sessions",
    "requests",
    "request_samples",
    "connections",
    "session_space",
    "task_space",
    "session_transactions",
    "sql_texts",
    "query_plans",
    "db_catalog",
    "object_catalog",
    "page_catalog",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalised_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(spark_df, con, sql: str, digits: int = 9) -> str:
    """Empty string when equal, else a short description of the differences."""
    cols = spark_df.columns
    ours = normalised_rows(spark_rows(spark_df), digits)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    theirs_raw = rel.fetchall()
    if names != cols:
        return f"columns differ: spark={cols} sql={names}"
    theirs = normalised_rows(theirs_raw, digits)
    if ours == theirs:
        return ""
    only_ours = ours - theirs
    only_theirs = theirs - ours
    return (
        f"rows: spark={sum(ours.values())} sql={sum(theirs.values())}; "
        f"only in spark ({sum(only_ours.values())}): {list(only_ours)[:3]}; "
        f"only in sql ({sum(only_theirs.values())}): {list(only_theirs)[:3]}"
    )
