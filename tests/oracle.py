"""Run a query and its reference SQL over the same tables and compare the rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("analysis_sessions", "survey_answers", "schools", "school_locations", "staff_postings")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def compare(df, con, sql: str) -> tuple[list[tuple], list[tuple]]:
    got = rows_of(df.collect())
    want = rows_of(con.execute(sql).fetchall())
    return got, want
