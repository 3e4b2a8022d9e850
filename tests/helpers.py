"""Shared helpers for comparing Spark results with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

PROJECT_TABLES = ["raw_sales", "curated_sales", "export_lines", "load_runs", "purchases", "purchase_lines"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (required environment setting)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows, columns=None) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, sql: str, data_dir: str) -> str | None:
    """None when the Spark result equals the DuckDB result as a multiset of rows, else a message."""
    names, expected = duckdb_rows(sql, data_dir)
    got_names = spark_df.columns
    if [n.lower() for n in names] != [n.lower() for n in got_names]:
        return f"columns differ: spark {got_names} vs sql {names}"
    got = normalized([tuple(r) for r in spark_df.collect()])
    exp = normalized(expected)
    if got == exp:
        return None
    gs, es = set(got), set(exp)
    only_g = [r for r in got if r not in es][:3]
    only_e = [r for r in exp if r not in gs][:3]
    return f"{len(got)} vs {len(exp)} rows; only spark: {only_g}; only sql: {only_e}"
