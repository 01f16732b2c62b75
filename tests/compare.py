"""Multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("position_reports", "report_lines", "job_requests")


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm(x) for x in row) for row in rel.fetchall()]


def spark_rows(df):
    return list(df.columns), [tuple(_norm(x) for x in row) for row in df.collect()]


def assert_same(df, tables_dir: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s, d = Counter(s_rows), Counter(d_rows)
    missing, extra = d - s, s - d
    assert not missing and not extra, (
        f"{len(s_rows)} vs {len(d_rows)} rows; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}"
    )
    return len(s_rows)
