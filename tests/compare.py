"""Compare a Spark result with DuckDB rows as multisets, with float tolerance."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("engine_readings", "reporting_readings", "anomaly_history", "log_lines")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, _norm(v) if not isinstance(v, float) else round(v, 6))
                 for v in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-9 + 1e-9 * max(abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, con, sql: str, label: str = "") -> int:
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    want = [tuple(r) for r in rel.select(*[f'"{c}"' for c in cols]).fetchall()]
    assert len(got) == len(want), f"{label}: {len(got)} rows, reference has {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"{label}: {g} != {w}"
    return len(got)
