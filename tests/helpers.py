"""Shared test helpers: run DuckDB SQL over the stored tables and compare rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["weather_feed", "city_registry", "weather_readings", "heat_alert_history", "events"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def spark_rows(df):
    # collect() renders TIMESTAMP values in the Python process's zone (UTC here).
    return df.columns, Counter(tuple(norm(x) for x in r) for r in df.collect())


def assert_same(df, data_dir: str, sql: str):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(data_dir, sql)
    assert scols == dcols
    missing = list((drows - srows).elements())[:5]
    extra = list((srows - drows).elements())[:5]
    assert srows == drows, f"missing={missing} extra={extra}"
