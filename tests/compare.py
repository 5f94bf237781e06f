"""Result comparison between a Spark DataFrame and DuckDB rows (test helper)."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TRIP_TABLES = ("green_trips", "hv_trips", "taxi_zones", "calendar_days", "landed_files",
               "landed_file_columns")


def duck_connection(tables_dir: str, tables=TRIP_TABLES):
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalized(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_sort_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, duck_rows, digits: int = 6, columns=None):
    got = normalized(spark_rows(spark_df.select(*(columns or spark_df.columns))), digits)
    want = normalized(duck_rows, digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs oracle {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"first difference at sorted row {i}:\n spark  {a}\n oracle {b}"
