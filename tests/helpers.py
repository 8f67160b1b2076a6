"""Comparison helpers: Spark results against DuckDB SQL or plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["readings", "sensor_lines", "feed_records", "text_lines", "number_lines",
          "registrations", "calibrations", "events", "customer", "orders", "documents", "benchmark"]


def _cell(value) -> str:
    if value is None:
        return "<null>"
    if isinstance(value, float):
        if math.isnan(value):
            return "<null>"
        if value.is_integer() and abs(value) < 2 ** 53:
            return str(int(value))
        return repr(round(value, 9))
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return value.hex()
    if value is pd.NA or value is pd.NaT:
        return "<null>"
    return str(value)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted(tuple(_cell(v) for v in row) for row in pdf.itertuples(index=False))


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def assert_matches_sql(df, folder: str, sql: str):
    """The Spark DataFrame holds exactly the rows (as a multiset) of the SQL."""
    got = df.toPandas()
    want = duck(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    got_rows, want_rows = rows_of(got), rows_of(want)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    missing = [r for r, s in zip(want_rows, got_rows) if r != s][:5]
    assert got_rows == want_rows, missing
