"""Compare a Spark result with DuckDB reference SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A zone far from UTC: the reference SQL must not depend on the session zone.
    con.execute("SET TimeZone='America/Los_Angeles'")
    for f in glob.glob(f"{data_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, float):
        return round(v, 9) if v != int(v) or abs(v) > 2**53 else int(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)) or (hasattr(v, "__len__") and hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm(x) for x in list(v))
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def compare(spark_df, con, sql: str) -> tuple[list, list]:
    a = spark_df.toPandas()
    b = con.execute(sql).df()
    zoned = [c for c in b.columns if getattr(b[c].dtype, "tz", None) is not None]
    assert not zoned, f"reference SQL returns zoned timestamps: {zoned}"
    cols = list(a.columns)
    return rows_of(a, cols), rows_of(b, cols)
