"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["snapshots", "landed_files", "responses", "observations", "history", "model_history", "polls", "documents"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        if math.isinf(f):
            return ("inf", f > 0)
        return round(f, 9) if abs(f) < 1e6 else float(f"{f:.12g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return ("null",)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(x) for x in rec) for rec in records)


def spark_rows(df) -> Counter:
    return rows_of(tuple(r) for r in df.collect())


def assert_same(df, con, sql: str) -> None:
    got = spark_rows(df)
    rel = con.sql(sql)
    assert list(rel.columns) == df.columns, (list(rel.columns), df.columns)
    want = rows_of(rel.fetchall())
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"only in spark {extra}; only in duckdb {missing}")
