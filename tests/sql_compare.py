"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ["jams", "feed_docs", "street_aliases", "street_options", "region_centers", "zones",
          "baseline_slots", "observed_slowness", "corridors"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return repr([_value(x) for x in v])
    if isinstance(v, dict):
        return repr({k: _value(x) for k, x in v.items()})
    if hasattr(v, "asDict"):
        return repr({k: _value(x) for k, x in v.asDict().items()})
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    cols = [[_value(v) for v in df[c].astype(object)] for c in df.columns]
    return list(zip(*cols)) if cols else []


def _key(r):
    return tuple((x is None, f"{x:.3f}" if isinstance(x, float) else str(x)) for x in r)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def mismatch(spark_df, con, sql: str) -> str | None:
    """None when equal as multisets (floats to a relative 1e-6), else a short description."""
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    a, b = sorted(rows_of(got), key=_key), sorted(rows_of(want), key=_key)
    if len(a) != len(b):
        return f"{len(a)} rows != {len(b)} rows"
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            return f"row {ra} != {rb}"
    return None
