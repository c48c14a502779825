"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = [
    "driver_messages", "rider_messages", "trip_lines", "ways", "osm_nodes", "osm_ways",
    "taxi_zones", "zone_renames", "cab_types", "road_speeds",
]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def _naive_utc(x):
    """Datetimes as naive UTC, so zone-aware and naive stamps of the same instant compare equal."""
    ts = pd.Timestamp(x)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts


def _same(a, b) -> bool:
    if isinstance(a, (pd.Timestamp, dt.datetime)) and isinstance(b, (pd.Timestamp, dt.datetime)):
        return _naive_utc(a) == _naive_utc(b)
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT or pd.isna(b)
    if isinstance(a, float) or isinstance(b, float):
        if pd.isna(b):
            return False
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-12)
    if hasattr(a, "tolist"):
        a = a.tolist()
    if hasattr(b, "tolist"):
        b = b.tolist()
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if hasattr(a, "asDict"):
        return _same(a.asDict(), b)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, key: list[str]) -> None:
    """Same columns, same number of rows, and equal values row by row after sorting by ``key``."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duckdb_frame(data_dir, sql))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
    want = want.sort_values(key, kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), want[c].tolist())):
            assert _same(a, b), f"column {c}, row {i} ({got.loc[i, key].tolist()}): {a!r} != {b!r}"
