"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""
from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["price_bars", "listings", "macro_series", "macro_observations", "watchlists",
          "model_predictions"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    def cell(v):
        if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
            return None
        if isinstance(v, (pd.Timestamp, datetime.datetime)):
            return v.date().isoformat() if v == v.normalize() else v.isoformat() \
                if isinstance(v, pd.Timestamp) else v.isoformat()
        if isinstance(v, (bool, np.bool_)):
            return str(bool(v))
        if isinstance(v, (int, float, np.integer, np.floating)):
            return round(float(v), 6) + 0.0
        return str(v)
    out = df.astype(object).apply(lambda s: s.map(cell))
    return out.sort_values(list(out.columns), key=lambda s: s.map(lambda v: (v is None, str(v)))
                           ).reset_index(drop=True)


def assert_same(sdf, sql: str, folder: str) -> None:
    got = sdf.toPandas()
    want = duck(folder).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    a, b = _norm(got), _norm(want)
    assert len(a) == len(b), (len(a), len(b))
    diff = (a != b) & ~(a.isna() & b.isna())
    assert not diff.any().any(), a[diff.any(axis=1)].head().to_string()
