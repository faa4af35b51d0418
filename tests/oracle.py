"""Compare a Spark result with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and getattr(value, "ndim", 0) > 0):
        return tuple(_norm(v) for v in (value.tolist() if hasattr(value, "tolist") else value))
    if hasattr(value, "item"):
        return _norm(value.item())
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return value.isoformat()[:10]
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    expected = duckdb_result(sql, tables_dir)
    got_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    exp_rows = rows_of(expected.astype(object).where(expected.notna(), None))
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    assert sorted(got_rows, key=_key) == sorted(exp_rows, key=_key)
