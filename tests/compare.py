"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd


def duckdb_result(sql: str, table_dir: str | Path) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in Path(table_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]

    def key(r):
        return tuple(
            (x is None, round(x, 6) if isinstance(x, float) else x if x is not None else 0) for x in r
        )

    return sorted(rows, key=key)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, label: str = "") -> None:
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(expected.columns), f"{label}: columns {columns} != {list(expected.columns)}"
    a, b = _rows(got, columns), _rows(expected, columns)
    assert len(a) == len(b), f"{label}: {len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y) for x, y in zip(ra, rb)), f"{label}: row {ra} != expected {rb}"
