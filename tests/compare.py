"""Compare a Spark DataFrame with the result of reference SQL run in DuckDB on the same folder."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["port_returns", "factor_daily", "pred_store", "class_logits"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b, rel, abs_tol) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or hasattr(a, "__len__") and not isinstance(a, str):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def assert_frames_match(spark_df, expected: pd.DataFrame, key: list[str] | None = None,
                        rel: float = 1e-7, abs_tol: float = 1e-9) -> None:
    """Same columns, same row count, and every row equal within tolerance after sorting by key."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns) or set(got.columns) == set(expected.columns), (
        f"columns differ: {list(got.columns)} vs {list(expected.columns)}")
    cols = list(got.columns)
    assert len(got) == len(expected), f"row count {len(got)} vs expected {len(expected)}"
    key = key or cols

    def sort_key(t):
        return tuple((v is None, str(type(v)), v if v is not None else 0) for v in t)

    g = sorted(rows_of(got, cols), key=lambda r: sort_key(tuple(r[cols.index(k)] for k in key)))
    e = sorted(rows_of(expected, cols), key=lambda r: sort_key(tuple(r[cols.index(k)] for k in key)))
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            assert _same(a, b, rel, abs_tol), f"column {c}: {a!r} vs {b!r} in row {rg} / {re_}"
