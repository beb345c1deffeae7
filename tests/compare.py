"""Compare a Spark result with an equivalent DuckDB statement."""

import decimal
import os
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["workpacks", "utilization", "consumption", "planned_material",
          "forecast_requests", "upload_manifest"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        path = f"{data_dir}/{table}.parquet"
        if not os.path.exists(path):
            continue
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (True, 0)
    if isinstance(v, float):
        return (False, round(v, 4))
    return (False, v)


def rows_of(records, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    out.sort(key=lambda row: tuple(_key(v) for v in row))
    return out


def _close(a, b, rel=1e-6, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_matches_sql(sdf, con, sql, columns=None, limit_report=5):
    columns = columns or sdf.columns
    got = rows_of([r.asDict() for r in sdf.collect()], columns)
    ref_df = con.execute(sql).fetchdf()
    want = rows_of(ref_df.to_dict("records"), columns)
    assert len(got) == len(want), f"row count {len(got)} != expected {len(want)}"
    bad = []
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            bad.append((g, w))
    assert not bad, f"{len(bad)} rows differ, e.g. " + "; ".join(
        f"got {g} want {w}" for g, w in bad[:limit_report])
