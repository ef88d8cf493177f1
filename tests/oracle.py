"""Compare a job's rows with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("subjects", "face_files", "face_vectors", "scene_frames", "detections", "probe_predictions")


def duck_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            # loaded as tables: filters pushed into a Parquet scan can misjudge NaN
            con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if hasattr(v, "asDict"):
        return {k: _norm_value(x) for k, x in v.asDict().items()}
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm_value(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm_value(x) for k, x in v.items()}
    if type(v) is dt.date:
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if v is pd.NaT:
        return None
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def diff_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-6, limit: int = 5) -> list[str]:
    """Human-readable differences between two row sets keyed by ``key`` (empty when equal)."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns {list(actual.columns)} != {list(expected.columns)}")
        return problems
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    def keyed(df):
        out = {}
        for rec in df.to_dict("records"):
            rec = {k: _norm_value(v) for k, v in rec.items()}
            out.setdefault(tuple(str(rec[k]) for k in key), []).append(rec)
        return out
    a, e = keyed(actual), keyed(expected)
    for k in sorted(set(a) | set(e)):
        ra, re = a.get(k, []), e.get(k, [])
        if len(ra) != len(re):
            problems.append(f"key {k}: {len(ra)} actual rows vs {len(re)} expected")
        else:
            for x, y in zip(ra, re):
                bad = [c for c in x if not _close(x[c], y[c], tol)]
                if bad:
                    problems.append(f"key {k}: " + ", ".join(f"{c} {str(x[c])[:80]} != {str(y[c])[:80]}" for c in bad))
        if len(problems) >= limit:
            break
    return problems
