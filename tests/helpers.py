"""Shared test helpers: loading the raw tables into DuckDB and comparing result sets."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ("aois", "aoi_uploads", "grid_specs", "rain", "seasonal_forecast", "scenes", "pixels", "event_posts")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return {str(k): _norm(x) for k, x in v.items()}
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return {str(k): _norm(x) for k, x in v}
        return [_norm(x) for x in v]
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    return a == b


def _records(recs, json_cols=()) -> list[dict]:
    out = []
    for rec in recs:
        r = {k: _norm(v) for k, v in rec.items()}
        for c in json_cols:
            if r.get(c) is not None:
                r[c] = json.loads(r[c])
        out.append(r)
    return out


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, json_cols=()) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return _records((dict(zip(names, t)) for t in cur.fetchall()), json_cols)


def spark_rows(sdf, json_cols=()) -> list[dict]:
    return _records((r.asDict(recursive=True) for r in sdf.collect()), json_cols)


def compare(actual: list[dict], expected: list[dict], key: list[str], tol: float = 1e-6) -> list[str]:
    """Differences between two result sets matched on ``key``; empty when they agree."""
    problems = []

    def k(r):
        return tuple(str(_norm(r[c])) for c in key)

    a = {k(r): r for r in actual}
    e = {k(r): r for r in expected}
    if len(a) != len(actual):
        problems.append(f"actual has repeated keys ({len(actual)} rows, {len(a)} keys)")
    if len(e) != len(expected):
        problems.append(f"expected has repeated keys ({len(expected)} rows, {len(e)} keys)")
    missing = sorted(set(e) - set(a))
    extra = sorted(set(a) - set(e))
    if missing:
        problems.append(f"{len(missing)} missing keys, e.g. {missing[:3]}")
    if extra:
        problems.append(f"{len(extra)} unexpected keys, e.g. {extra[:3]}")
    for kk in set(a) & set(e):
        for c, ev in e[kk].items():
            if c not in a[kk]:
                problems.append(f"column {c} missing")
                return problems
            if not _close(a[kk][c], ev, tol):
                problems.append(f"{kk} {c}: {a[kk][c]!r} != {ev!r}")
                if len(problems) > 10:
                    return problems
    return problems
