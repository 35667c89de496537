"""Comparison of Spark results with expected rows (from DuckDB statements or brute-force Python)."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "payloads", "input_lists", "stage_lines", "status_messages", "validator_reports", "sidecars", "rasters",
    "transfers", "artifacts", "tool_defs", "profiles", "workflow_outputs",
]


def duckdb_rows(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        return _norm(v)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], cols: list[str] | None = None):
    """Same rows (as multisets keyed by ``key``); floats compared to 9 decimals, NaN equal to NaN."""
    cols = cols or list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    assert not missing, f"columns missing: {missing}"
    a = sorted(_rows(actual, cols), key=lambda r: tuple(str(x) for x in r))
    e = sorted(_rows(expected, cols), key=lambda r: tuple(str(x) for x in r))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    keyidx = [cols.index(k) for k in key]
    am = {tuple(r[i] for i in keyidx): r for r in a}
    em = {tuple(r[i] for i in keyidx): r for r in e}
    assert len(am) == len(a), "duplicate keys in result"
    diffs = [(k, am.get(k), em[k]) for k in em if am.get(k) != em[k]]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
