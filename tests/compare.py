"""Comparing a Spark result with an independent one, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

LANDED = ["quote_snapshots", "quote_pages", "fx_responses", "run_log", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def rows(records, columns: list[str] | None = None) -> list[tuple]:
    """Plain tuples of normalised values from Spark Rows or DuckDB tuples."""
    out = []
    for rec in records:
        vals = [rec[c] for c in columns] if columns is not None and hasattr(rec, "asDict") else list(rec)
        out.append(tuple(_norm(x) for x in vals))
    return out


def _key(r):
    return tuple((x is None, str(type(x)), str(x) if not isinstance(x, float) else f"{x:.6e}") for x in r)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected, columns: list[str], key: list[str] | None = None):
    """Same multiset of rows; floats and decimals compare with a tight tolerance.

    ``actual`` is a list of Spark Rows, ``expected`` a list of tuples in ``columns`` order.
    """
    a = rows(actual, columns)
    e = rows(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if key:
        idx = [columns.index(k) for k in key]
        a.sort(key=lambda r: tuple(str(r[i]) for i in idx))
        e.sort(key=lambda r: tuple(str(r[i]) for i in idx))
    else:
        a.sort(key=_key)
        e.sort(key=_key)
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
