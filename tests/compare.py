"""Comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                abs_: float = 1e-9) -> None:
    got = {tuple(_norm(r[k]) for k in keys): r for r in rows(spark_df)}
    exp_rows = [{c: _norm(v) for c, v in rec.items()} for rec in expected.to_dict("records")]
    want = {tuple(r[k] for k in keys): r for r in exp_rows}
    assert len(got) == spark_df.count(), "duplicate keys in result"
    missing = set(want) - set(got)
    extra = set(got) - set(want)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = []
    for k, w in want.items():
        g = got[k]
        for c, v in w.items():
            if not _close(_norm(g[c]), v, rel, abs_):
                bad.append((k, c, g[c], v))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
