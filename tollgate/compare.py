"""Order-insensitive comparison of a Spark result with rows from elsewhere
(a DuckDB statement, a brute-force computation, a parsed file).

Used by the test-suite; it collects, so it is meant for small test inputs.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import json
import math

import pandas as pd


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return str(int(v))
        return repr(round(v, 9))
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, _dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    if isinstance(v, dict):
        return json.dumps({str(k): _canon(x) for k, x in sorted(v.items(), key=lambda kv: str(kv[0]))})
    if hasattr(v, "asDict"):
        return json.dumps({k: _canon(x) for k, x in sorted(v.asDict().items())})
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return json.dumps([_canon(x) for x in seq])
    if isinstance(v, bool):
        return "true" if v else "false"
    if hasattr(v, "item"):
        return _canon(v.item())
    if isinstance(v, int):
        return str(v)
    return str(v)


def canonical_rows(rows, columns) -> list[tuple]:
    out = []
    for r in rows:
        out.append(tuple(_canon(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple("" if x is None else "\x01" + x for x in t))


def spark_rows(df):
    cols = df.columns
    return cols, [r.asDict(recursive=False) for r in df.collect()]


def duck_rows(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [dict(zip(cols, t)) for t in res.fetchall()]


def diff(expected_cols, expected, actual_cols, actual, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    if list(expected_cols) != list(actual_cols):
        return f"columns differ: {expected_cols} vs {actual_cols}"
    e = canonical_rows(expected, expected_cols)
    a = canonical_rows(actual, actual_cols)
    if e == a:
        return None
    es, as_ = set(e), set(a)
    only_e = [r for r in e if r not in as_][:limit]
    only_a = [r for r in a if r not in es][:limit]
    return f"rows differ ({len(e)} expected, {len(a)} actual)\nexpected only: {only_e}\nactual only: {only_a}"
