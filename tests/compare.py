"""Comparison of a Spark result with reference SQL evaluated by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

FEED_TABLES = ("card_auths", "card_accounts", "card_tokens", "customer_matches", "card_statements",
               "credit_applications", "fraud_cases", "case_transactions", "profile_changes",
               "call_sessions", "auth_checks", "decision_stream", "documents", "card_networks")


def duck(root: str):
    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return [_norm(x) for x in v.values()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    return v


def _same(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(float(a)) or math.isnan(float(b)):
                return math.isnan(float(a)) and math.isnan(float(b))
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        return False
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_by_key(rows, cols, key):
    idx = [cols.index(k) for k in key]
    out = {}
    for r in rows:
        k = tuple(r[i] for i in idx)
        assert k not in out, f"duplicate key {k}"
        out[k] = r
    return out


def assert_matches_sql(df, sql: str, root: str, key, max_report: int = 5):
    """Same column names, same keys, same values (numbers within a relative 1e-6)."""
    key = [key] if isinstance(key, str) else list(key)
    con = duck(root)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    drows = res.fetchall()
    scols = df.columns
    assert scols == dcols, f"columns differ:\n spark {scols}\n sql   {dcols}"
    srows = [tuple(r) for r in df.collect()]
    s, d = rows_by_key(srows, scols, key), rows_by_key(drows, dcols, key)
    missing, extra = set(d) - set(s), set(s) - set(d)
    assert not missing and not extra, f"keys differ: missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = []
    for k, srow in s.items():
        drow = d[k]
        for c, a, b in zip(scols, srow, drow):
            if not _same(a, b):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} cells differ, e.g. {bad[:max_report]}"
    return len(srows)


def _sort_key(row):
    out = []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            v = round(v, 6)
        out.append((v is None, str(v)))
    return out


def assert_same_rows_sql(df, sql: str, root: str, max_report: int = 5):
    """Keyless comparison: the same multiset of rows (numbers within a relative 1e-6)."""
    con = duck(root)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    drows = sorted(res.fetchall(), key=_sort_key)
    assert df.columns == dcols, f"columns differ:\n spark {df.columns}\n sql   {dcols}"
    srows = sorted([tuple(r) for r in df.collect()], key=_sort_key)
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} sql {len(drows)}"
    bad = [(a, b) for a, b in zip(srows, drows) if not all(_same(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
    return len(srows)
