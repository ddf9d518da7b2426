"""Compare a Spark job with its DuckDB statement over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = (
    "partners", "partner_config", "merchants", "financings", "daily_sales", "credit_applications",
    "collections", "wh_financings", "merchant_profiles", "applicants", "portfolio_imports",
    "deliveries", "conversations", "documents",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, tables_dir: str, keys: list[str] | None = None, tol: float = 1e-6):
    """Return a list of differences (empty when the results agree)."""
    got_rows = [r.asDict(recursive=True) for r in spark_df.collect()]
    con = duck(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want_rows = [dict(zip(names, r)) for r in cur.fetchall()]
    cols = [c for c in spark_df.columns if c in names]
    problems = []
    if set(spark_df.columns) != set(names):
        problems.append(f"columns differ: spark={spark_df.columns} sql={names}")
    if keys is None:
        floats = {f.name for f in spark_df.schema.fields if f.dataType.typeName() in ("double", "float")}
        keys = [c for c in cols if c not in floats]

    def index(rows):
        out = {}
        for r in rows:
            k = tuple(_norm(r[c]) for c in keys)
            out.setdefault(k, []).append({c: _norm(r[c]) for c in cols})
        return out

    got, want = index(got_rows), index(want_rows)
    if len(got_rows) != len(want_rows):
        problems.append(f"row count spark={len(got_rows)} sql={len(want_rows)}")
    for k in sorted(set(got) | set(want), key=repr):
        g, w = got.get(k), want.get(k)
        if g is None or w is None:
            problems.append(f"key {k}: only in {'sql' if g is None else 'spark'}")
            continue
        if len(g) != len(w):
            problems.append(f"key {k}: {len(g)} spark rows vs {len(w)} sql rows")
            continue
        for gr, wr in zip(sorted(g, key=repr), sorted(w, key=repr)):
            for c in cols:
                if not _same(gr[c], wr[c], tol):
                    problems.append(f"key {k} col {c}: spark={gr[c]!r} sql={wr[c]!r}")
    return problems
