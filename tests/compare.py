"""Order-insensitive comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

INPUTS = ["song_records", "log_events", "raw_files", "feed_archives"]


def duck(root: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        p = root / f"{name}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_bag(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return bag(df.select(*cols).collect()), cols


def duck_bag(con, sql, cols):
    rel = con.sql(sql)
    got = rel.columns
    assert got == cols, f"columns differ: {got} vs {cols}"
    return bag(rel.fetchall())


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)
    return x == y


def same(a: Counter, b: Counter) -> bool:
    """Bags equal, floats compared with a relative tolerance of 1e-6."""
    if a == b:
        return True
    ra, rb = sorted(a.elements(), key=repr), sorted(b.elements(), key=repr)
    if len(ra) != len(rb):
        return False
    left, right = list((a - b).elements()), list((b - a).elements())
    for row in left:
        hit = next((r for r in right if len(r) == len(row) and all(_close(x, y) for x, y in zip(row, r))), None)
        if hit is None:
            return False
        right.remove(hit)
    return not right


def diff(a: Counter, b: Counter, n=5) -> str:
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"spark-only {sum((a - b).values())}: {only_a}\nduckdb-only {sum((b - a).values())}: {only_b}"
