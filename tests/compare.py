"""Compare a Spark result with rows from DuckDB as multisets, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["sensor_records", "line_files", "typed_readings", "consumer_polls", "offset_commits",
          "average_store", "sensor_sites"]
REL_TOL = 1e-9


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return v


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "f" and b[0] == "f":
            return math.isclose(a[1], b[1], rel_tol=REL_TOL, abs_tol=1e-9) or a[1] == b[1]
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _rounded(row):
    def r(v):
        if isinstance(v, tuple) and v and v[0] == "f":
            return ("f", round(v[1], 6)) if math.isfinite(v[1]) else v
        if isinstance(v, tuple):
            return tuple(r(x) for x in v)
        return v
    return tuple(r(x) for x in row)


def compare(spark_rows, duck_rows, columns):
    """Return a list of problems (empty when the two multisets agree)."""
    a = [tuple(_norm(x) for x in row) for row in spark_rows]
    b = [tuple(_norm(x) for x in row) for row in duck_rows]
    problems = []
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} duckdb={len(b)}")
    by_a, by_b = {}, {}
    for row in a:
        by_a.setdefault(_rounded(row), []).append(row)
    for row in b:
        by_b.setdefault(_rounded(row), []).append(row)
    la, lb = [], []
    for key in set(by_a) | set(by_b):
        ra, rb = by_a.get(key, []), by_b.get(key, [])
        common = min(len(ra), len(rb))
        la.extend(ra[common:])
        lb.extend(rb[common:])
    # Near-misses from rounding at the 6th decimal: pair them up by closeness.
    unmatched = []
    for row in la:
        hit = next((i for i, other in enumerate(lb) if _close(row, other)), None)
        if hit is None:
            unmatched.append(row)
        else:
            lb.pop(hit)
    if unmatched or lb:
        problems.append(f"only in spark ({len(unmatched)}): {unmatched[:3]}")
        problems.append(f"only in duckdb ({len(lb)}): {lb[:3]}")
    return problems


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    idx = [cols.index(c) for c in columns]
    out = []
    for row in rows:
        vals = []
        for i in idx:
            v = row[i]
            vals.append(v)
        out.append(tuple(vals))
    return out
