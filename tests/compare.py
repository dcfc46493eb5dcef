"""Helpers comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

INPUT_TABLES = ["landed_trips", "landed_trips_v2", "bucket_listings", "taxi_zones", "zone_updates"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, 0, ""))
        elif isinstance(v, bool):
            out.append((0, 0, str(v)))
        elif isinstance(v, (int, float, Decimal)):
            out.append((0, float(v), ""))
        else:
            out.append((0, 0, str(v)))
    return tuple(out)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(df, con, sql: str, tol: float = 0.0, ordered: bool = False,
                     loose: tuple[str, ...] = ()) -> None:
    """Assert a Spark DataFrame and a DuckDB query return the same rows.

    Column names must match in order. Floats must be equal unless ``tol``
    is given; columns in ``loose`` are compared to 1e-9 relative.
    """
    names, expected = duck_rows(con, sql)
    assert df.columns == names, f"columns differ:\n{df.columns}\n{names}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    loose_idx = {names.index(c) for c in loose}
    for i, (g, e) in enumerate(zip(got, expected)):
        for j, (a, b) in enumerate(zip(g, e)):
            t = max(tol, 1e-9) if j in loose_idx else tol
            assert _same(a, b, t), f"row {i} column {names[j]}: spark={a!r} sql={b!r}\n{g}\n{e}"
