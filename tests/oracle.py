"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from erpweave.schema import EXTRACT_TABLES


# Extracts, the next delivery of the material master, and plant capacity.
TABLES = EXTRACT_TABLES + ("mara_next", "plant_capacity")


def duck(data_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _coarse(row):
    return tuple(("f", float(f"{v:.4g}")) if isinstance(v, float) else ("v", repr(v)) for v in row)


def assert_matches(df, con, sql: str) -> None:
    """Equal multisets of rows; doubles agree to a relative 1e-7 (summation order differs)."""
    got, want = spark_rows(df), duck_rows(con, sql)
    missing, extra = want - got, got - want
    if missing or extra:
        left = sorted(missing.elements(), key=_coarse)
        right = sorted(extra.elements(), key=_coarse)
        if len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right)):
            return
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:2]}, unexpected e.g. {list(extra)[:2]}"
    )
