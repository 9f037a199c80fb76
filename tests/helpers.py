"""Comparison helpers for tests: rows compared as multisets with float tolerance."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["flower_measurements", "visitor_events", "activity_profiles", "csv_lines",
          "region", "nation", "customer", "part", "orders", "lineitem"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (5, int(v))
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (2, v)
    if isinstance(v, int):
        return (2, float(v))
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    return (6, str(v))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == 4:
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a[1] == b[1]


def assert_rows_equal(got, want, rel: float = 1e-6, abs_: float = 1e-9) -> None:
    g = sorted(tuple(_norm(v) for v in r) for r in got)
    w = sorted(tuple(_norm(v) for v in r) for r in want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for x, y in zip(g, w):
        assert len(x) == len(y) and all(_close(a, b, rel, abs_) for a, b in zip(x, y)), f"{x} != {y}"


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
