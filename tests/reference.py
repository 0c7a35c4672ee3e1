"""Helpers that run a DuckDB reference statement and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("kpi_samples", "alarm_log", "kpi_catalog", "alarm_catalog")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def compare_rows(spark_rows, ref_rows, tol: float = 1e-9, max_report: int = 5) -> list[str]:
    """Differences between two row multisets (floats within a relative tolerance)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs reference {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"spark {a} != reference {b}")
            if len(problems) >= max_report:
                break
    return problems
