"""Helpers to compare a Spark job's result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("export_lines", "export_files", "product_dictionary")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the raw tables of ``data_dir``; columns and rows."""
    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, ""))
        elif kind == "f":
            out.append((1, f"{round(v, 6):.6f}" if math.isfinite(v) else str(v)))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _same(a, b, rel: float) -> bool:
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "f" or kb == "f":
        fa, fb = float(va if ka != "d" else Decimal(va)), float(vb if kb != "d" else Decimal(vb))
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if ka == "l" and kb == "l":
        return len(va) == len(vb) and all(_same(x, y, rel) for x, y in zip(va, vb))
    return va == vb


def compare_rows(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row lists (empty when equal).  Rows compare as a
    multiset unless ``ordered``; doubles within a relative tolerance."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_same(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"row {i}: spark={x} duckdb={y}")
            if len(problems) >= limit:
                break
    return problems
