"""Compare a Spark result with DuckDB running the reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "ledger", "card_lines", "bank_lines", "categories", "rules", "overrides", "vendor_map",
    "budgets", "goals", "goal_items", "flags", "edit_requests", "lineitem", "part",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.quantize(Decimal("0.01"))) if v == v.quantize(Decimal("0.01")) else str(v.normalize()))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 2))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("o", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, float_tol: float = 0.011):
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    ocols, want = duckdb_rows(sql, data_dir)
    assert list(ocols) == list(cols), (ocols, cols)
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y, c in zip(a, b, cols):
            if x[0] == "f" and y[0] == "f" and x[1] is not None and y[1] is not None:
                assert abs(x[1] - y[1]) <= float_tol, (c, a, b)
            else:
                assert x == y or (x[1] == y[1]), (c, a, b)
