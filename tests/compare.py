"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0)
                 if not isinstance(v, str) else (v is None, "s", v) for v in row)


def _sortable(row):
    return tuple(("" if v is None else str(v)) if not isinstance(v, (int, float)) else f"{v:030.6f}"
                 for v in row)


def assert_same_rows(spark_df, sql: str, base_dir: str, rel: float = 1e-9):
    ref_cols, ref_rows = duckdb_rows(sql, base_dir)
    got_cols = spark_df.columns
    assert got_cols == ref_cols, f"columns differ: {got_cols} vs {ref_cols}"
    got = sorted([tuple(_norm(v) for v in r) for r in spark_df.collect()], key=_sortable)
    ref = sorted([tuple(_norm(v) for v in r) for r in ref_rows], key=_sortable)
    assert len(got) == len(ref), f"row counts differ: {len(got)} vs {len(ref)}"
    for g, r in zip(got, ref):
        for name, a, b in zip(got_cols, g, r):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or (a is None and b is None), (name, g, r)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (name, g, r)
            else:
                assert a == b, (name, g, r)
