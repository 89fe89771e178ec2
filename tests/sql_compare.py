"""Run reference SQL with DuckDB over a folder of Parquet tables and compare with a DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_result(sql: str, table_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _canon(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, decimal.Decimal)):
        return (2, format(decimal.Decimal(v).normalize(), "f"))
    if isinstance(v, float):
        return (3, "nan") if math.isnan(v) else (3, float(f"{v:.9g}"))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_canon(x) for x in v))
    return (6, str(v))


def assert_same(df, sql: str, table_dir: str) -> int:
    """Assert ``df`` equals the SQL result as a multiset of rows with the same column names."""
    cols, expected = duckdb_result(sql, table_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = sorted(tuple(_canon(v) for v in r) for r in df.collect())
    want = sorted(tuple(_canon(v) for v in r) for r in expected)
    assert len(got) == len(want)
    assert got == want
    return len(got)
