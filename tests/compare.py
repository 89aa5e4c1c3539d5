"""Run expected-result SQL on DuckDB over the same parquet tables and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

from leakaudit.schemas import SOURCE_TABLES


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in (*SOURCE_TABLES, "deal_export", "contract_export", "billing_export", "payout_export"):
        path = Path(source_dir) / f"{table}.parquet"
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (decimal.Decimal, float)):
        f = float(value)
        return None if math.isnan(f) else round(f, 4)
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.date().isoformat() if value.time() == dt.time() else value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(df, source_dir: str, sql: str) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, expected = duckdb_rows(source_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    if got == want:
        return None
    extra, missing = got - want, want - got
    return (
        f"{sum(got.values())} rows vs {sum(want.values())}; only in spark: {list(extra.elements())[:3]}; "
        f"only in sql: {list(missing.elements())[:3]}"
    )
