"""Run a DuckDB statement over a folder of Parquet tables and compare with a DataFrame."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def multiset(rows):
    return Counter(tuple(r) for r in rows)


def diff(expected, actual, limit=5):
    e, a = multiset(expected), multiset(actual)
    missing = list((e - a).items())[:limit]
    extra = list((a - e).items())[:limit]
    return missing, extra
