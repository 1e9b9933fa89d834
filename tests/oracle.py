"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.timedelta):
        return v.total_seconds()
    return v


def assert_same_rows(spark_df, folder: str, sql: str, places: int = 6, ordered: bool = False):
    """Spark rows equal DuckDB rows as a multiset (or in order), column names included."""
    cols, expected = duck(folder, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v, places) for v in r) for r in got_rows]
    exp = [tuple(_norm(v, places) for v in r) for r in expected]
    if ordered:
        assert got == exp
    else:
        missing = Counter(exp) - Counter(got)
        extra = Counter(got) - Counter(exp)
        assert not missing and not extra, (
            f"{len(got)} rows vs {len(exp)}; missing {list(missing)[:5]}; extra {list(extra)[:5]}")
    return len(got)
