"""Run reference SQL in DuckDB over the raw Parquet tables and compare results."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ["home_values", "fair_market_rents", "income_responses", "zip_lookups", "ranking_requests", "rent_history"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=None):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if digits is not None and math.isfinite(v) and v != 0.0:
            return float(f"{v:.{digits}g}")
        return v
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, digits=None) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def diff(spark_df, sql: str, data_dir: str, ordered: bool = False, digits: int | None = None) -> str | None:
    """None when the Spark result equals the SQL result as a multiset, else a report.

    ``digits`` compares doubles to that many significant digits (for means whose
    summation order is left to the engine); otherwise doubles must be equal.
    """
    s_cols, s_rows = spark_rows(spark_df, digits)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    d_rows = [tuple(_norm(x, digits) for x in r) for r in d_rows]
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    if ordered:
        if s_rows != d_rows:
            return f"ordered rows differ: first spark {s_rows[:3]} duckdb {d_rows[:3]}"
        return None
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs == cd:
        return None
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    return (
        f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
        f"only in spark: {only_s}; only in duckdb: {only_d}"
    )
