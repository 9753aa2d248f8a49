"""Comparison of a Spark result with the rows of reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("accounts", "data_files", "text_lines", "folder_files", "job_tasks",
          "status_updates", "step_previews", "model_saves", "model_loads")


def data_dir(scale: str) -> str:
    """Folder of the tables at a scale, under TEST_DATA_DIR (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def sql_rows(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    got, want = spark_rows(df, digits), sql_rows(con, sql, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
