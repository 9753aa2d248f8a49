"""Streaming jobs: final results, restarts without double counting, late updates."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir, duck
from weft.session import fresh_path
from weft.streaming import ingest


def _split_updates(spark, root, landing, parts):
    """Write the update table as ``parts`` files in arrival order; return their paths."""
    updates = spark.read.parquet(f"{root}/status_updates.parquet")
    bounds = updates.approxQuantile("update_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    paths = []
    for i in range(parts):
        part = updates.where((F.col("update_id") > edges[i]) & (F.col("update_id") <= edges[i + 1]))
        tmp = fresh_path(spark, "part")
        part.coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        paths.append((os.path.join(tmp, src), os.path.join(landing, f"updates-{i}.parquet")))
    return paths


def test_ingest_restart_writes_each_line_once(spark, tmp_path):
    root = data_dir("sf0.001")
    landing = str(tmp_path / "lines")
    lines = spark.read.parquet(f"{root}/text_lines.parquet")
    lines.where("line_id % 2 = 0").coalesce(1).write.parquet(f"{landing}/a")
    files = spark.read.parquet(f"{root}/data_files.parquet")
    out, ckpt = fresh_path(spark, "fields"), fresh_path(spark, "fields-ckpt")
    ingest.ingest_lines(spark, landing + "/*", "*.parquet", files, out, ckpt)
    lines.where("line_id % 2 = 1").coalesce(1).write.parquet(f"{landing}/b")
    ingest.ingest_lines(spark, landing + "/*", "*.parquet", files, out, ckpt)
    ingest.ingest_lines(spark, landing + "/*", "*.parquet", files, out, ckpt)
    from weft.plans.lines_sql import READ_DELIMITED_SQL

    assert_same(spark.read.parquet(out).select("line_id", "file_id", "line_no", "fields"), duck(root),
                READ_DELIMITED_SQL)
