"""Ordered scans per key that stay balanced when one key holds most rows.

``Window.partitionBy(key)`` sends every row of a key to one task. Here rows
are instead range-sorted on a total order (key, order columns, unique id), so
a very large key is spread over many partitions. Window functions then run
per (key, partition) piece, and the few values that must cross a partition
boundary (the last value of a key in the previous piece, the first in the
next) come from a small table with one row per (key, partition), itself
scanned per key in partition order.

The range-sorted rows are checkpointed with their partition number, so every
later step sees the same pieces even if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import checkpoint_root

PART = "_part"


def range_sorted(df: DataFrame, order: list[str]) -> DataFrame:
    """Rows range-partitioned and sorted by ``order`` (a total order), tagged with ``_part``."""
    checkpoint_root(df.sparkSession)
    return df.orderBy(*order).withColumn(PART, F.spark_partition_id()).checkpoint(eager=True)


def _piece(key: str, order: list[str]) -> Window:
    return Window.partitionBy(key, PART).orderBy(*order)


def previous_value(sorted_rows: DataFrame, key: str, order: list[str], value: str, output: str) -> DataFrame:
    """Add the ``value`` of the previous row of the same ``key`` (null for its first row)."""
    ends = sorted_rows.groupBy(key, PART).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    earlier = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(key, PART, F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    local = F.lag(value).over(_piece(key, order))
    return (sorted_rows.join(carry, [key, PART], "left")
            .withColumn(output, F.coalesce(local, F.col("_carry"))).drop("_carry"))


def next_value(sorted_rows: DataFrame, key: str, order: list[str], value: str, output: str) -> DataFrame:
    """Add the ``value`` of the next row of the same ``key`` (null for its last row)."""
    starts = sorted_rows.groupBy(key, PART).agg(F.min_by(value, F.struct(*order)).alias("_first"))
    later = Window.partitionBy(key).orderBy(PART).rowsBetween(1, Window.unboundedFollowing)
    carry = starts.select(key, PART, F.first("_first", ignorenulls=True).over(later).alias("_carry"))
    local = F.lead(value).over(_piece(key, order))
    return (sorted_rows.join(carry, [key, PART], "left")
            .withColumn(output, F.coalesce(local, F.col("_carry"))).drop("_carry"))


def running_max(sorted_rows: DataFrame, key: str, order: list[str], value: Column, output: str) -> DataFrame:
    """Add the running maximum of ``value`` over the rows of the same key so far."""
    tagged = sorted_rows.withColumn("_v", value)
    maxima = tagged.groupBy(key, PART).agg(F.max("_v").alias("_m"))
    earlier = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select(key, PART, F.max("_m").over(earlier).alias("_carry"))
    local = F.max("_v").over(_piece(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (tagged.join(carry, [key, PART], "left")
            .withColumn(output, F.greatest(local, F.col("_carry"))).drop("_carry", "_v"))


def gap_sessions(df: DataFrame, key: str, ts: str, row_id: str, gap_micros: int) -> DataFrame:
    """Split each key's rows, in time order, into sessions at gaps over ``gap_micros``.

    Rows with equal times share a session. Returns one row per session:
    key, session_start, session_end, n_rows.
    """
    order = [ts, row_id]
    rows = range_sorted(df.select(key, ts, row_id), [key, *order])
    with_prev = previous_value(rows, key, order, ts, "_prev")
    gap = F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col(ts))
    starts = with_prev.withColumn("_new", F.col("_prev").isNull() | (gap > F.lit(gap_micros)))
    sessions = running_max(starts, key, order, F.when(F.col("_new"), F.col(ts)), "_start")
    return sessions.groupBy(key, "_start").agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("n_rows")
    ).drop("_start")
