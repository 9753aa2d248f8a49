"""Orders of steps that jobs have in common."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.plans.graphs import node_types
from weft.plans.jobs import not_deleted, usable_updates
from weft.sources.tables import read_table, stored

STEP_STATUS = "running step:"


def step_sequences(tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """Per task, the node types of its steps in the order in which they ran.

    A step is a status update that names a node of the task's document; nodes without a
    type there are left out, and so are tasks without steps. Re-delivered updates are
    copies, which the set per task drops. A task's steps form one row.
    """
    steps = usable_updates(updates).where(F.col("status").startswith(STEP_STATUS)).select(
        "task_id", F.struct("at", "update_id", F.expr(f"substring(status, {len(STEP_STATUS) + 1})").alias("node")).alias("step"))
    ran = steps.join(tasks.select("task_id"), "task_id", "left_semi").groupBy("task_id").agg(
        F.array_sort(F.collect_set("step")).alias("ran"))
    types = F.transform("ran", lambda s: F.try_element_at(F.col("types"), s["node"]))
    typed = ran.join(tasks.select("task_id", node_types(F.col("graph")).alias("types")), "task_id")
    return typed.select("task_id", F.filter(types, lambda t: t.isNotNull()).alias("steps")).where(F.size("steps") > 0)


def frequent_orders(sequences: DataFrame, percent: int = 5) -> DataFrame:
    """Every pattern that at least ``percent`` percent of the ``steps`` arrays hold, of any length.

    A sequence holds a pattern if the pattern's elements occur in it in that order, with or
    without others in between. Returns ``steps`` and ``n_tasks``, the sequences that hold them.
    """
    sequences = stored(sequences.select(F.transform("steps", lambda t: F.array(t)).alias("sequence")), "sequences")
    n = sequences.count()
    if n == 0:
        return sequences.select(F.flatten("sequence").alias("steps"), F.lit(0).cast("long").alias("n_tasks"))
    # The share is set half a sequence below the least count, so that rounding cannot move the limit.
    least = -(-percent * n // 100)
    miner = PrefixSpan(minSupport=max(least - 0.5, 0.5) / n, maxPatternLength=2**31 - 1)
    return miner.findFrequentSequentialPatterns(sequences).select(
        F.flatten("sequence").alias("steps"), F.col("freq").alias("n_tasks"))


def frequent_step_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Orders of steps that at least 5% of successful jobs share, to suggest next steps and templates."""
    tasks = read_table(spark, root, "job_tasks").where(not_deleted() & (F.col("status") == "Success"))
    return frequent_orders(step_sequences(tasks, read_table(spark, root, "status_updates")))
