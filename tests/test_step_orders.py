"""Shared orders of steps against a level-by-level count in plain Python."""

import json
from collections import defaultdict

import pytest

from compare import data_dir
from weft.plans.step_orders import frequent_orders, frequent_step_sequences, step_sequences


def holds(sequence, pattern):
    rest = iter(sequence)
    return all(step in rest for step in pattern)


def plain(sequences, percent=5):
    """{pattern: sequences that hold it}: a frequent pattern only extends frequent ones."""
    kinds, out, level = sorted({t for s in sequences for t in s}), {}, [()]
    while level:
        counts = {p + (t,): sum(holds(s, p + (t,)) for s in sequences) for p in level for t in kinds}
        level = [p for p, n in counts.items() if n and 100 * n >= percent * len(sequences)]
        out |= {p: counts[p] for p in level}
    return out


def found(df):
    rows = df.collect()
    assert len({tuple(r.steps) for r in rows}) == len(rows)
    return {tuple(r.steps): r.n_tasks for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_successful_jobs_equal_plain_counting(spark, scale):
    root = data_dir(scale)
    updates = defaultdict(set)
    for u in spark.read.parquet(f"{root}/status_updates.parquet").where("at is not null").collect():
        if u.status.startswith("running step:"):
            updates[u.task_id].add((u.at, u.update_id, u.status[13:]))
    sequences = []
    for t in spark.read.parquet(f"{root}/job_tasks.parquet").where("status = 'Success' and is_deleted is not true").collect():
        try:
            types = json.loads(t.graph)["all_nodes"]
        except (ValueError, KeyError):
            continue
        steps = [types[node] for _, _, node in sorted(updates[t.task_id]) if types.get(node) is not None]
        sequences += [steps] if steps else []
    assert found(frequent_step_sequences(spark, root)) == plain(sequences) and sequences


def test_limit_repeats_and_long_patterns(spark):
    # Made-up sequences: 2 of 40 hold an order of 14 steps, which is exactly 5%; 1 of 40 holds "z".
    long = ["sort", "map"] + ["cache"] * 10 + ["sort", "Sort"]
    sequences = [long, long + ["z"]] + [["filter", "filter"]] * 19 + [["filter"]] * 19
    df = spark.createDataFrame([(s,) for s in sequences], "steps array<string>")
    got = found(frequent_orders(df))
    assert got == plain(sequences)
    assert got[tuple(long)] == 2 and got["filter", "filter"] == 19 and ("z",) not in got
    assert frequent_orders(df.where("false")).count() == 0


def test_sequences_of_made_up_tasks(spark):
    graph = json.dumps({"all_nodes": {"a": "map", "b": "sort", "n": None}, "nodes_details": {}, "all_lines": {}})
    tasks = spark.createDataFrame([(1, graph), (2, "{"), (3, None), (4, graph)], "task_id long, graph string")
    step = lambda i, task, at, node: (i, task, f"2024-01-01 00:00:{at:02}" if at is not None else None, f"running step:{node}")
    rows = [step(5, 1, 3, "a"), step(5, 1, 3, "a"), step(4, 1, 3, "b"), step(6, 1, None, "b"), step(7, 1, 1, "n"),
            step(8, 1, 2, "gone"), step(9, 1, 9, "a"), step(10, 2, 1, "a"), step(11, 3, 1, "a"), (12, 4, "2024-01-01", "running")]
    updates = spark.createDataFrame(rows, "update_id long, task_id long, at string, status string").selectExpr(
        "update_id", "task_id", "cast(at as timestamp) at", "status")
    assert [tuple(r) for r in step_sequences(tasks, updates).collect()] == [(1, ["sort", "map", "map"])]
