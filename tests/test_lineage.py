"""Outputs traced to their sources. Made-up documents, then all documents of the tables."""

import json
from collections import defaultdict
from weft.plans.lineage import output_lineage, trace_outputs


def document(nodes, edges, paths):
    return json.dumps({"all_nodes": nodes, "nodes_details": {n: {"path": paths[n]} if n in paths else {} for n in nodes},
                       "all_lines": {f"e{i}": [f"{a}out1", f"{b}{port}"] for i, (a, b, port) in enumerate(edges)}})


def test_loops_several_routes_and_outputs_out_of_reach(spark):
    nodes = {"s": "data-instream", "m": "model-instream", "a": "sort", "b": "cache", "p": "predict", "o": "data-outstream",
             "x": "cache", "y": "cache", "q": "model-outstream"}
    # s reaches o in four steps by a and b, and in three by a alone; x and y only feed each other and q.
    edges = [("s", "a", "in1"), ("a", "b", "in1"), ("b", "p", "in1"), ("a", "p", "in2"), ("p", "o", "in1"),
             ("x", "y", "in1"), ("y", "x", "in1"), ("y", "q", "in1"), ("p", "a", "in2"), ("m", "b", "in2")]
    tasks = spark.createDataFrame([(1, 7, document(nodes, edges, {"s": "in.csv", "o": 5})), (2, 7, "{"), (3, 7, None)],
                                  "task_id long, account_id long, graph string")
    assert {tuple(r) for r in trace_outputs(tasks).collect()} == {
        (1, 7, "o", "5", "s", "in.csv", 3), (1, 7, "o", "5", "m", None, 3)}


def test_no_filter_parses_the_documents_again(spark):
    tasks = spark.createDataFrame([(1, 7, "{")], "task_id long, account_id long, graph string")
    plan = trace_outputs(tasks)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
