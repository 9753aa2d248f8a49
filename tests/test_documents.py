"""Job-document checks and preview parsing against plain-Python versions."""

import ast
import json
import re

import duckdb
import pytest

from compare import data_dir
from weft.plans.jobs import NODE_TYPES, parse_step_previews

SOURCES = {"data-instream", "model-instream"}


def first_problem(graph):
    """The first structural defect of a job document, by direct inspection."""
    try:
        doc = json.loads(graph)
    except ValueError:
        return "bad_json", None, None
    if not isinstance(doc, dict) or not all(isinstance(doc.get(k), dict)
                                            for k in ("all_nodes", "nodes_details", "all_lines")):
        return "bad_json", None, None
    nodes, details, edges = doc["all_nodes"], doc["nodes_details"], doc["all_lines"]
    sizes = (len(nodes), len(edges))
    if any(not isinstance(t, str) or t not in NODE_TYPES for t in nodes.values()):
        return ("unknown_type", *sizes)
    if any(k not in details for k in nodes):
        return ("missing_details", *sizes)

    def port_of(port, suffixes):
        return isinstance(port, str) and any(port.endswith(s) and port[: -len(s)] in nodes for s in suffixes)

    for v in edges.values():
        if not (isinstance(v, list) and len(v) == 2 and all(isinstance(p, str) for p in v)):
            return ("bad_edge", *sizes)
        if not port_of(v[0], ("out1",)) or not port_of(v[1], ("in1", "in2")):
            return ("bad_edge", *sizes)
    inputs = [v[1] for v in edges.values()]
    for node, kind in nodes.items():
        if kind not in SOURCES and (node + "in1" not in inputs or (kind == "predict" and node + "in2" not in inputs)):
            return ("missing_input", *sizes)
    if len(inputs) != len(set(inputs)):
        return ("two_producers", *sizes)
    return (None, *sizes)


def parse_literal(data):
    """Elements of a stored Python literal as strings; numbers as written."""
    if data is None:
        return None
    element = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[+-]?(?:\d+\.?\d*(?:[eE][+-]?\d+)?|\.\d+(?:[eE][+-]?\d+)?|inf|nan)"""
    if re.fullmatch(rf"\[(?:(?:{element})(?:, (?:{element}))*)?\]", data, re.S):
        tokens = re.findall(element, data, re.S)
    elif re.fullmatch(element, data, re.S):
        tokens = [data]
    else:
        return None
    return [ast.literal_eval(t) if t[0] in "'\"" else t for t in tokens]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_step_previews(spark, scale):
    root = data_dir(scale)
    got = {r.preview_id: r["values"] for r in parse_step_previews(spark, root).collect()}
    rows = duckdb.connect().execute(f"SELECT preview_id, data FROM '{root}/step_previews.parquet'").fetchall()
    assert got == {p: parse_literal(d) for p, d in rows}


def test_parse_made_up_previews(spark):
    # Made-up preview texts with quotes, escapes, numbers and junk.
    texts = ["['3', '1.5', 'x']", "[3.0, 1.5]", "'42'", "[]", "['a, b', \"it's\"]", "['tab\\there']",
             "['back\\\\slash']", "[1, 2", "nonsense", None, "['x'] ", "-7",
             repr(["caf\xe9\x07", "\u200b", "\U000e0001 \\x41", "\\"]), r"['\xe9', '\u4e2d\'']"]
    df = spark.createDataFrame([(i, 0, "s", t) for i, t in enumerate(texts)],
                               "preview_id bigint, task_id bigint, step string, data string")
    from weft.plans.jobs import parse_preview_literal
    from pyspark.sql import functions as F

    got = [r.v for r in df.orderBy("preview_id").select(parse_preview_literal(F.col("data")).alias("v")).collect()]
    assert got == [parse_literal(t) for t in texts]


def test_upserts_in_batches_equal_one_upsert(spark):
    from pyspark.sql import functions as F

    from weft.plans.jobs import merge_file_catalog, merge_latest_previews
    from weft.session import fresh_path
    from weft.sources.tables import read_versioned, upsert_versioned

    root = data_dir("odd")
    for table, merge, order in (("data_files", merge_file_catalog, "uploaded_at"),
                                ("step_previews", merge_latest_previews, "preview_id")):
        rows = spark.read.parquet(f"{root}/{table}.parquet")
        cut = rows.approxQuantile(order if order != "uploaded_at" else "file_id", [0.5], 0.0)[0]
        key = "file_id" if order == "uploaded_at" else order
        path = fresh_path(spark, "upsert-test")
        upsert_versioned(spark, path, rows.where(F.col(key) <= cut), merge)
        batched = upsert_versioned(spark, path, rows.where(F.col(key) > cut), merge)
        whole = upsert_versioned(spark, fresh_path(spark, "upsert-test"), rows, merge)
        assert sorted(map(tuple, batched.collect())) == sorted(map(tuple, whole.collect()))
        assert sorted(map(tuple, read_versioned(spark, path).collect())) == sorted(map(tuple, whole.collect()))
