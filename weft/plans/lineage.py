"""Where the outputs of finished jobs came from."""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from weft.plans.graphs import SOURCE_TYPES, TEXT_MAP, validated_documents
from weft.plans.jobs import not_deleted
from weft.sources.tables import read_table

OUTPUT_TYPES = ("data-outstream", "model-outstream")


def shortest_routes(edges: list[tuple[str, str]], sources: list[str], outputs: list[str]) -> list[tuple[str, str, int]]:
    """(source, output, number of edges) of the shortest route between each pair that is connected."""
    after: dict[str, list[str]] = {}
    for start, end in edges:
        after.setdefault(start, []).append(end)
    wanted, found = set(outputs), []
    for source in sources:
        steps, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for end in after.get(node, ()):
                if end not in steps:
                    steps[end] = steps[node] + 1
                    queue.append(end)
        found += [(source, node, n) for node, n in steps.items() if node in wanted]
    return found


def _routes(edges: pd.Series, sources: pd.Series, outputs: pd.Series) -> pd.Series:
    return pd.Series([[] if one is None else shortest_routes([(e["start"], e["end"]) for e in one], list(s), list(o))
                      for one, s, o in zip(edges, sources, outputs)], dtype=object)


def trace_outputs(tasks: DataFrame) -> DataFrame:
    """Every output of structurally valid job documents with the sources it was made from.

    Returns task_id, account_id, output_node, output_path, source_node, source_path and
    n_edges, the edges on the shortest route. Only connected pairs give a row. Routes
    are searched inside each document, so tasks are not shuffled. Documents with a
    defect go through without edges: a filter on the defect would parse each document
    again for every part of the check.
    """
    docs = validated_documents(tasks)
    port = lambda edge, i, end: F.regexp_replace(F.try_variant_get(edge, f"$[{i}]", "string"), end, "")
    edges = F.transform(F.map_values("doc.edges"), lambda e: F.struct(
        port(e, 0, "out1$").alias("start"), port(e, 1, "in[12]$").alias("end")))
    of_type = lambda types: F.map_keys(F.map_filter("doc.nodes", lambda _, t: t.isin(*types)))
    valid = F.when(F.col("problem").isNull(), F.struct(
        F.col("doc.details").alias("details"), edges.alias("edges"),
        of_type(SOURCE_TYPES).alias("sources"), of_type(OUTPUT_TYPES).alias("outputs")))
    docs = docs.select("task_id", "account_id", valid.alias("valid")).select("task_id", "account_id", "valid.*")
    search = F.pandas_udf(_routes, "array<struct<source_node: string, output_node: string, n_edges: int>>")
    routes = docs.withColumn("r", F.explode(search("edges", "sources", "outputs")))
    path = lambda node: F.try_element_at(F.from_json(F.try_element_at("details", node), TEXT_MAP), F.lit("path"))
    return routes.select("task_id", "account_id", F.col("r.output_node"), path(F.col("r.output_node")).alias("output_path"),
                         F.col("r.source_node"), path(F.col("r.source_node")).alias("source_path"), F.col("r.n_edges"))


def output_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Files and models that successful jobs wrote, traced to the files and models they were made from."""
    return trace_outputs(read_table(spark, root, "job_tasks").where(not_deleted() & (F.col("status") == "Success")))
