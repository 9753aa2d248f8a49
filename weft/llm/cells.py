"""Cells of near vectors, and the few cells in which each query finds its nearest ones.

A cell that holds too many vectors is divided around centres fitted to a sample of
it, level by level, so no model grows with the table. Queries go down the same
levels, to the cells whose centres are closest. How many cells they need depends on
the vectors: a few where these form groups, most of them where they point anywhere.
It is measured at each level, on a sample of the queries and their exact neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from weft.llm.components import stored

# Most cells that a cell is divided into at one level, and sampled vectors for each.
DIVISIONS = 64
SAMPLED = 64
# Queries whose exact neighbours show how many cells to search, and the share of these to reach at each level.
MEASURED = 128
REACHED = 0.98
# Rows that one task compares with the centres of a cell, about.
BLOCK_ROWS = 1 << 17
# Numbers kept free for the parts of one cell.
_PARTS = 1 << 26


def matrix(column: pa.ChunkedArray, kind: type = np.float32) -> np.ndarray:
    """A list column whose rows are equally long, as a matrix."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def in_blocks(rows: DataFrame, by: str, key: str, whole: DataFrame, size: int, run: Callable, schema: str) -> DataFrame:
    """``run(key, whole, rows)`` for each value of ``by``, with its ``rows`` dealt by ``key`` into blocks of about ``size``."""
    blocks = rows.groupBy(by).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    dealt = rows.join(blocks, by).withColumn("block", F.pmod(F.xxhash64(key), "blocks").cast("int")).drop("blocks")
    copies = whole.join(blocks, by).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    return copies.groupBy(by, "block").cogroup(dealt.groupBy(by, "block")).applyInArrow(run, schema)


def _on_sphere(vectors: np.ndarray, longest: float, asks: bool) -> np.ndarray:
    """Give all vectors one length, so that the closest to a query has the largest inner product with it.

    Vectors get a further component for what they lack; in queries it is 0, and they are stretched.
    """
    squares = (vectors ** 2).sum(axis=1)
    if asks:
        return np.column_stack([vectors * (longest / np.sqrt(squares))[:, None], np.zeros(len(vectors))])
    return np.column_stack([vectors, np.sqrt(np.maximum(longest ** 2 - squares, 0))])


def _closeness(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Larger for closer centres."""
    return points @ centres.T - (centres ** 2).sum(axis=1) / 2


def _centres(size: int, longest: float, steps: int = 10) -> Callable:
    def fit(key: tuple, sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("node")
        points, n = _on_sphere(matrix(sample["vector"], np.float64), longest, False), sample["n"][0].as_py()
        count = 1 if n <= size else min(DIVISIONS, math.ceil(1.5 * n / size), len(points))
        centres = points[np.random.default_rng(6).permutation(len(points))[:count]]
        for _ in range(steps):
            at = _closeness(points, centres).argmax(axis=1)
            held = np.bincount(at, minlength=count)
            sums = np.zeros_like(centres)
            np.add.at(sums, at, points)
            centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
        cell = key[0].as_py()
        return pa.table([pa.array([cell] * count, pa.int64()), pa.array(range(cell * DIVISIONS, cell * DIVISIONS + count), pa.int64()),
                         pa.array(centres.tolist(), pa.list_(pa.float64()))], ["cell", "inner", "centre"])

    return fit


def _closest_centre(longest: float) -> Callable:
    def choose(key: tuple, centres: pa.Table, nodes: pa.Table) -> pa.Table:
        around, inner = matrix(centres["centre"], np.float64), centres["inner"].to_numpy()
        points = _on_sphere(matrix(nodes["vector"], np.float64), longest, False) if len(nodes) else np.zeros((0, around.shape[1]))
        cell = inner[_closeness(points, around).argmax(axis=1)]
        return pa.table([nodes["node"], nodes["vector"], pa.array(cell, pa.int64())], ["node", "vector", "cell"])

    return choose


def _all_centres(longest: float) -> Callable:
    def rate(key: tuple, centres: pa.Table, asked: pa.Table) -> pa.Table:
        around, inner = matrix(centres["centre"], np.float64), centres["inner"].to_numpy()
        points = _on_sphere(matrix(asked["vector"], np.float64), longest, True) if len(asked) else np.zeros((0, around.shape[1]))
        return pa.table([pa.array(np.repeat(asked["query"].to_numpy(), len(inner)), pa.int64()), pa.array(np.tile(inner, len(asked)), pa.int64()),
                         pa.array(_closeness(points, around).ravel(), pa.float64())], ["query", "cell", "near"])

    return rate


def _exact_neighbours(nodes: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` nodes with the largest inner products for some of the queries, from one pass over all nodes."""
    some = asked.orderBy(F.xxhash64("query"), "query").limit(MEASURED).collect()
    number, wanted = np.array([r["query"] for r in some], np.int64), np.array([r["vector"] for r in some])

    def best(batches):
        node, score = np.zeros((len(number), 0), np.int64), np.zeros((len(number), 0))
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if not len(rows):
                continue
            score = np.hstack([score, wanted @ matrix(rows["vector"], np.float64).T])
            node = np.hstack([node, np.tile(rows["node"].to_numpy(), (len(number), 1))])
            first = np.argsort(-score, axis=1)[:, :k]
            node, score = np.take_along_axis(node, first, 1), np.take_along_axis(score, first, 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(number, node.shape[1])), pa.array(node.ravel()), pa.array(score.ravel())],
                                         ["query", "node", "score"])

    found = nodes.select("node", "vector").mapInArrow(best, "query long, node long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "node")


def near_cells(nodes: DataFrame, asked: DataFrame, k: int, size: int) -> tuple[DataFrame, DataFrame]:
    """Deal ``nodes`` (node, vector) into shards of near vectors, and find the shards that each query needs.

    ``asked`` has query, a number of its own for each row, and vector. Returns the nodes with their shard, and
    pairs (query, shard). A shard has about ``size`` nodes or fewer. Vectors that no centres tell apart are
    dealt by number into shards that are all searched. Up to ``size`` nodes are one shard. No nodes or no
    queries give no pairs.
    """
    total = nodes.count()
    levels = math.ceil(math.log(max(total / size, 1), DIVISIONS))
    nodes, visits = nodes.withColumn("cell", F.lit(0).cast("long")), asked.select("query", F.lit(0).cast("long").alias("cell"))
    if levels and not asked.isEmpty():
        squares = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)
        longest = math.sqrt(nodes.agg(F.max(squares)).first()[0])
        exact = stored(_exact_neighbours(nodes, asked, k), "exact")
        for _ in range(levels):
            held = nodes.groupBy("cell").agg(F.count("*").alias("n"))
            drawn = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) * F.col("n") < SAMPLED * DIVISIONS * float(1 << 30)
            centres = stored(nodes.join(held, "cell").where(drawn).groupBy("cell")
                             .applyInArrow(_centres(size, longest), "cell long, inner long, centre array<double>"), "centres")
            nodes = stored(in_blocks(nodes, "cell", "vector", centres, BLOCK_ROWS, _closest_centre(longest),
                                     "node long, vector array<double>, cell long"), "cells")
            rated = in_blocks(visits.join(asked, "query"), "cell", "query", centres, BLOCK_ROWS, _all_centres(longest),
                              "query long, cell long, near double")
            order = Window.partitionBy("query").orderBy(F.desc("near"), "cell")
            rated = stored(rated.select("query", "cell", F.row_number().over(order).alias("place")), "rated")
            places = sorted(r.place for r in exact.join(nodes, "node").join(rated, ["query", "cell"]).select("place").collect())
            visits = rated.where(F.col("place") <= places[math.ceil(REACHED * len(places)) - 1]).select("query", "cell")
    parts = nodes.groupBy("cell").agg(F.ceil(F.count("*") / size).alias("parts"))
    shard = F.col("cell") * _PARTS
    dealt = nodes.join(parts, "cell").select("node", "vector", (shard + F.pmod(F.xxhash64("vector"), "parts")).alias("shard"))
    every = F.explode(F.sequence(shard, shard + F.col("parts") - 1))
    return dealt, visits.join(parts, "cell").select("query", every.alias("shard"))
