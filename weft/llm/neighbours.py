"""Approximate nearest neighbours by inner product, on a graph built by NN-descent.

Equal vectors are one node. Near nodes share a shard of bounded size, and every
shard gets a graph linking each node to its closest ones: starting from neighbours
along random directions, joins of the graph with itself propose the neighbours of
neighbours, of which each node keeps the best, until few change. A query goes to the
shards that can hold its nearest vectors and walks their graphs greedily from a few
spread nodes, always going on from the best nodes found; the results are merged. The
queries of a shard are dealt into blocks of a fixed size, so a task holds one shard
and one block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window, functions as F

from weft.llm.cells import in_blocks, matrix, near_cells
from weft.llm.components import stored

SHARD_NODES = 1 << 12
# Queries that one task searches a shard for, about.
BLOCK_QUERIES = 1 << 15
_EDGES = "shard long, a int, b int, fresh boolean"


def _level(vectors: np.ndarray) -> np.ndarray:
    """Add a component that makes all vectors equally long, so that long ones do not attract every link."""
    squares = (vectors ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def _edges(shard: int, a: np.ndarray, b: np.ndarray, fresh: np.ndarray) -> pa.Table:
    return pa.table([pa.array(np.full(len(a), shard), pa.int64()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                     pa.array(fresh, pa.bool_())], ["shard", "a", "b", "fresh"])


def _best(a: np.ndarray, b: np.ndarray, known: np.ndarray, vectors: np.ndarray, links: int) -> tuple[np.ndarray, ...]:
    """The closest distinct partners of each node, and which of them it did not have before."""
    pairs, first = np.unique((a.astype(np.int64) * len(vectors) + b) * 2 + ~known, return_index=True)
    kept = np.diff(pairs // 2, prepend=-1) != 0
    a, b, known = a[first[kept]], b[first[kept]], known[first[kept]]
    score = np.concatenate([np.einsum("ij,ij->i", vectors[a[i:i + 65536]], vectors[b[i:i + 65536]])
                            for i in range(0, len(a), 65536)] or [np.zeros(0, np.float32)])
    order = np.lexsort((-score, a))
    a, b, known = a[order], b[order], known[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    kept = place < links
    return a[kept], b[kept], ~known[kept]


def _first_graph(links: int, directions: int = 3, block: int = 64):
    def build(key: tuple, nodes: pa.Table) -> pa.Table:
        vectors = _level(matrix(nodes["vector"]))[np.argsort(nodes["i"].to_numpy())]
        draws = np.random.default_rng(2)
        left, right = [], []
        for direction in draws.normal(size=(directions, vectors.shape[1])):
            order = np.argsort(vectors @ direction.astype(np.float32))
            for i in range(0, len(order), block):
                near = order[i:i + block]
                left.append(np.repeat(near, len(near)))
                right.append(np.tile(near, len(near)))
        left, right = np.concatenate(left), np.concatenate(right)
        other = left != right
        left, right = left[other], right[other]
        return _edges(key[0].as_py(), *_best(left, right, np.zeros(len(left), bool), vectors, links))

    return build


def _better_graph(links: int):
    def improve(key: tuple, pairs: pa.Table, nodes: pa.Table) -> pa.Table:
        vectors = _level(matrix(nodes["vector"]))[np.argsort(nodes["i"].to_numpy())]
        a, b, known = (pairs[c].to_numpy() for c in ("a", "b", "known"))
        return _edges(key[0].as_py(), *_best(a, b, known, vectors, links))

    return improve


def neighbour_graph(nodes: DataFrame, links: int = 16, rounds: int = 3, enough: float = 0.02) -> DataFrame:
    """Links (shard, a, b) from each node to its closest ones in its shard.

    ``nodes`` has shard, i (numbered from 0 in each shard) and vector. Every round
    joins the graph with itself: two neighbours of one node are proposed to each
    other, and a neighbour's neighbour to the node, if one of the two links is new.
    It ends when fewer than ``enough`` of the links changed.
    """
    vectors = nodes.select("shard", "i", "vector")
    graph = stored(vectors.groupBy("shard").applyInArrow(_first_graph(links), _EDGES), "graph")
    for _ in range(rounds):
        x, y = graph.alias("x"), graph.alias("y")
        fresh = F.col("x.fresh") | F.col("y.fresh")
        beside = x.join(y, (F.col("x.shard") == F.col("y.shard")) & (F.col("x.a") == F.col("y.a"))
                        & (F.col("x.b") != F.col("y.b")) & fresh).select("x.shard", "x.b", "y.b")
        beyond = x.join(y, (F.col("x.shard") == F.col("y.shard")) & (F.col("x.b") == F.col("y.a"))
                        & (F.col("x.a") != F.col("y.b")) & fresh).select("x.shard", "x.a", "y.b")
        proposed = beside.union(beyond).toDF("shard", "a", "b").withColumn("known", F.lit(False))
        proposed = proposed.union(graph.select("shard", "a", "b", F.lit(True)))
        graph = stored(proposed.groupBy("shard").cogroup(vectors.groupBy("shard"))
                       .applyInArrow(_better_graph(links), _EDGES), "graph")
        if (graph.agg(F.avg(F.col("fresh").cast("double"))).first()[0] or 0) <= enough:
            break
    return graph.select("shard", "a", "b")


def greedy_search(vectors: np.ndarray, adjacent: np.ndarray, queries: np.ndarray, found: int, beam: int,
                  step: int = 8, entries: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """For all queries at once, walk from the best nodes of the beam until none is left to go on from.

    ``adjacent`` holds each node's neighbours, filled up with the node itself.
    Returns the ``found`` best nodes of each query and their inner products; places
    that no node is left for have a product of minus infinity.
    """
    n, rows = len(vectors), np.arange(len(queries))[:, None]
    start = np.random.default_rng(4).permutation(n)[:max(entries, min(n, found))]
    seen = np.zeros((len(queries), n), bool)
    seen[:, start] = True
    node = np.tile(start, (len(queries), 1))
    score = queries @ vectors[start].T
    done = np.zeros(node.shape, bool)
    while True:
        keep = np.argsort(-score, axis=1, kind="stable")[:, :beam]
        node, score, done = node[rows, keep], score[rows, keep], done[rows, keep]
        ahead = np.argsort(done | np.isneginf(score), axis=1, kind="stable")[:, :step]
        going = ~done[rows, ahead] & np.isfinite(score[rows, ahead])
        if not going.any():
            return node[:, :found], score[:, :found]
        done[rows, ahead] = True
        new = np.sort(adjacent[node[rows, ahead]].reshape(len(queries), -1), axis=1)
        fresh = ~seen[rows, new] & np.repeat(going.any(axis=1)[:, None], new.shape[1], axis=1)
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        seen[rows, new] = True
        value = np.full(new.shape, -np.inf, np.float32)
        at, which = np.nonzero(fresh)
        value[at, which] = np.einsum("ij,ij->i", queries[at], vectors[new[at, which]])
        node, score = np.hstack([node, new]), np.hstack([score, value])
        done = np.hstack([done, ~fresh])


def _search_shard(found: int, beam: int):
    def search(key: tuple, nodes: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(nodes) or not len(queries):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())],
                            ["asked", "node", "score"])
        order = np.argsort(nodes["i"].to_numpy())
        exact, number = matrix(nodes["vector"], np.float64)[order], nodes["node"].to_numpy()[order]
        vectors = exact.astype(np.float32)
        links = nodes["links"].combine_chunks().take(pa.array(order))
        count = pa.compute.fill_null(pa.compute.list_value_length(links), 0).to_numpy()
        adjacent = np.tile(np.arange(len(order))[:, None], (1, max(count.max(), 1)))
        adjacent[np.arange(adjacent.shape[1]) < count[:, None]] = links.flatten().to_numpy()
        asked, wanted = queries["asked"].to_numpy(), matrix(queries["vector"], np.float64)
        out = []
        for i in range(0, len(asked), 256):
            some = wanted[i:i + 256]
            near, rough = greedy_search(vectors, adjacent, some.astype(np.float32), found, beam)
            scores, real = np.einsum("ij,ikj->ik", some, exact[near]), ~np.isneginf(rough)
            out.append((np.repeat(asked[i:i + 256], real.sum(axis=1)), number[near][real], scores[real]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out)], ["asked", "node", "score"])

    return search


def nearest_neighbours(rows: DataFrame, is_query: Callable[[Column], Column], id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 20, links: int = 16, beam: int = 200, block_queries: int = BLOCK_QUERIES,
                       shard_nodes: int = SHARD_NODES) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query, itself excepted.

    ``is_query`` turns the id column into a condition that picks the queries among the
    rows; all rows are searched. Returns query_id, rank (from 1), ``id_col`` and score, the inner
    product in double precision; ties go to the smaller id.

    Null, empty and zero vectors, vectors with null or non-finite components or of
    another length than most, and rows without an id take no part. A repeated id
    counts as one row for each different vector. Fewer candidates than ``k`` are all
    returned; no rows give no rows. Other columns are not read.
    """
    clean = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        "id is not null and size(vector) > 0 and forall(vector, v -> v is not null and abs(v) < double('inf'))"
        " and exists(vector, v -> v <> 0)")
    length = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    clean = clean.where(F.size("vector") == (length.n if length else 0))

    # Equal vectors: the k + 1 smallest ids can be results, the smallest stands for all.
    same = Window.partitionBy("vector").orderBy("id")
    members = stored(clean.distinct().withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)
                     .withColumn("node", F.first("id").over(same)), "members")
    found = members.where("nth = 1").select("node", "vector")
    queries = clean.where(is_query(F.col("id"))).distinct().join(found, "vector")
    asked = stored(queries.select(F.col("node").alias("asked"), "vector").distinct()
                   .withColumn("query", F.xxhash64("asked", "vector")), "queries")
    dealt, visits = near_cells(found, asked.select("query", "vector"), k + 1, shard_nodes)
    number = F.row_number().over(Window.partitionBy("shard").orderBy("node", "vector")) - 1
    nodes = stored(dealt.withColumn("i", number), "nodes")
    graph = neighbour_graph(nodes, links)
    linked = nodes.join(graph.groupBy("shard", F.col("a").alias("i")).agg(F.collect_list("b").alias("links")),
                        ["shard", "i"], "left")

    near = in_blocks(visits.join(asked, "query"), "shard", "query", linked, block_queries, _search_shard(k + 1, beam),
                     "asked long, node long, score double")

    def top(df: DataFrame, by: str, n: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "id"))
        return df.withColumn("rank", rank).where(F.col("rank") <= n)

    best = top(near.withColumnRenamed("node", "id"), "asked", k + 1).select("asked", F.col("id").alias("node"), "score")
    best = top(best.join(members.select("node", "id"), "node"), "asked", k + 1).select("asked", "id", "score")
    results = queries.select(F.col("id").alias("query_id"), F.col("node").alias("asked")).join(best, "asked")
    return top(results.where("query_id <> id"), "query_id", k).select("query_id", "rank", F.col("id").alias(id_col), "score")
