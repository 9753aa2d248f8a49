"""k-means fitted separately for every group (e.g. every uploaded file) at once.

Instead of one ``pyspark.ml`` fit per group in a driver loop, all groups are
clustered by the same few distributed jobs:

* seeding is k-means++ per group, drawn with exponential races so that each
  draw is a grouped ``min_by`` (a pre-aggregated shuffle, whatever a group's
  size): a point wins with probability proportional to its squared distance
  to the centres chosen so far;
* each Lloyd step joins the points with the (small) table of current centres,
  assigns every point to its nearest centre and averages the members with
  ``Summarizer.mean``, again pre-aggregated per task;
* several values of k are fitted side by side, sharing the seeding sequence.

The centre table is checkpointed after every step to keep plans short and to
survive lost executors. Random draws come from a hash of (seed, row id,
round), so results do not depend on partitioning.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.session import checkpoint_root

log = logging.getLogger(__name__)


def squared_distance(x: Column, c: Column) -> Column:
    """Squared Euclidean distance between two arrays of doubles of equal length."""
    return F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)


def squared_norm(x: Column) -> Column:
    """Squared Euclidean norm of an array of doubles."""
    return F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v)


def nearest(x: Column, centres: Column) -> tuple[Column, Column]:
    """(0-based index of the nearest centre, ties to the lower index; its squared distance)."""
    d = F.transform(centres, lambda c: squared_distance(x, c))
    m = F.array_min(d)
    return (F.array_position(d, m) - 1).cast("int"), m


def _broadcast_if_small(table: DataFrame, arrays: Column, limit_bytes: int) -> DataFrame:
    """``table`` with a broadcast hint when its arrays of doubles fit in ``limit_bytes``.

    The size is measured (one small aggregate), so the hint is only given
    to a table whose size is known; a larger table is shuffle-joined.
    """
    n_values = table.agg(F.sum(F.size(arrays))).first()[0] or 0
    return F.broadcast(table) if 8 * n_values <= limit_bytes else table


def _uniform(seed: int, row_id: Column, draw: int) -> Column:
    """A number in (0, 1) from a hash of (seed, row id, draw)."""
    h = F.xxhash64(F.lit(seed), row_id, F.lit(draw))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def fit_grouped_kmeans(points: DataFrame, ks: list[int], max_iter: int = 20, seed: int = 666,
                       group: str = "file_id", row_id: str = "line_id", values: str = "values",
                       tol: float = 1e-9, broadcast_limit_bytes: int = 64 << 20) -> DataFrame:
    """Fit k-means for every group and every k in ``ks``.

    ``points`` has one row per point: ``group``, a unique ``row_id`` and
    ``values`` (array<double>, one length per group). Every step reads them, so
    pass a table that is stored or checkpointed. A (group, k) is fitted
    when the group has at least k distinct points. Returns a checkpointed
    DataFrame ``(group, k, centres array<array<double>>)``.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    k_max = max(ks)
    pts = points.select(group, row_id, values).persist(StorageLevel.MEMORY_AND_DISK)
    distinct = pts.groupBy(group).agg(F.count_distinct(values).alias("_nd"))

    # Seeding: first centre uniformly, then each next one by D^2 weighting.
    seeds = pts.groupBy(group).agg(
        F.array(F.min_by(values, _uniform(seed, F.col(row_id), 0))).alias("seeds")
    ).join(distinct.where(F.col("_nd") >= min(ks)), group, "left_semi").checkpoint(eager=True)
    for draw in range(1, k_max):
        growing = _broadcast_if_small(seeds.where(F.size("seeds") == draw), F.flatten("seeds"),
                                      broadcast_limit_bytes)
        scored = pts.join(growing, group)
        d2 = F.array_min(F.transform("seeds", lambda c: squared_distance(F.col(values), c)))
        race = F.when(d2 > 0, -F.log(_uniform(seed, F.col(row_id), draw)) / d2)
        picked = scored.groupBy(group).agg(F.min_by(values, race).alias("_next"))
        grown = (seeds.join(picked, group, "left")
                 .withColumn("seeds", F.when(F.col("_next").isNotNull(),
                                             F.concat("seeds", F.array("_next"))).otherwise(F.col("seeds")))
                 .drop("_next"))
        seeds = grown.checkpoint(eager=True)
        log.info("k-means: seed %d drawn", draw + 1)

    runs = None
    for k in ks:
        run = (seeds.join(distinct.where(F.col("_nd") >= k), group, "left_semi")
               .where(F.size("seeds") >= k)
               .select(group, F.lit(k).alias("k"), F.slice("seeds", 1, k).alias("centres")))
        runs = run if runs is None else runs.unionByName(run)
    centres = runs.checkpoint(eager=True)
    # Every step joins all points to the centre table. Its size is measured
    # once (8 bytes per coordinate) and does not change between steps:
    # broadcast it when it is under the limit, else shuffle-join.
    small = _broadcast_if_small(centres, F.flatten("centres"), broadcast_limit_bytes) is not centres

    # Runs whose centres stopped moving are at a fixed point of the Lloyd
    # step: they are set aside, and later steps only touch moving runs.
    settled = []
    for step_no in range(1, max_iter + 1):
        joined = pts.join(F.broadcast(centres) if small else centres, group)
        idx, _d = nearest(F.col(values), F.col("centres"))
        members = joined.select(group, "k", idx.alias("cluster"), values)
        new = members_means(members, group, values)
        moved = centres.join(new, [group, "k"], "left").select(
            group, "k", "centres",
            F.transform(
                "centres",
                lambda c, i: F.coalesce(F.try_element_at(F.col("_new"), i.cast("int")), c),
            ).alias("_next"),
        )
        shift = F.aggregate(
            F.zip_with("centres", "_next",
                       lambda a, b: squared_distance(a, b) / (F.lit(1.0) + squared_norm(a))),
            F.lit(0.0), lambda acc, v: F.greatest(acc, v),
        )
        step = moved.select(group, "k", F.col("_next").alias("centres"), shift.alias("_shift")).checkpoint(eager=True)
        worst = step.agg(F.max("_shift")).first()[0]
        log.info("k-means step %d: largest relative centre move %s", step_no, worst)
        still = F.col("_shift") > F.lit(tol * tol)
        settled.append(step.where(~still).drop("_shift"))
        centres = step.where(still).drop("_shift")
        if worst is None or worst <= tol * tol:
            break
    for done in settled:
        centres = centres.unionByName(done)
    pts.unpersist()
    return centres


def members_means(members: DataFrame, group: str, values: str) -> DataFrame:
    """Per (group, k): map of cluster -> mean of its members' ``values``."""
    agg = members.groupBy(group, "k", "cluster").agg(Summarizer.mean(array_to_vector(values)).alias("_m"))
    return agg.groupBy(group, "k").agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", vector_to_array("_m")))).alias("_new")
    )


def assign_clusters(points: DataFrame, centres: DataFrame, group: str = "file_id",
                    values: str = "values", broadcast_limit_bytes: int = 64 << 20) -> DataFrame:
    """Each point with ``k``, its nearest ``cluster`` and squared distance ``d2``, per fitted k.

    The centre table is broadcast when its coordinates take at most
    ``broadcast_limit_bytes``; otherwise the join shuffles.
    """
    joined = points.join(_broadcast_if_small(centres, F.flatten("centres"), broadcast_limit_bytes), group)
    idx, d2 = nearest(F.col(values), F.col("centres"))
    return joined.withColumn("cluster", idx).withColumn("d2", d2).drop("centres")
