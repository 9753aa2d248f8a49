"""Multinomial logistic regression fitted for many groups at once.

Every group (here, a file) has its own model. In each step all rows meet their
group's coefficients, tasks add up loss, gradient and curvature per group, and each
group takes a damped Newton step of its own. Coefficients stay in a table with one
row per group; only the number of groups still moving reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, functions as F

from weft.session import checkpoint_root

# best: coefficients with the least loss so far; sums: loss, gradient and curvature there; start: the first loss.
_STATE = ("file_id long, best array<double>, sums array<double>, start double, damping double, "
          "trial array<double>, moving boolean")


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def loss_sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Loss, gradient and second derivatives of a group's rows, as one flat array."""
    p = softmax(x @ weights.T)
    loss = -np.log(np.maximum(p[np.arange(len(y)), y], 1e-300)).sum()
    gradient = (p - np.eye(len(weights))[y]).T @ x
    curvature = np.einsum("nk,kl,ni,nj->kilj", p, np.eye(len(weights)), x, x, optimize=True) - np.einsum(
        "nk,nl,ni,nj->kilj", p, p, x, x, optimize=True)
    return np.concatenate([[loss], gradient.ravel(), curvature.ravel()])


def _newton_step(row: dict, least_gain: float) -> dict:
    """Take or reject a group's trial coefficients and propose the next ones."""
    new, old = np.asarray(row["new"]), row["sums"]
    start = new[0] if old is None else row["start"]
    if old is None or new[0] <= old[0]:
        moving = old is None or old[0] - new[0] > least_gain * start
        best, sums, damping = row["trial"], new, row["damping"] / 10
    else:
        best, sums, damping = row["best"], old, row["damping"] * 10
        moving = damping < 1e9
    size = len(best)
    gradient, curvature = sums[1:size + 1], np.array(sums[size + 1:]).reshape(size, size)
    scale = np.diag(curvature)
    damped = curvature + np.diag(damping * scale + 1e-9 * max(scale.max(), 1e-9))
    trial = np.asarray(best) - np.linalg.solve(damped, gradient)
    return {"file_id": row["file_id"], "best": best, "sums": sums, "start": start, "damping": damping,
            "trial": trial, "moving": bool(moving)}


def fit_grouped_logistic(rows: DataFrame, classes: int, max_iter: int = 100, least_gain: float = 1e-6) -> DataFrame:
    """Coefficients (``weights``, class by class) of one model per ``file_id``, without intercept or penalty.

    ``rows`` has file_id, label (0 to classes - 1) and features, of equal width within
    a file. A file stops when a step lowers its loss by less than ``least_gain`` of the
    loss at the start. A file's second derivatives, the square of classes times width,
    must fit in a row.
    """
    checkpoint_root(rows.sparkSession)
    zeros = F.array_repeat(F.lit(0.0), F.lit(classes) * F.max(F.size("features")))
    state = rows.groupBy("file_id").agg(zeros.alias("trial")).select(
        "file_id", F.lit(None).cast("array<double>").alias("best"), F.lit(None).cast("array<double>").alias("sums"),
        F.lit(None).cast("double").alias("start"), F.lit(1e-3).alias("damping"), "trial", F.lit(True).alias("moving")).checkpoint()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, label = batch.column("file_id").to_numpy(), batch.column("label").to_numpy().astype(int)
            features, trial = batch.column("features"), batch.column("trial")
            found, sums = np.unique(ids), []
            for one in found:
                at = np.flatnonzero(ids == one)
                x = features.take(pa.array(at)).flatten().to_numpy().reshape(len(at), -1)
                sums.append(loss_sums(x, label[at], trial[int(at[0])].values.to_numpy().reshape(classes, -1)))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums, pa.list_(pa.float64()))], ["file_id", "sums"])

    def step(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([_newton_step(row, least_gain) for row in frame.to_dict("records")],
                               columns=["file_id", "best", "sums", "start", "damping", "trial", "moving"])

    for _ in range(max_iter):
        moving = state.where("moving")
        parts = rows.join(moving.select("file_id", "trial"), "file_id").select(
            "file_id", "label", "features", "trial").mapInArrow(add_up, "file_id long, sums array<double>")
        sums = parts.groupBy("file_id").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("new"))
        state = state.where("not moving").unionByName(moving.join(sums, "file_id").mapInPandas(step, _STATE)).checkpoint()
        if state.where("moving").isEmpty():
            break
    return state.select("file_id", F.col("best").alias("weights"))


def predicted_class(features: str, weights: str, classes: int) -> F.Column:
    """Class with the highest score; the first one of equals."""
    width = F.size(features)
    scores = F.transform(F.sequence(F.lit(0), F.lit(classes - 1)), lambda k: F.aggregate(
        F.zip_with(features, F.slice(weights, k * width + 1, width), lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b))
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("double")
