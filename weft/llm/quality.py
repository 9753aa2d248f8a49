"""Quality of texts by a factorisation machine.

A text has three kinds of features: its hashed words, weighted by their share of
the text; structure statistics (letters, capitals, signs, repeated words, line and
word lengths); and its sizes. Statistics are cut into bins. Every feature has a
weight and a short vector, and the product of two vectors weighs the pair, so
combinations such as many signs in a short text count. The sum over all pairs is
half the square of the vectors' sum less the sum of their squares, which takes time
in proportion to the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from weft.llm.words import IS_WORD, LOWER, hash_spans, mix, small_batches, split_words, text_bytes

WORD_BITS = 14
BINS = 12
_MASK = (1 << WORD_BITS) - 1
_SIGN = np.array([b < 128 and b > 32 and not chr(b).isalnum() for b in range(256)])
_CLASSES = (
    np.array([97 <= b < 123 for b in range(256)]), np.array([65 <= b < 91 for b in range(256)]),
    np.array([48 <= b < 58 for b in range(256)]), _SIGN, np.array([b >= 128 for b in range(256)]),
    np.array([b == 10 for b in range(256)]), np.array([chr(b) in ".,;:!?'\"()-" for b in range(256)]))
STATISTICS = len(_CLASSES) + 8


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    return np.diff(np.append(0.0, np.cumsum(values, dtype=np.float64))[first])


def text_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Statistics of each text (one row each); then text, bucket and share of each of its words."""
    data, offsets = text_bytes(texts)
    starts, ends, docs = split_words(data, offsets)
    words = hash_spans(LOWER[data], starts, ends)
    row = np.repeat(np.arange(len(texts)), np.diff(docs))
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(docs), 1)
    once, times = np.unique((row << WORD_BITS) + (mix(words) >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                            return_counts=True)
    owner = once >> WORD_BITS
    found = [_sums(kind[data], offsets) / size for kind in _CLASSES]
    for gap in (1, 2):
        again = np.zeros(len(words), bool)
        again[gap:] = (words[gap:] == words[:-gap]) & (row[gap:] == row[:-gap])
        found.append(_sums(again, docs) / count)
    length = ends - starts
    found += [
        _sums(length, docs) / count,
        _sums(length == 1, docs) / count,
        _sums(_SIGN[data[ends - 1]], docs) / count,
        np.bincount(owner, minlength=len(texts)) / count,
        np.log1p(np.diff(docs)),
        np.log1p(np.diff(offsets) / (1 + _sums(data == 10, offsets))),
    ]
    return np.column_stack(found), owner, once & _MASK, times / count[owner]


@dataclass(frozen=True)
class QualityModel:
    """Bin edges of the statistics, and bias, weight and vector of every feature."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw_scores(self, statistics: np.ndarray, owner: np.ndarray, bucket: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Log-odds of texts, in time linear in their features."""
        rows, features, values = _features(self.edges, statistics, owner, bucket, share)
        n = len(statistics)
        total = self.bias + np.bincount(rows, self.weights[features] * values, n)
        for vector in self.vectors.T:
            part = vector[features] * values
            total += 0.5 * (np.bincount(rows, part, n) ** 2 - np.bincount(rows, part * part, n))
        return total

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """Add ``score_col``, the probability of label 1, from 0 to 1.

        Null and empty texts are scored as texts without words. Texts are read whole
        and scored alone, so repeated rows score the same. An existing column of that
        name is replaced.
        """
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                total = shared.value.raw_scores(*text_statistics(batch.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))], ["row", "score"])

        kept = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                           F.col(text_col).cast("string").alias("text"))
        scored = kept.mapInArrow(score, kept.select("row", F.lit(0.0).alias("score")).schema)
        return scored.select(*(F.col(f"row.`{c}`") for c in docs.columns if c != score_col),
                             F.col("score").alias(score_col))


def _features(edges: np.ndarray, statistics: np.ndarray, owner: np.ndarray, bucket: np.ndarray,
              share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, number and value of every feature: words first, then one bin for each statistic."""
    n = len(statistics)
    bins = [(1 << WORD_BITS) + i * BINS + np.searchsorted(edges[i], statistics[:, i], side="right")
            for i in range(STATISTICS)]
    return (np.concatenate([owner, np.tile(np.arange(n), STATISTICS)]), np.concatenate([bucket, *bins]),
            np.concatenate([share, np.full(n * STATISTICS, 1 / np.sqrt(STATISTICS))]))


def fit_quality(examples: DataFrame, rank: int = 4, passes: int = 12, rate: float = 0.05,
                penalty: float = 1e-4, batch_rows: int = 64) -> QualityModel:
    """Learn from ``examples`` (text and label 0 or 1), a sample whose size the caller bounds.

    Tasks compute the features; they come to the driver, about ten bytes for each
    different word of a text. No examples give a model that scores 0.5.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            statistics, owner, bucket, share = text_statistics(batch.column("text"))
            ends = pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=len(batch)))), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(statistics.tolist(), pa.list_(pa.float64())),
                 pa.ListArray.from_arrays(ends, pa.array(bucket, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(share, pa.float32())), batch.column("label")],
                ["statistics", "buckets", "shares", "label"])

    table = examples.select("text", "label").mapInArrow(
        measured, "statistics array<double>, buckets array<int>, shares array<float>, label double").toArrow()
    width = (1 << WORD_BITS) + STATISTICS * BINS
    draws = np.random.default_rng(7)
    weights, vectors = np.zeros(width), draws.normal(0, 0.05, (width, rank))
    if not len(table):
        return QualityModel(np.zeros((STATISTICS, BINS - 1)), 0.0, weights, np.zeros_like(vectors))
    labels = table["label"].to_numpy()
    statistics = np.array(table["statistics"].to_pylist())
    # Rows arrive in any order; sorting by content makes the result repeatable.
    order = np.lexsort([*statistics.T, labels])
    edges = np.quantile(statistics, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    words = [(b.values.to_numpy(), s.values.to_numpy()) for bs, ss in zip(table["buckets"].chunks, table["shares"].chunks)
             for b, s in zip(bs, ss)]
    share = labels.mean()
    bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    weight_squares, vector_squares = np.full(width, 1e-6), np.full((width, rank), 1e-6)
    for _ in range(passes):
        turn = draws.permutation(order)
        for some in np.split(turn, range(batch_rows, len(turn), batch_rows)):
            owner = np.repeat(np.arange(len(some)), [len(words[i][0]) for i in some])
            rows, features, values = _features(edges, statistics[some], owner, np.concatenate([words[i][0] for i in some]),
                                               np.concatenate([words[i][1] for i in some]))
            parts = vectors[features] * values[:, None]
            sums = np.column_stack([np.bincount(rows, p, len(some)) for p in parts.T])
            total = bias + np.bincount(rows, weights[features] * values, len(some)) + 0.5 * (
                (sums ** 2).sum(axis=1) - np.bincount(rows, (parts ** 2).sum(axis=1), len(some)))
            slope = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - labels[some]) / len(some)
            bias -= rate * slope.sum()
            used, place = np.unique(features, return_inverse=True)
            pull = slope[rows] * values
            change = np.bincount(place, pull) + penalty * weights[used]
            weight_squares[used] += change ** 2
            weights[used] -= rate * change / np.sqrt(weight_squares[used])
            each = pull[:, None] * (sums[rows] - parts)
            change = np.column_stack([np.bincount(place, e) for e in each.T]) + penalty * vectors[used]
            vector_squares[used] += change ** 2
            vectors[used] -= rate * change / np.sqrt(vector_squares[used])
    return QualityModel(edges, bias, weights, vectors)
