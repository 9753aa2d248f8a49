"""Toxicity of texts by logistic regression on word combinations.

A text is the set of its words, word beginnings, neighbouring word pairs and
pairs with one word between, hashed to ``2 ** SPACE_BITS`` features. Weights are
learned by FTRL-proximal: every weight has its own learning rate, and the L1
penalty keeps a weight at exactly zero until there is enough evidence for it. The
few that remain go to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from weft.llm.words import IS_LETTER, hash_spans, mix, small_batches, split_words, text_bytes

SPACE_BITS = 20
_STEM_BYTES = 6


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts, repeats included, and the number of the text of each."""
    data, offsets = text_bytes(pa.compute.utf8_lower(texts))
    starts, ends, docs = split_words(data, offsets, IS_LETTER)
    row = np.repeat(np.arange(len(texts)), np.diff(docs))
    words = hash_spans(data, starts, ends)
    stems = hash_spans(data, starts, np.minimum(ends, starts + _STEM_BYTES))
    found, rows = [words, stems + np.uint64(1)], [row, row]
    for gap in (1, 2):
        same = row[:-gap] == row[gap:]
        found.append(mix(words[:-gap] + np.uint64(gap))[same] + words[gap:][same])
        rows.append(row[:-gap][same])
    return (mix(np.concatenate(found)) >> np.uint64(64 - SPACE_BITS)).astype(np.int64), np.concatenate(rows)


@dataclass(frozen=True)
class ToxicityModel:
    """The features with a weight other than zero."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """Add ``score_col``, the probability that a text is toxic, from 0 to 1.

        Null and empty texts score what a text without known features does. Whole
        texts count, and rows are scored alone, so repeated rows score the same.
        An existing column of that name is replaced.
        """
        features, weights, bias = self.features, self.weights, self.bias

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.zeros(1 << SPACE_BITS, np.float32)
            table[features] = weights
            for batch in small_batches(batches, "text"):
                found, row = text_features(batch.column("text"))
                known = table[found] != 0
                once = np.unique((row[known] << SPACE_BITS) + found[known])
                total = np.bincount(once >> SPACE_BITS, table[once & ((1 << SPACE_BITS) - 1)], len(batch))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(1 / (1 + np.exp(-np.clip(total + bias, -50, 50))))], ["row", "score"])

        kept = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                           F.col(text_col).cast("string").alias("text"))
        scored = kept.mapInArrow(score, kept.select("row", F.lit(0.0).alias("score")).schema)
        return scored.select(*(F.col(f"row.`{c}`") for c in docs.columns if c != score_col),
                             F.col("score").alias(score_col))


def fit_toxicity(examples: DataFrame, passes: int = 6, alpha: float = 2.0, beta: float = 1.0,
                 l1: float = 8.0, l2: float = 0.1) -> ToxicityModel:
    """Learn from ``examples`` (text and label 0 or 1), a sample whose size the caller bounds.

    Tasks hash the texts; their distinct features come to the driver, about ten
    bytes for each word of the sample. No examples give a model that scores 0.5.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found, row = text_features(batch.column("text"))
            once = np.unique((row << SPACE_BITS) + found)
            ends = np.append(0, np.cumsum(np.bincount(once >> SPACE_BITS, minlength=len(batch))))
            own = (once & ((1 << SPACE_BITS) - 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own)), batch.column("label")],
                ["features", "label"])

    table = examples.select("text", "label").mapInArrow(hashed, "features array<int>, label double").toArrow()
    labels = table["label"].to_numpy()
    rows = [x.values.to_numpy() for chunk in table["features"].chunks for x in chunk]
    weight_of, squares = np.zeros(1 << SPACE_BITS), np.zeros(1 << SPACE_BITS)
    # Features of one or two examples say nothing about others.
    frequent = np.bincount(np.concatenate(rows), minlength=1 << SPACE_BITS) > 2 if rows else None
    rows = [x[frequent[x]] for x in rows]
    share = labels.mean() if rows else 0.5
    bias, bias_squares = np.log((share + 1e-3) / (1 - share + 1e-3)), 1.0
    order = np.random.default_rng(3)
    # Rows arrive in any order; sorting by content makes the result repeatable.
    turn = sorted(range(len(rows)), key=lambda i: (len(rows[i]), rows[i][:8].tolist(), labels[i]))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for _ in range(passes):
        for i in order.permutation(turn):
            x = rows[i]
            z, n = weight_of[x], squares[x]
            w = weights(z, n)
            slope = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -50, 50))) - labels[i]
            grown = n + slope * slope
            weight_of[x] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / alpha * w
            squares[x] = grown
            bias_squares += slope * slope
            bias -= 0.5 * slope / np.sqrt(bias_squares)
    final = weights(weight_of, squares)
    kept = np.flatnonzero(final)
    return ToxicityModel(kept, final[kept].astype(np.float32), float(bias))
