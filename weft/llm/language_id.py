"""Language of texts by prediction by partial matching.

For each language a context tree holds how often each byte followed the bytes
before it, up to three of them. A byte costs minus the log of its probability after
the longest context seen; if it never followed that context, an escape is paid and
the next shorter context asked. The language under which a whole text has the
shortest code wins. ASCII capitals are lowered, and everything that is neither an
ASCII letter nor part of a longer character counts as one gap.

The counts stay in a table that grows with the examples. Texts are scored in as many
passes as it takes for a task to hold only a part of fixed size: the contexts that end
in some range of two bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from weft.llm.components import stored
from weft.llm.words import small_batches, text_bytes

# Gap, 26 letters, and the 128 bytes of longer characters.
SYMBOLS = 155
# Contexts times languages that a part of the model holds, about.
PART_CONTEXTS = 1 << 17
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every symbol of every text, that symbol and the three before it as one number, and where texts start."""
    data, offsets = text_bytes(texts)
    symbol = _SYMBOL[data]
    start = np.zeros(len(data), bool)
    start[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    keep = symbol > 0
    keep[1:] |= symbol[:-1] > 0
    keep |= start
    first = np.append(0, np.cumsum(keep))[offsets]
    symbol = symbol[keep]
    # Texts are parted by three gaps, so that no context reaches into the text before.
    place = np.arange(len(symbol)) + 3 * np.repeat(np.arange(1, len(first)), np.diff(first))
    padded = np.zeros(len(symbol) + 3 * len(first), np.int64)
    padded[place] = symbol
    run = padded[place]
    for back, weight in ((1, SYMBOLS), (2, SYMBOLS ** 2), (3, SYMBOLS ** 3)):
        run = run + padded[place - back] * weight
    return run, first


@dataclass(frozen=True)
class LanguageModel:
    """How often each run of four bytes stands in each language; frozen when fitted.

    ``counts`` has lang, run, n and ends, the two bytes before the last as one number.
    ``short`` holds language, run and n of the last two bytes alone. Part i of the
    model has the contexts whose ends are from ``cuts[i]`` on and below ``cuts[i + 1]``.
    """

    languages: list[str]
    counts: DataFrame
    short: tuple[np.ndarray, np.ndarray, np.ndarray]
    cuts: list[int]

    def predict(self, docs: DataFrame, text_col: str = "text", language_col: str = "lang_pred",
                score_col: str = "score") -> DataFrame:
        """Add the language whose code for the text is shortest, and its probability from 0 to 1.

        Null texts, and texts without any letter, are ``und`` with a score of 0. Of
        equally good languages the first in alphabetical order wins. Texts are read
        whole and judged alone. Existing columns of the same names are replaced.
        """
        kept = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                           F.col(text_col).cast("string").alias("text"))
        scored = kept.withColumn("bits", F.array().cast("array<double>"))
        parts = list(zip(self.cuts, self.cuts[1:]))
        for low, high in parts[:-1]:
            scored = stored(scored.mapInArrow(self._add_bits(low, high), scored.schema), "bits")
        found = scored.mapInArrow(self._choose(*parts[-1]),
                                  kept.select("row", F.lit("").alias("lang"), F.lit(0.0).alias("score")).schema)
        return found.select(*(F.col(f"row.`{c}`") for c in docs.columns if c not in (language_col, score_col)),
                            F.col("lang").alias(language_col), F.col("score").alias(score_col))

    def _bits(self, low: int, high: int):
        """Code lengths of texts by language: those so far and those of one part's contexts."""
        part = self.counts.where((F.col("ends") >= low) & (F.col("ends") < high)).select("lang", "run", "n").toArrow()
        long = _numbers(part["lang"], self.languages), part["run"].to_numpy(), part["n"].to_numpy()
        shared = self.counts.sparkSession.sparkContext.broadcast(_freeze(len(self.languages), self.short, long))
        width = len(self.languages)

        def bits(batch: pa.RecordBatch) -> np.ndarray:
            before = batch.column("bits").flatten().to_numpy()
            total = before.reshape(len(batch), width).copy() if len(before) else np.zeros((len(batch), width))
            run, first = _runs(batch.column("text"))
            if width:
                contexts, costs = shared.value
                context, symbol = np.divmod(run, SYMBOLS)
                ends = context % SYMBOLS ** 2
                own = np.flatnonzero((ends >= low) & (ends < high))
                first = np.searchsorted(own, first)
                full = np.flatnonzero(np.diff(first))
                if len(full):
                    total[full] += np.add.reduceat(costs[contexts[context[own]], symbol[own]], first[full], axis=0, dtype=np.float64)
            return total

        return bits

    def _add_bits(self, low: int, high: int):
        bits = self._bits(low, high)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text", 1 << 20):
                total = bits(batch)
                offsets = pa.array(np.arange(len(batch) + 1) * total.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"),
                                                  pa.ListArray.from_arrays(offsets, pa.array(total.ravel()))], ["row", "text", "bits"])

        return add

    def _choose(self, low: int, high: int):
        bits, languages = self._bits(low, high), self.languages

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text", 1 << 20):
                total = bits(batch)
                lettered = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False)
                known = lettered.to_numpy(zero_copy_only=False) & bool(languages)
                best = total.argmin(axis=1) if languages else np.zeros(len(batch), int)
                odds = np.exp2(np.maximum(total.min(axis=1, keepdims=True) - total, -1000)) if languages else np.ones((len(batch), 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array([languages[i] if k else "und" for i, k in zip(best, known)], pa.string()),
                     pa.array(np.where(known, 1 / odds.sum(axis=1), 0.0))], ["row", "lang", "score"])

        return choose


def _numbers(names: pa.ChunkedArray, languages: list[str]) -> np.ndarray:
    return pc.index_in(names, pa.array(languages, pa.string())).to_numpy().astype(np.int64)


def fit_languages(examples: DataFrame, text_col: str = "text", language_col: str = "lang",
                  part_contexts: int = PART_CONTEXTS) -> LanguageModel:
    """Count every run of four bytes in all texts of each language and freeze the context trees.

    All counts are kept, so no language depends on the size of another. A part of the
    model holds about ``part_contexts`` contexts times languages. Texts without a language are skipped. No examples give a model that knows no
    language and finds every text ``und``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in small_batches(batches, "text"):
            run, first = _runs(batch.column("text"))
            encoded = batch.column("lang").dictionary_encode()
            owner = np.repeat(encoded.indices.to_numpy(), np.diff(first))
            for i, language in enumerate(encoded.dictionary.to_pylist()):
                runs, counts = np.unique(run[owner == i], return_counts=True)
                if language in total:
                    runs, place = np.unique(np.concatenate([total[language][0], runs]), return_inverse=True)
                    counts = np.bincount(place, np.concatenate([total[language][1], counts])).astype(np.int64)
                total[language] = runs, counts
        for language, (runs, counts) in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(runs)), pa.array(runs), pa.array(counts)],
                                             ["lang", "run", "n"])

    texts = examples.select(F.col(text_col).cast("string").alias("text"), F.col(language_col).cast("string").alias("lang"))
    context = F.floor(F.col("run") / SYMBOLS)
    counts = stored(texts.where("lang is not null and text is not null").mapInArrow(count, "lang string, run long, n long")
                    .groupBy("lang", "run").agg(F.sum("n").alias("n"))
                    .withColumn("ends", (context % SYMBOLS ** 2).cast("int")), "runs")
    short = counts.groupBy("lang", (F.col("run") % SYMBOLS ** 2).alias("run")).agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(short["lang"].to_pylist()))
    cuts, held = [0], 0
    for ends, contexts in counts.groupBy("ends").agg(F.count_distinct(context)).orderBy("ends").collect():
        if held and (held + contexts) * len(languages) > part_contexts:
            cuts.append(ends)
            held = 0
        held += contexts
    return LanguageModel(languages, counts, (_numbers(short["lang"], languages), short["run"].to_numpy(), short["n"].to_numpy()),
                         [*cuts, SYMBOLS ** 2])


def _freeze(languages: int, short: tuple[np.ndarray, ...], long: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Turn counts into bits: the row of each context, and one row of costs for each context seen, longest last."""
    contexts = np.zeros(SYMBOLS ** 3, np.int32)
    costs = [np.full((1, SYMBOLS, languages), 1 / SYMBOLS)]
    rows = 1
    for order in range(4):
        language, run, n = short if order < 2 else long
        symbol = run % SYMBOLS
        context = run // SYMBOLS % SYMBOLS ** order
        seen, place = np.unique(context, return_inverse=True)
        follow = np.zeros((len(seen), SYMBOLS, languages))
        np.add.at(follow, (place, symbol, language), n)
        # Contexts that end alike share their row so far; it says what is left after an escape.
        shorter = np.concatenate(costs)[contexts[seen]]
        total, kinds = follow.sum(axis=1, keepdims=True), (follow > 0).sum(axis=1, keepdims=True)
        weight = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, kinds / weight, 1.0)
        costs.append(np.where(follow > 0, follow / weight, escape * shorter).astype(np.float32))
        at = np.zeros(SYMBOLS ** order, np.int32)
        at[seen] = np.arange(rows, rows + len(seen))
        longer = np.tile(at, SYMBOLS ** (3 - order))
        contexts = np.where(longer > 0, longer, contexts)
        rows += len(seen)
    return contexts, -np.log2(np.concatenate(costs)).astype(np.float32)
