"""Removal of passages that occur more than once in a corpus.

A window is ``window`` consecutive words of one text; every word covered by a
window whose words also start anywhere else is removed. The search uses fixed
blocks as anchors. Each text is cut into blocks of (window + 1) / 2 words, so
each window holds one whole block of its own text:

1. Every rolling window of block length, from all texts, is looked up against
   the blocks; a block found in a second place is a hit.
2. Hits are extended: the full windows around them are compared exactly, and
   overlapping repeated windows join into maximal repeats, which are cut out.

Texts are dealt into groups of a few megabytes. A group sends the distinct hashes
of its windows, sorted and packed, to the task in charge of that range of hashes,
and gets back one bit for each hash it asked about. So a passage in a third of
all documents costs one entry per group, and no pairs of places are ever formed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from weft.llm.words import hash_spans, ragged, split_words, text_bytes, window_hashes

GROUP_BYTES = 8 << 20
SLOT_VALUES = 4 << 20
RANGE_VALUES = 1 << 18

_OFFER = "part long, slot long, size long, gaps binary, asked binary, many binary"
_ANSWER = "part long, slot long, repeated binary"


class _Places:
    """Word places of a group of texts with the windows that start there."""

    def __init__(self, texts: pa.ChunkedArray, window: int):
        self.data, self.offsets = text_bytes(texts.cast(pa.large_string()).combine_chunks())
        self.starts, self.ends, self.docs = split_words(self.data, self.offsets)
        self.words = hash_spans(self.data, self.starts, self.ends)
        self.window, self.block = window, (window + 1) // 2
        self.lengths = np.diff(self.docs)

    def windows(self, width: int) -> np.ndarray:
        """The places where a window of so many words fits into its text."""
        return ragged(self.docs[:-1], np.maximum(self.lengths - width + 1, 0))


class _Question:
    """Distinct hashes of a group, and which of them it asks about."""

    def __init__(self, hashes: np.ndarray, asked: np.ndarray, bits: int, slots: int):
        self.values, self.place, count = np.unique(hashes >> np.uint64(64 - bits), return_inverse=True, return_counts=True)
        self.many = count > 1
        self.asked = np.zeros(len(self.values), bool)
        self.asked[self.place[asked]] = True
        first = np.arange(slots + 1, dtype=object) * (1 << bits) // slots
        self.cuts = np.append(np.searchsorted(self.values, first[:-1].astype(np.uint64)), len(self.values)).tolist()

    def offers(self, part: int) -> pa.Table:
        rows = []
        for slot, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            if b > a:
                gaps = np.diff(self.values[a:b], prepend=np.uint64(0))
                rows.append((part, slot, b - a, gaps.view(np.uint8).reshape(-1, 8).T.tobytes(),
                             np.packbits(self.asked[a:b]).tobytes(), np.packbits(self.many[a:b]).tobytes()))
        return _table(rows, [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()], _OFFER)

    def repeated(self, answers: pa.Table) -> np.ndarray:
        """Which of the hashes asked about occur more than once in the corpus, by place."""
        found = np.zeros(len(self.values), bool)
        for slot, bits in zip(answers["slot"].to_pylist(), answers["repeated"]):
            a, b = self.cuts[slot:slot + 2]
            at = a + np.flatnonzero(self.asked[a:b])
            found[at] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=len(at))
        return found[self.place]


def _table(rows: list[tuple], types: list[pa.DataType], schema: str) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in schema.split(", ")])


def _twice(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    ranked = values[order]
    same = ranked[1:] == ranked[:-1]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _answer(offers: pa.Table) -> pa.Table:
    """For each group, which hashes it asked about occur twice among the offers of all groups.

    The hashes are compared by ranges of about ``RANGE_VALUES``, so that only the offers themselves take much memory.
    """
    flags = lambda name, i, n: np.unpackbits(np.frombuffer(offers[name][i].as_buffer(), np.uint8), count=n).astype(bool)
    sizes = offers["size"].to_pylist()
    ends = np.cumsum(sizes)
    values, found = np.empty(ends[-1], np.uint64), np.empty(ends[-1], bool)
    for i, (n, end) in enumerate(zip(sizes, ends)):
        planes = np.frombuffer(offers["gaps"][i].as_buffer(), np.uint8).reshape(8, n)
        np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), out=values[end - n:end])
        found[end - n:end] = flags("many", i, n)
    starts = ends - sizes
    low, high = int(values[starts].min()), int(values[ends - 1].max())
    ranges = math.ceil(len(values) / RANGE_VALUES)
    cuts = np.array([low + (high - low) * k // ranges for k in range(1, ranges)], np.uint64)
    bounds = np.array([[a, *(a + np.searchsorted(values[a:b], cuts)), b] for a, b in zip(starts, ends)])
    for first, last in zip(bounds.T, bounds.T[1:]):
        at = ragged(first, last - first)
        found[at] |= _twice(values[at])
    rows = []
    for i, (part, slot, n, end) in enumerate(zip(offers["part"].to_pylist(), offers["slot"].to_pylist(), sizes, ends)):
        asked = flags("asked", i, n)
        if asked.any():
            rows.append((part, slot, np.packbits(found[end - n:end][asked]).tobytes()))
    return _table(rows, [pa.int64(), pa.int64(), pa.binary()], _ANSWER)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 35) -> DataFrame:
    """Cut every repeated passage of at least ``window`` words (an odd number) out of the texts.

    Returns the input columns, ``text_col`` holding what is left with its white
    space, and in front of them n_words and n_removed. Words are compared as they
    are written. All copies of a passage go, also within one text; repeats are
    judged on the input.

    A null text stays null and an empty one empty, with no words; texts shorter
    than a window are left alone. Repeated rows repeat all their windows. The id
    only deals rows into groups and may be null or repeated. No rows give no rows.
    """
    if window % 2 == 0:
        raise ValueError(f"window must be an odd number of words, not {window}")
    others = [c for c in docs.columns if c != text_col]
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    parts = max(1, math.ceil(size / GROUP_BYTES))
    slots = max(1, math.ceil(size / 6 / SLOT_VALUES))
    short = min(64, 16 + math.ceil(math.log2(size + 2)))
    texts = docs.select(
        F.pmod(F.xxhash64(F.col(id_col), F.length(text_col)), F.lit(parts)).alias("part"),
        F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(text_col).cast("string").alias("text"))

    def blocks(places: _Places) -> tuple[np.ndarray, np.ndarray, _Question]:
        at = places.windows(places.block)
        first = np.repeat(places.docs[:-1], np.maximum(places.lengths - places.block + 1, 0))
        anchors = (at - first) % places.block == 0
        hashes = window_hashes(places.words, places.block)[at]
        return at, anchors, _Question(hashes, anchors, short, slots)

    def around(places: _Places, answers: pa.Table) -> tuple[np.ndarray, _Question]:
        """Full windows that hold a block found elsewhere."""
        at, anchors, question = blocks(places)
        hit = np.zeros(len(places.words) + places.block, np.int8)
        hit[at[anchors & question.repeated(answers)]] = 1
        near = np.cumsum(hit, dtype=np.int64)
        full = places.windows(places.window)
        full = full[near[full + places.block - 1] > near[full] - hit[full]]
        hashes = window_hashes(places.words, places.window)[full]
        return full, _Question(hashes, np.ones(len(full), bool), 64, slots)

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        return blocks(_Places(table["text"], window))[2].offers(key[0].as_py())

    def extend(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        return around(_Places(table["text"], window), answers)[1].offers(key[0].as_py())

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        places = _Places(table["text"], window)
        first = answers.filter(pa.compute.equal(answers["step"], 1))
        full, question = around(places, first)
        full = full[question.repeated(answers.filter(pa.compute.equal(answers["step"], 2)))]
        change = np.zeros(len(places.words) + 1, np.int64)
        change[full] += 1
        np.subtract.at(change, full + window, 1)
        return _without(table, places, np.cumsum(change[:-1]) > 0)

    asks: Callable = lambda offers: offers.groupBy("slot").applyInArrow(_answer, _ANSWER)
    hits = asks(texts.groupBy("part").applyInArrow(probe, _OFFER))
    found = asks(texts.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(extend, _OFFER))
    answers = hits.withColumn("step", F.lit(1)).union(found.withColumn("step", F.lit(2)))
    schema = texts.select("row", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    left = texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(cut, schema)
    return left.select("n_words", "n_removed", *(
        F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def _without(table: pa.Table, places: _Places, removed: np.ndarray) -> pa.Table:
    """The texts without the removed words and the white space after them."""
    change = np.zeros(len(places.data) + 1, np.int64)
    ends = np.append(places.starts[1:], len(places.data))
    last = places.docs[1:][places.lengths > 0] - 1
    ends[last] = places.offsets[1:][places.lengths > 0]
    change[places.starts[removed]] += 1
    np.subtract.at(change, ends[removed], 1)
    keep = np.cumsum(change[:-1]) == 0
    kept_before = np.append(0, np.cumsum(keep))
    gone_before = np.append(0, np.cumsum(removed))
    offsets = kept_before[places.offsets]
    texts = pa.LargeStringArray.from_buffers(
        len(table), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(places.data[keep]))
    missing = pa.compute.is_null(table["text"])
    texts = pa.compute.if_else(missing, pa.scalar(None, pa.large_string()), texts)
    return pa.table([table["row"], texts.cast(pa.string()), pa.array(places.lengths.astype(np.int64)),
                     pa.array(np.diff(gone_before[places.docs]))], ["row", "text", "n_words", "n_removed"])
