"""Packing of tokenized documents as they come, with a fixed number of open windows.

Each task reads its documents once and keeps a few windows open. A document goes
whole into the window where it leaves the least room. If it fits in none, the
fullest window is filled up with the start of the document and leaves the task, and
the rest of the document is placed in the same way. What is still open at the end
of all tasks is laid end to end and cut anew into full windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from weft.llm.components import stored
from weft.llm.tokens import tokenizer
from weft.llm.words import small_batches

_PLACED = "row long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_FIRST_OF_TASK = 1 << 32


class OpenWindows:
    """Windows of ``capacity`` tokens, at most ``limit`` of them open at a time."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.open: list[tuple[int, list[tuple[int, int, int]]]] = []
        self.full: list[list[tuple[int, int, int]]] = []

    def add(self, document: int, length: int) -> None:
        """Place a document; pieces are (document, start, length)."""
        start = 0
        while length - start >= self.capacity:
            self.full.append([(document, start, self.capacity)])
            start += self.capacity
        while start < length:
            rest = length - start
            fitting = [(room, i) for i, (room, _) in enumerate(self.open) if room >= rest]
            if fitting:
                room, i = min(fitting)
                size = rest
            elif len(self.open) < self.limit:
                self.open.append((self.capacity, []))
                room, i, size = self.capacity, len(self.open) - 1, rest
            else:
                room, i = min((room, i) for i, (room, _) in enumerate(self.open))
                size = room
            held = self.open[i][1]
            held.append((document, start, size))
            start += size
            if size == room:
                self.full.append(held)
                del self.open[i]
            else:
                self.open[i] = (room - size, held)


def last_windows(total: int, capacity: int) -> list[int]:
    """Ends of the windows that ``total`` tokens are cut into after the last full one.

    A window whose length is a power of two needs no padding, so the tokens that do
    not fill a whole one are cut into such lengths, longest first.
    """
    end, rest = total - total % capacity, total % capacity
    ends = []
    for power in range(rest.bit_length() - 1, -1, -1):
        if rest >> power & 1:
            end += 1 << power
            ends.append(end)
    return ends


def pack_as_they_come(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                      capacity: int = 2048, end_id: int = 1, open_windows: int = 16) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, reading them once.

    A document is its text's ids under the ``tokenizers`` file ``vocabulary`` and then
    ``end_id``. Returns one row per piece: ``id_col``, start (ids before it in its
    document), length, ids_crc32 (of its little-endian 32-bit ids), doc_tokens,
    sequence_id and offset. All sequences are full, but for at most one of each smaller
    power of two.

    Null and empty texts hold ``end_id`` alone. Repeated rows and null ids are packed
    like any other. Other columns are not read. No rows give no rows. A task holds one
    batch of texts and ``open_windows`` windows, however long the texts are.
    """
    placed = pa.schema([("row", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        windows = OpenWindows(capacity, open_windows)
        # By document: row id, number of tokens, the ids that may still be needed and how many come before them.
        known: dict[int, tuple[int | None, int, np.ndarray, int]] = {}
        sequence, number = _FIRST_OF_TASK * (task + 1), 0

        def rows(held: list[list[tuple[int, int, int]]], first: int, keep_ids: bool) -> pa.RecordBatch:
            columns: list[list] = [[] for _ in placed]
            for i, window in enumerate(held):
                offset = 0
                for document, start, length in window:
                    row, size, tokens, before = known[document]
                    data = tokens[start - before:start - before + length].tobytes()
                    values = (row, start, length, zlib.crc32(data), size, first + i, offset, data if keep_ids else None)
                    for column, value in zip(columns, values):
                        column.append(value)
                    offset += length
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, placed)], schema=placed)

        for batch in small_batches(batches, "text"):
            ids, first = tokenizer(vocabulary).encode(batch.column("text"))
            for row, a, b in zip(batch.column("id").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                known[number] = (row, b - a + 1, np.append(ids[a:b], end_id).astype("<u4"), 0)
                windows.add(number, b - a + 1)
                number += 1
            yield rows(windows.full, sequence, False)
            sequence += len(windows.full)
            windows.full = []
            # Of all documents so far only the pieces in open windows are still needed.
            waiting: dict[int, tuple[int, int]] = {}
            for _, held in windows.open:
                for document, start, length in held:
                    a, b = waiting.get(document, (start, start))
                    waiting[document] = min(a, start), max(b, start + length)
            known = {d: (known[d][0], known[d][1], known[d][2][a - known[d][3]:b - known[d][3]].copy(), a)
                     for d, (a, b) in waiting.items()}
        # Windows that stay open have no sequence yet, but a place in what the task leaves over.
        left = [piece for _, held in windows.open for piece in held]
        yield rows([left], -1 - task, True)

    pieces = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
                    .mapInArrow(pack, _PLACED + ", ids binary"), "windows")
    done, left = pieces.where("sequence_id >= 0").drop("ids"), pieces.where("sequence_id < 0")
    # One row per task: how many tokens earlier tasks left over.
    tasks = left.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    total = tasks.agg(F.sum("n")).first()[0] or 0
    earlier = Window.orderBy(F.col("sequence_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("sequence_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    full = total - total % capacity
    tail = np.array([full, *last_windows(total, capacity)], np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, start, length, size, place, data in zip(*(batch.column(c).to_pylist() for c in (
                    "row", "start", "length", "doc_tokens", "place", "ids"))):
                end = place + length
                while place < end:
                    if place < full:
                        sequence = place // capacity
                        first = sequence * capacity
                        stop = first + capacity
                    else:
                        nth = int(np.searchsorted(tail, place, side="right"))
                        sequence, first, stop = full // capacity + nth - 1, int(tail[nth - 1]), int(tail[nth])
                    taken = min(end, stop) - place
                    piece, data = data[:4 * taken], data[4 * taken:]
                    found.append((row, start, taken, zlib.crc32(piece), size, sequence, place - first))
                    start, place = start + taken, place + taken
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), placed)],
                                                 schema=pa.schema(list(placed)[:-1]))

    again = (left.join(tasks, "sequence_id").select("row", "start", "length", "doc_tokens",
                                                    (F.col("before") + F.col("offset")).alias("place"), "ids")
             .mapInArrow(cut, _PLACED))
    return done.union(again).withColumnRenamed("row", id_col)
