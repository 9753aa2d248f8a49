"""Packing of tokenized documents into sequences of a fixed length.

Only lengths matter for packing, and there are no more different ones than a
sequence has tokens. So the packing is worked out on how many pieces have each
length, whatever the size of the corpus:

1. Martello and Toth's reduction fixes, for a length, the set of at most three
   pieces that dominates every other way to fill a sequence holding that length,
   as many times as pieces last.
2. The rest is packed best fit, longest first.

The result is a list of fillings, each used many times. Pieces are then numbered
within their length, and a piece's number tells its sequence and place.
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
from weft.llm.words import ragged, small_batches

Filling = tuple[int, tuple[int, ...]]


def reduce_by_dominance(count: list[int], capacity: int) -> list[Filling]:
    """Take out of ``count`` (pieces by length) all sets that dominate their alternatives.

    A set with length j dominates if every other set with j that fits can have its
    pieces swapped for pieces of this one that are as long or longer; some best
    packing then holds it. Returns (times, lengths) of the sets taken.
    """
    fixed: list[Filling] = []

    def take(*lengths: int) -> None:
        times = min(count[x] // lengths.count(x) for x in lengths)
        for x in lengths:
            count[x] -= times
        fixed.append((times, lengths))

    def largest(limit: int, *used: int) -> int:
        return next((x for x in range(min(limit, capacity), 0, -1) if count[x] > used.count(x)), 0)

    def smallest(n: int, above: int, *used: int) -> list[int]:
        found: list[int] = []
        for x in range(above + 1, capacity + 1):
            found += [x] * min(max(count[x] - used.count(x), 0), n - len(found))
            if len(found) == n:
                return found
        return found + [capacity + 1] * (n - len(found))

    changed = True
    while changed:
        changed = False
        for j in range(capacity, 0, -1):
            while count[j]:
                room = capacity - j
                least = smallest(3, 0, j)
                partner = largest(room, j)
                if least[0] > room:
                    take(j)
                elif partner == room or least[0] + least[1] > room:
                    take(j, partner)
                elif sum(least) > room:
                    third = largest(room - partner, j, partner)
                    # Two pieces that are both longer than the third must not fit, unless the partner covers both.
                    if not third or sum(smallest(2, third, j)) <= room:
                        break
                    take(j, partner, third)
                else:
                    break
                changed = True
    return fixed


def best_fit(count: list[int], capacity: int) -> list[Filling]:
    """Pack all pieces of ``count``, longest first, each where it leaves the least room."""
    open_sequences: dict[int, list[Filling]] = {}
    for length in range(capacity, 0, -1):
        left = count[length]
        while left:
            room = next((r for r in range(length, capacity) if open_sequences.get(r)), None)
            if room is None:
                each = capacity // length
                times, rest = divmod(left, each)
                for times, held in ((times, each), (1, rest)):
                    if times and held:
                        open_sequences.setdefault(capacity - held * length, []).append((times, (length,) * held))
                left = 0
                continue
            times, lengths = open_sequences[room].pop()
            used = min(times, left)
            if times > used:
                open_sequences[room].append((times - used, lengths))
            open_sequences.setdefault(room - length, []).append((used, (*lengths, length)))
            left -= used
    return [filling for fillings in open_sequences.values() for filling in fillings]


def fillings(count: list[int], capacity: int) -> list[Filling]:
    """Pack pieces given by how many have each length from 0 to ``capacity``."""
    left = list(count)
    return reduce_by_dominance(left, capacity) + best_fit(left, capacity)


_PIECES = "row long, piece int, start long, length long, ids_crc32 long, task long, nth long"


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as it can.

    A document is its text's ids under the ``tokenizers`` file ``vocabulary`` and
    then ``end_id``; longer ones are cut into full pieces, of which the first may be
    shorter. Returns one row per piece: ``id_col``, piece (from 0), start (ids before
    it), length, ids_crc32 (of its little-endian 32-bit ids), sequence_id and offset.

    Null and empty texts are one piece holding ``end_id`` alone. Repeated rows and
    null ids are packed like any other. Other columns are not read. No rows give
    no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        encoder = tokenizer(vocabulary)
        for batch in small_batches(batches, "text"):
            ids, first = encoder.encode(batch.column("text"))
            size = np.diff(first) + 1
            stop = np.cumsum(size)
            tokens = np.full(stop[-1], end_id, "<u4")
            tokens[ragged(stop - size, size - 1)] = ids
            pieces = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), pieces)
            piece = ragged(np.zeros(len(size), np.int64), pieces)
            head = (size - (pieces - 1) * capacity)[row]
            start = np.where(piece > 0, head + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, head)
            at = (stop - size)[row] + start
            data = tokens.view(np.uint8).data
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            order = np.argsort(length, kind="stable")
            same = np.bincount(length, minlength=capacity + 1)
            nth = np.empty(len(length), np.int64)
            nth[order] = ragged(seen, same)
            seen += same
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 pa.array(sums, pa.int64()), pa.array(np.full(len(row), task)), pa.array(nth)],
                ["row", "piece", "start", "length", "ids_crc32", "task", "nth"])

    pieces = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
                    .mapInArrow(cut, _PIECES), "pieces")
    # At most one row per task and length: how many pieces of the length earlier tasks have.
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    count = [0] * (capacity + 1)
    for length, n in pieces.groupBy("length").count().collect():
        count[length] = n

    # For each length, the fillings in turn take the next pieces: (first number, first sequence, place).
    taken, sequence = [0] * (capacity + 1), 0
    turns: list[list[tuple[int, int, int]]] = [[] for _ in count]
    for times, lengths in fillings(count, capacity):
        offset = 0
        for length in lengths:
            turns[length].append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    turns_of = [np.array(t, np.int64).reshape(-1, 3) for t in turns]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            sequence_id, offset = np.empty_like(number), np.empty_like(number)
            for one in np.unique(length):
                rows = np.flatnonzero(length == one)
                turn = turns_of[one]
                at = np.searchsorted(turn[:, 0], number[rows], side="right") - 1
                sequence_id[rows] = turn[at, 1] + number[rows] - turn[at, 0]
                offset[rows] = turn[at, 2]
            kept = batch.drop_columns(["number"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence_id), pa.array(offset)],
                                             [*kept.schema.names, "sequence_id", "offset"])

    numbered = pieces.join(tasks, ["length", "task"]).select(
        "row", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number"))
    return numbered.mapInArrow(place, "row long, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long").withColumnRenamed("row", id_col)
