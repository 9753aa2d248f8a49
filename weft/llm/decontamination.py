"""Benchmark items that leaked into a corpus, also reworded, by latent semantic retrieval.

1. Documents are read as overlapping passages. A passage's TF-IDF vector covers
   the benchmark's vocabulary; its length counts all its words. A passage whose
   share in that vocabulary is below the cosine asked for cannot reach it with any
   item and is passed over, which leaves few.
2. A randomised SVD of these vectors and the items', computed over all tasks,
   gives the latent space in which passages search items by cosine.
   Passages that share several runs of three words with an item are candidates
   whatever their cosine.
3. Each candidate is checked word by word: the longest common subsequence must hold
   most of the item, and most of its answer unless nearly all of it is there.

Word frequencies leave out words that follow each other as in an item, so an item
weighs the same however often it leaked.

Items longer than a passage are cut into parts of at most that size. Each part is
searched alone, and what the parts have in common with a document is added up. Items
too short to be told from chance when reworded must be there word for word.

The benchmark is searched in blocks of ``BLOCK_ITEMS`` parts, each with a latent space
of its own. Documents are read once for the word frequencies and once for the passages
of up to ``SCAN_BLOCKS`` blocks, so what the tasks are sent has a fixed size.
Everything else is computed over all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from weft.llm.components import stored
from weft.llm.words import IS_LETTER, hash_spans, ragged, small_batches, split_words, text_bytes, window_hashes
from weft.session import fresh_path

BLOCK_ITEMS = 256
SCAN_BLOCKS = 32
STEP = 32
# Passages are two steps long; one more step on either side is kept for the final check.
WIDTH = 2 * STEP
# Shorter items are only found word for word.
MIN_WORDS = 8
# Words in more than this share of all stretches of one step have no weight.
STOP_SHARE = 0.02
# So many runs of three words in common make a passage and an item candidates.
SHARED_RUNS = 3
_SENTENCE = re.compile(r"(?<=[.!?])\s+", re.ASCII)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(pa.compute.utf8_lower(texts))
    starts, ends, docs = split_words(data, offsets, IS_LETTER)
    return hash_spans(data, starts, ends), docs


class _Vocabulary:
    """Finds the place of word hashes in a sorted list, -1 for others."""

    def __init__(self, words: np.ndarray):
        self.words = np.unique(words)
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.words >> np.uint64(44)] = True

    def places(self, words: np.ndarray) -> np.ndarray:
        found = np.full(len(words), -1, np.int32)
        some = np.flatnonzero(self.likely[words >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.words, words[some]), len(self.words) - 1)
        same = self.words[at] == words[some]
        found[some[same]] = at[same]
        return found


class _Runs:
    """Runs of ``width`` words that the items hold, and which items hold each."""

    def __init__(self, place: np.ndarray, item: np.ndarray, size: int, width: int):
        self.size, self.width = size, width
        self.runs = np.zeros(0, np.int64)
        at, run = self._all(place)
        inside = item[at] == item[at + width - 1]
        held = np.unique(np.column_stack([run[inside], item[at[inside]]]), axis=0)
        self.runs, self.first, self.count = np.unique(held[:, 0], return_index=True, return_counts=True)
        self.item = held[:, 1]

    def _all(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, last = place >= 0, max(len(place) - self.width + 1, 0)
        at = np.flatnonzero(np.logical_and.reduce([known[i:i + last] for i in range(self.width)]))
        run = np.zeros(len(at), np.int64)
        for i in range(self.width):
            run = run * self.size + place[at + i]
        return at, run

    def find(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of the items begin, and their numbers; they may cross texts."""
        at, run = self._all(place)
        if not len(self.runs):
            return at[:0], at[:0]
        number = np.minimum(np.searchsorted(self.runs, run), len(self.runs) - 1)
        same = self.runs[number] == run
        return at[same], number[same]

    def shared(self, place: np.ndarray, row: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """How many runs each row has in common with each item."""
        at, number = self.find(place)
        inside = row[at] == row[at + self.width - 1]
        at, number = at[inside], number[inside]
        item = self.item[ragged(self.first[number], self.count[number])]
        return np.bincount(np.repeat(row[at], self.count[number]) * shape[1] + item, minlength=shape[0] * shape[1]).reshape(shape)


@dataclass(frozen=True)
class _Part:
    """Words of an item, or of a part of it, and those that belong to the answer; sizes are the whole item's."""

    item_id: int
    entry: int
    part: int
    words: np.ndarray
    answer: np.ndarray
    n_words: int
    answer_words: int


def _read_parts(entry: int, item_id: int, text: str) -> list[_Part]:
    """Parts of an item, alike in size. Its answer is the last sentence of at least three words."""
    words = _words(pa.array([text], pa.string()))[0]
    start, end = 0, len(words)
    last = len(words)
    for sentence in reversed(_SENTENCE.split(text)):
        length = len(_words(pa.array([sentence], pa.string()))[0])
        if length >= 3:
            start, end = last - length, last
            break
        last -= length
    count = -(-len(words) // WIDTH)
    cuts = [len(words) * i // count for i in range(count + 1)] if count else []
    return [_Part(item_id, entry, i, words[a:b], words[max(a, start):min(b, end)], len(words), end - start)
            for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of ``right``."""
    masks: dict[int, int] = {}
    for i, word in enumerate(right.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(right)) - 1
    state = full
    for word in left.tolist():
        hit = state & masks.get(word, 0)
        if hit:
            state = ((state + hit) | (state - hit)) & full
    return len(right) - state.bit_count()


class _Rows:
    """Sparse TF-IDF rows: the root of a word's count times its inverse document frequency."""

    def __init__(self, place: np.ndarray, row: np.ndarray, count: int, idf: np.ndarray):
        known = np.flatnonzero(place >= 0)
        known = known[idf[place[known]] > 0]
        once, times = np.unique(row[known] * len(idf) + place[known], return_counts=True)
        self.shape = count, len(idf)
        self.row, self.word = np.divmod(once, len(idf))
        self.value = (np.sqrt(times) * idf[self.word]).astype(np.float32)

    def divide(self, norms: np.ndarray) -> _Rows:
        self.value /= norms.astype(np.float32)[self.row]
        return self

    def norms(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.bincount(self.row, self.value ** 2, self.shape[0]), 1e-18))

    def times(self, right: np.ndarray) -> np.ndarray:
        return _add_up(self.row, right[self.word] * self.value[:, None], self.shape[0])

    def transposed_times(self, right: np.ndarray) -> np.ndarray:
        order = np.argsort(self.word, kind="stable")
        return _add_up(self.word[order], right[self.row[order]] * self.value[order, None], self.shape[1])


def _add_up(group: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sum of the rows of each group; equal groups are neighbours."""
    total = np.zeros((count, rows.shape[1]), np.float32)
    first = np.flatnonzero(np.diff(group, prepend=-1))
    if len(first):
        total[group[first]] = np.add.reduceat(rows, first)
    return total


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", cosine: float = 0.2, share: float = 0.6,
               sure_share: float = 0.8, rank: int = BLOCK_ITEMS) -> DataFrame:
    """Documents that hold benchmark items, exact or reworded.

    Returns one row for each document and item: ``id_col``, ``item_col``, n_words (of
    the item), n_common (words in common order in the best passage, for long items the sum over
    their parts) and similarity (cosine in the latent space, for long items the mean
    over the parts found).

    Null texts and null ids match nothing, on either side, and neither do items
    without words. Items of fewer than eight words are found word for word only, as
    ordinary language comes close to them by chance; one of a single word is found
    wherever that word stands. Items of very common words alone are found where runs
    of their words are kept. Items may have any length. Repeated rows give the pair once. An empty corpus or benchmark gives no rows. Only the id and
    text columns are read. Case and signs do not count.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
                        ).where("id is not null and text is not null")
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text")
                             ).where("item is not null and text is not null").distinct()
    # Items come to the driver a few at a time.
    found, parts, short = [texts.sparkSession.createDataFrame([], _FOUND)], [], []
    for entry, (item_id, text) in enumerate(items.orderBy("item", "text").toLocalIterator()):
        for part in _read_parts(entry, item_id, text):
            (parts if part.n_words >= MIN_WORDS else short).append(part)
            if len(parts) == BLOCK_ITEMS * SCAN_BLOCKS:
                found += _leaks_of_parts(texts, parts, cosine, share, sure_share, rank)
                parts = []
            if len(short) == BLOCK_ITEMS * WIDTH:
                found.append(_word_for_word(texts, short))
                short = []
    if parts:
        found += _leaks_of_parts(texts, parts, cosine, share, sure_share, rank)
    if short:
        found.append(_word_for_word(texts, short))
    parts = reduce(DataFrame.union, found).groupBy("id", "item", "entry", "part").agg(
        F.max(F.struct("n_common", "n_answer", "similarity", "n_words", "answer_words")).alias("b"))
    whole = parts.groupBy("id", "item", "entry").agg(
        *(F.sum(f"b.{c}").alias(c) for c in ("n_common", "n_answer")), F.avg("b.similarity").alias("similarity"),
        *(F.max(f"b.{c}").alias(c) for c in ("n_words", "answer_words")))
    held = whole.where(_is_held(F.col("n_common"), F.col("n_answer"), F.col("n_words"), F.col("answer_words"), share, sure_share))
    best = held.groupBy("id", "item").agg(F.max(F.struct("n_common", "n_words", "similarity")).alias("b"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "b.n_words", "b.n_common", "b.similarity")


_FOUND = ("id long, item long, entry long, part long, n_words long, answer_words long, n_common long, n_answer long, "
          "similarity double")


def _is_held(common, answer, n_words, answer_words, share: float, sure_share: float):
    """Whether so many common words make a leak; for numbers as for columns."""
    return (common >= n_words * share) & ((common >= n_words * sure_share) | (answer * 2 >= answer_words))


def _found_rows(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [f.split()[0] for f in _FOUND.split(", ")])


def _word_for_word(texts: DataFrame, items: list[_Part]) -> DataFrame:
    """Documents that hold all words of an item one after the other."""
    by_length: dict[int, dict[int, list[_Part]]] = {}
    for item in items:
        run = int(window_hashes(item.words, item.n_words)[0])
        by_length.setdefault(item.n_words, {}).setdefault(run, []).append(item)
    known = {n: _Vocabulary(np.array(list(runs), np.uint64)) for n, runs in by_length.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, first = _words(batch.column("text"))
            doc, ids = np.repeat(np.arange(len(batch)), np.diff(first)), batch.column("id").to_pylist()
            for n, runs in by_length.items():
                place = known[n].places(window_hashes(words, n))
                at = np.flatnonzero(place >= 0)
                at = at[doc[at] == doc[at + n - 1]]
                pairs = np.unique(np.column_stack([doc[at], place[at]]), axis=0).tolist()
                yield from _found_rows([(ids[d], i.item_id, i.entry, 0, n, i.answer_words, n, i.answer_words, 1.0)
                                        for d, p in pairs for i in runs[int(known[n].words[p])]])

    return texts.mapInArrow(search, _FOUND)


class _Block:
    """Parts that are searched together, and the runs of words that they hold."""

    def __init__(self, items: list[_Part]):
        self.items = items
        self.vocabulary = _Vocabulary(np.concatenate([i.words for i in items]))
        self.size = len(self.vocabulary.words)
        self.row = np.repeat(np.arange(len(items)), [len(i.words) for i in items])
        self.place = self.vocabulary.places(np.concatenate([i.words for i in items]))
        self.pairs, self.triples = (_Runs(self.place, self.row, self.size, width) for width in (2, 3))


def _leaks_of_parts(texts: DataFrame, parts: list[_Part], cosine: float, share: float, sure_share: float,
                    rank: int) -> list[DataFrame]:
    blocks = [_Block(parts[i:i + BLOCK_ITEMS]) for i in range(0, len(parts), BLOCK_ITEMS)]
    weights = _inverse_frequencies(texts, blocks)
    near = _near_passages(texts, blocks, weights, cosine)
    return [_leaks_of_block(near.where(F.col("block") == i).drop("block"), block, idf, cosine, share, sure_share, rank)
            for i, (block, idf) in enumerate(zip(blocks, weights))]


def _inverse_frequencies(texts: DataFrame, blocks: list[_Block]) -> list[np.ndarray]:
    """Weights of the words of each block, from one pass over all texts."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of one step that hold each word of a block outside items; last, how many there are."""
        totals = [np.zeros(block.size + 1, np.int64) for block in blocks]
        for batch in small_batches(batches, "text"):
            words, first = _words(batch.column("text"))
            own = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
            stretch = np.cumsum(own % STEP == 0)
            for block, total in zip(blocks, totals):
                place = block.vocabulary.places(words)
                known = place >= 0
                copied = block.pairs.find(place)[0]
                known[copied] = known[copied + 1] = False
                once = np.unique(stretch[known] * block.size + place[known])
                total[:-1] += np.bincount(once % block.size, minlength=block.size)
                total[-1] += stretch[-1] if len(stretch) else 0
        for number, total in enumerate(totals):
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), number, np.int32)), pa.array(some), pa.array(total[some])],
                                             ["block", "word", "n"])

    held = [np.zeros(block.size + 1) for block in blocks]
    counts = texts.mapInArrow(frequencies, "block int, word long, n long").groupBy("block", "word").agg(F.sum("n"))
    for number, word, n in counts.collect():
        held[number][word] = n
    return [np.maximum(np.log((h[-1] + STOP_SHARE ** -2) * STOP_SHARE / (h[:-1] + 1)), 0) for h in held]


def _near_passages(texts: DataFrame, blocks: list[_Block], weights: list[np.ndarray], cosine: float) -> DataFrame:
    """Passages that can reach the cosine with an item of a block, as word hashes with a margin around them.

    One pass over all texts finds those of every block; they are stored apart by block.
    """

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, first = _words(batch.column("text"))
            length = np.diff(first)
            count = np.maximum(-(-length // STEP) - 1, (length > 0).astype(np.int64))
            rows = np.repeat(np.arange(len(length)), count)
            starts = first[rows] + STEP * ragged(np.zeros(len(count), np.int64), count)
            ends = np.minimum(starts + WIDTH, first[rows + 1])
            for number, (block, idf) in enumerate(zip(blocks, weights)):
                place, weight = block.vocabulary.places(words), idf ** 2
                inside = np.append(0, np.cumsum(np.where(place >= 0, weight[place], 0)))
                outside = np.append(0, np.cumsum(place < 0)) * max(weight.max(), 1e-9)
                runs = np.zeros(len(words) + 1, np.int64)
                runs[block.triples.find(place)[0] + 1] = 1
                runs = np.cumsum(runs)
                own = inside[ends] - inside[starts]
                norm = own + outside[ends] - outside[starts]
                shared = runs[np.maximum(ends - 2, starts)] - runs[starts]
                near = np.flatnonzero((own >= cosine ** 2 * norm) & (own > 0) | (shared >= SHARED_RUNS))
                row, start, end = rows[near], starts[near], ends[near]
                low, high = np.maximum(start - STEP, first[row]), np.minimum(end + STEP, first[row + 1])
                offsets = pa.array(np.append(0, np.cumsum(high - low)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row)), pa.array(np.sqrt(np.maximum(norm[near], 1e-18))), pa.array(start - low),
                     pa.array(end - low), pa.ListArray.from_arrays(offsets, pa.array(words[ragged(low, high - low)].view(np.int64))),
                     pa.array(np.full(len(near), number, np.int32))],
                    ["id", "norm", "low", "high", "words", "block"])

    found = texts.mapInArrow(passages, "id long, norm double, low long, high long, words array<long>, block int")
    path = fresh_path(texts.sparkSession, "passages")
    found.write.partitionBy("block").parquet(path)
    return texts.sparkSession.read.schema(found.schema).parquet(path)


def _leaks_of_block(near: DataFrame, block: _Block, idf: np.ndarray, cosine: float, share: float, sure_share: float,
                    rank: int) -> DataFrame:
    items, vocabulary, triples, size = block.items, block.vocabulary, block.triples, block.size
    asked = _Rows(block.place, block.row, len(items), idf)
    asked.divide(asked.norms())

    def vectors(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, _Rows]]:
        """Some thousand passages at a time: their words' places and rows, and their unit TF-IDF vectors."""
        for i in range(0, len(batch), 2048):
            some = batch.slice(i, 2048)
            column = some.column("words")
            words, length = column.flatten().to_numpy().view(np.uint64), pa.compute.list_value_length(column).to_numpy()
            row = np.repeat(np.arange(len(some)), length)
            at = ragged(np.zeros(len(some), np.int64), length)
            core = (at >= some.column("low").to_numpy()[row]) & (at < some.column("high").to_numpy()[row])
            place, row = vocabulary.places(words[core]), row[core]
            yield some, place, row, _Rows(place, row, len(some), idf).divide(some.column("norm").to_numpy())

    def gram(right: np.ndarray) -> np.ndarray:
        """The passages' and items' matrix, transposed, times itself times ``right``, summed over all tasks."""
        cuts = list(range(0, size, 512))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(right.shape, np.float32)
            for batch in batches:
                for *_, rows in vectors(batch):
                    total += rows.transposed_times(rows.times(right))
            yield pa.RecordBatch.from_arrays([pa.array(cuts), pa.array([total[c:c + 512].tobytes() for c in cuts], pa.binary())],
                                             ["part", "sums"])

        def add(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x.as_buffer(), np.float32) for x in table["sums"])
            return pa.table({"part": table["part"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

        parts = near.mapInArrow(multiply, "part long, sums binary").groupBy("part").applyInArrow(add, "part long, sums binary").collect()
        total = np.zeros(right.shape, np.float32)
        for part, sums in parts:
            total[part:part + 512] = np.frombuffer(sums, np.float32).reshape(-1, right.shape[1])
        # The items weigh as much as the passages near them, so none is lost from the space.
        return total + max(1.0, count / len(items)) * asked.transposed_times(asked.times(right))

    count = near.count()
    kept = min(rank, size)
    random = np.random.default_rng(11).normal(size=(size, min(size, kept + 16))).astype(np.float32)
    basis = np.linalg.qr(gram(random))[0]
    values, turn = np.linalg.eigh(basis.T @ gram(basis))
    latent = (basis @ turn[:, np.argsort(-values)[:kept]]).astype(np.float32)
    targets = asked.times(latent)
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-9)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for some, place, row, rows in vectors(batch):
                similar = rows.times(latent) @ targets.T
                likely = (similar >= cosine) | (triples.shared(place, row, similar.shape) >= SHARED_RUNS)
                ids = some.column("id").to_pylist()
                words = [w.values.to_numpy().view(np.uint64) for w in some.column("words")]
                for i, j in zip(*(x.tolist() for x in np.nonzero(likely))):
                    item = items[j]
                    common, whole = common_subsequence(words[i], item.words), len(item.words) == item.n_words
                    if whole and common < share * item.n_words:
                        continue
                    answer = common_subsequence(words[i], item.answer)
                    if not whole or _is_held(common, answer, item.n_words, item.answer_words, share, sure_share):
                        found.append((ids[i], item.item_id, item.entry, item.part, item.n_words, item.answer_words, common,
                                      answer, float(similar[i, j])))
            yield from _found_rows(found)

    return near.mapInArrow(check, _FOUND)
