"""Phrases whose words keep company: frequent runs of two to four words, scored by cohesion.

All runs of words are hashed at once by prefix polynomials, so a run's fingerprint
is the difference of two prefix sums. Only fingerprints are shuffled, each with its
count and a pointer to one occurrence; frequent ones are then spelled out from the
text that their pointer names. A second fingerprint, summed over all occurrences,
tells if different phrases share a fingerprint; such phrases are counted again by
their words.

A run of three or four words can be frequent only if every pair in it is. Pairs are
therefore counted first, and a bitmap of frequent ones keeps most longer runs from
being shuffled. The bitmap is at most 64 MB; beyond that it lets more runs through,
which costs time but changes no count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from weft.llm.components import stored
from weft.llm.words import LOWER, hash_spans, mix, small_batches, split_words, text_bytes

LONGEST = 4
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(10, 14)]] = True
_IN_WORD = ~_BREAKS
_IN_WORD[[9, 32]] = False

# Bases of the two polynomials; odd, so that powers can be undone modulo 2^64.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_CHECK_BITS = 16
_MOST_BITS = 1 << 29
_BATCH_BYTES = 1 << 23
_RANKED_PARTS = 256


class WordRuns:
    """Fingerprints of all runs of words in a batch of texts (columns row, lang and text)."""

    def __init__(self, batch: pa.RecordBatch, bits: int):
        data, offsets = text_bytes(batch.column("text"))
        data = LOWER[data]
        self.text, self.bits = data.tobytes(), bits
        self.starts, self.ends, self.first = split_words(data, offsets, _IN_WORD)
        self.document = np.repeat(np.arange(len(batch)), np.diff(self.first))
        # Words are in one piece if no break and no new text lies between them.
        self.piece = np.cumsum(_BREAKS[data], dtype=np.int64)[self.starts] + self.document
        self.langs = batch.column("lang").to_pylist()
        lang, lang_offsets = text_bytes(batch.column("lang"))
        # Scrambled once more, or the language "es" with "en que" would look like "en" with "es que".
        self.lang = mix(~hash_spans(lang, lang_offsets[:-1], lang_offsets[1:]))
        words = hash_spans(data, self.starts, self.ends)
        self._sums = []
        for base in _BASES:
            up, down = (np.cumprod(np.append(np.uint64(1), np.full(len(words), b, np.uint64)))
                        for b in (base, pow(base, -1, 1 << 64)))
            self._sums.append((np.append(np.uint64(0), np.cumsum(words * up[:-1])), down))

    def whole(self, at: np.ndarray, size: int) -> np.ndarray:
        """Whether runs of ``size`` words from these words on end in the same piece."""
        last = np.minimum(at + size - 1, len(self.piece) - 1)
        return (at + size <= len(self.piece)) & (self.piece[at] == self.piece[last])

    def fingerprints(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Key (of the language and the words) and check value of runs that are whole."""
        raw = [(sums[at + size] - sums[at]) * down[at] for sums, down in self._sums]
        keys = mix(raw[0] + self.lang[self.document[at]]) >> np.uint64(64 - self.bits)
        return keys.view(np.int64), (mix(raw[1]) >> np.uint64(64 - _CHECK_BITS)).astype(np.int64)

    def spell(self, at: int, size: int) -> str:
        """The words of a run, joined by single spaces."""
        spans = zip(self.starts[at:at + size].tolist(), self.ends[at:at + size].tolist())
        return b" ".join(self.text[a:b] for a, b in spans).decode()


def _member(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & (8 * len(bitmap) - 1)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """Bitmap of the low bits of a column ``key``: 16 bits or more for each key, 64 MB at most."""
    size = 1 << 15
    count = keys.count()
    while size < min(16 * count, _MOST_BITS):
        size *= 2
    bit = F.col("key").bitwiseAND(size - 1) + 1
    parts = (keys.groupBy(F.bitmap_bucket_number(bit).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    bitmap = np.zeros(size // 8, np.uint8)
    for part, bits in parts:
        bitmap[(part - 1) * 4096:part * 4096] = np.frombuffer(bits, np.uint8)
    return bitmap


def _count(docs: DataFrame, runs_of: Callable[[WordRuns], list[tuple[np.ndarray, int]]], bits: int) -> DataFrame:
    """Count the runs that ``runs_of`` names in each batch; returns key, n, pointer and checks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _BATCH_BYTES):
            # Texts in the order of their row number: pointers then gather in few documents.
            batch = batch.take(pa.array(np.argsort(batch.column("row").to_numpy())))
            runs = WordRuns(batch, bits)
            rows = batch.column("row").to_numpy()
            for at, size in runs_of(runs):
                keys, checks = runs.fingerprints(at, size)
                # Sorted by the upper bits, with the place in the lower ones. Keys that differ in lower bits
                # only may alternate; they then give several rows, which the sum puts together.
                place = np.int64((1 << len(keys).bit_length()) - 1)
                order = np.sort(keys & ~place | np.arange(len(keys))) & place
                ordered = keys[order]
                first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
                word = at[order[first]]
                document = runs.document[word]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ordered[first]), pa.array(np.diff(first, append=len(ordered))),
                     pa.array(rows[document] << 32 | word - runs.first[document]),
                     pa.array(np.add.reduceat(checks[order], first) if len(first) else checks)],
                    ["key", "n", "pointer", "checks"])

    # Each batch is combined already; a second combination before the shuffle would find little to do.
    return (docs.mapInArrow(count, "key long, n long, pointer long, checks long").repartition("key").groupBy("key")
            .agg(F.sum("n").alias("n"), F.min("pointer").alias("pointer"), F.sum("checks").alias("checks")))


def frequent_runs(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text",
                  fingerprint_bits: int = 64) -> DataFrame:
    """Every run of up to four words that a language holds ``least`` times or more.

    Returns lang, size, phrase (words joined by a space) and f, its number of
    occurrences, overlapping ones included. The row with size 0 and an empty phrase
    counts all words of a language. Texts are lower-cased (A-Z) and cut at ``.,;:!?``
    and line breaks; words are divided by spaces and tabs. Null texts have no words, a
    null language is ``und``. Repeated rows count each time. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), text.alias("text"))
    # A number for each text, the same whichever task reads it.
    docs = docs.select(F.xxhash64("lang", "text").bitwiseAND((1 << 31) - 1).alias("row"), "lang", "text")

    def short(runs: WordRuns) -> list[tuple[np.ndarray, int]]:
        words = np.arange(len(runs.starts))
        return [(words, 0), (words, 1), (words[runs.whole(words, 2)], 2)]

    counted = stored(_count(docs, short, fingerprint_bits).where(F.col("n") >= least), "pairs")
    pairs = docs.sparkSession.sparkContext.broadcast(key_bitmap(counted))

    def long(runs: WordRuns) -> list[tuple[np.ndarray, int]]:
        words = np.arange(len(runs.starts))
        pair = runs.whole(words, 2)
        pair[pair] = _member(pairs.value, runs.fingerprints(words[pair], 2)[0])
        found, so_far = [], pair
        for size in range(3, LONGEST + 1):
            so_far = so_far[:-1] & pair[size - 2:] if len(so_far) else so_far
            found.append((np.flatnonzero(so_far), size))
        return found

    counted = counted.union(stored(_count(docs, long, fingerprint_bits).where(F.col("n") >= least), "runs"))
    wanted = counted.groupBy(F.shiftright("pointer", 32).alias("row")).agg(F.collect_list(F.struct(
        F.col("pointer").bitwiseAND((1 << 32) - 1).alias("word"), "key", "n", "checks")).alias("wanted"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _BATCH_BYTES):
            runs = WordRuns(batch, fingerprint_bits)
            lists = batch.column("wanted")
            each, inner = np.diff(lists.offsets.to_numpy()), lists.flatten()
            word, key, n, checks = (inner.field(i).to_numpy() for i in range(4))
            document = np.repeat(np.arange(len(batch)), each)
            at = runs.first[document] + word
            # Different texts may have the same number; the fingerprint tells the right one.
            here = at < runs.first[document + 1]
            for size in range(LONGEST + 1):
                rows = np.flatnonzero(here)
                rows = rows[runs.whole(at[rows], max(size, 1))]
                keys, check = runs.fingerprints(at[rows], size)
                same = keys == key[rows]
                rows, check = rows[same], check[same]
                here[rows] = False
                yield pa.RecordBatch.from_arrays(
                    [pa.array([runs.langs[d] for d in document[rows].tolist()], pa.string()),
                     pa.array(np.full(len(rows), size, np.int32)),
                     pa.array([runs.spell(a, size) for a in at[rows].tolist()], pa.string()),
                     pa.array(n[rows]), pa.array(key[rows]), pa.array(checks[rows] == n[rows] * check)],
                    ["lang", "size", "phrase", "f", "key", "sure"])

    spelled = stored(docs.join(wanted, "row").select("lang", "text", "wanted").mapInArrow(
        spell, "lang string, size int, phrase string, f long, key long, sure boolean").dropDuplicates(["key"]), "phrases")
    found = spelled.where("sure").select("lang", "size", "phrase", "f")
    unsure = spelled.where("not sure").select("key")
    if unsure.isEmpty():
        return found
    return found.union(_count_by_words(docs, unsure, fingerprint_bits).where(F.col("f") >= least))


def _count_by_words(docs: DataFrame, keys: DataFrame, bits: int) -> DataFrame:
    """Count all runs with one of these keys by their words, for keys that different phrases share."""
    members = docs.sparkSession.sparkContext.broadcast(key_bitmap(keys))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _BATCH_BYTES):
            runs, found = WordRuns(batch, bits), Counter()
            for size in range(LONGEST + 1):
                at = np.arange(len(runs.starts))
                at = at[runs.whole(at, max(size, 1))]
                key = runs.fingerprints(at, size)[0]
                shared = _member(members.value, key)
                found.update((runs.langs[runs.document[a]], size, runs.spell(a, size), k)
                             for a, k in zip(at[shared].tolist(), key[shared].tolist()))
            rows = [(*row, n) for row, n in found.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("lang", "size", "phrase", "key", "f"), r)) for r in rows], pa.schema(
                [("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("key", pa.int64()), ("f", pa.int64())]))

    return (docs.mapInArrow(count, "lang string, size int, phrase string, key long, f long").join(keys, "key", "left_semi")
            .groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language that hold together best.

    A phrase of two to four words with ``a`` >= ``least`` occurrences is cut in two
    where it holds together worst; with ``l`` and ``r`` occurrences of the two parts its
    score is 2,000,000 a / (l + r), rounded down. Phrases are left out if a longer one
    around them has at least ``covered`` percent of their occurrences.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score. Equal
    scores are ordered by occurrences, then by the phrase's bytes. See ``frequent_runs``
    for words and odd rows. Languages without such phrases give no rows.
    """
    runs = stored(frequent_runs(docs, least, lang_col, text_col), "frequent")
    words = F.split("phrase", " ")
    part = lambda first, size: F.array_join(F.slice(words, first, size), " ")
    cuts = (runs.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"),
                                          F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("left", part(F.lit(1), F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("size"))))
    known = runs.where(f"size between 1 and {LONGEST - 1}")
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div cast(l + r as decimal(20,0))")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = F.array(*[F.when(F.col("size") >= first + size, part(F.lit(first + 1), F.lit(size)))
                      for size in range(2, LONGEST) for first in range(LONGEST - size + 1)])
    around = (runs.where("size > 2").withColumn("inner", F.explode(inner)).where(F.col("inner").isNotNull() & (F.col("inner") != F.col("phrase")))
              .groupBy("lang", F.col("inner").alias("phrase")).agg(F.max("f").alias("around")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(100 * F.coalesce("around", F.lit(0)) < covered * F.col("a")))
    # A language's phrases are ranked in parts first, so that only the best of each part meet in one task.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_PARTS))
    ranked = kept.withColumn("part", part_of)
    for groups in (["lang", "part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= top)
    return (ranked.join(runs.where("size = 0").select("lang", F.col("f").alias("n")), "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
