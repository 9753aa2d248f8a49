"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct five-word shingles (ASCII upper case
lowered). Documents are linked when the sets' Jaccard similarity reaches the
threshold, and every connected group of links is one class of duplicates.

1. Each document gets ``bands * rows`` minima, of which only the low bits are
   kept, packed into longs; each band of minima is hashed to a bucket key.
2. Documents with the same set are one node. A node sharing a bucket with others
   is compared with the bucket's first node, so a group of n copies costs n
   comparisons. The signatures' equal bits, corrected for chance, give the
   similarity; pairs well below the threshold stop here.
3. The rest are confirmed on the full sets.
4. Buckets that still hold several components are compared across components, so
   no link is lost to the choice of the first node. Large groups just below the
   threshold would pass as candidates here, so a finer signature sorts them out.

With 64 bands of 6 rows a pair at the threshold of 0.75 is missed with
probability 4e-6, and closer pairs far less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from weft.llm.components import connected_components, stored
from weft.llm.words import LOWER, hash_spans, mix, small_batches, split_words, text_bytes, window_hashes

SHINGLE_WORDS = 5
# Minima in the signature that tells apart pairs near the threshold, one bit each.
FINE_MINIMA = 4096


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of one to four words is one shingle."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, docs = split_words(data, offsets)
    words = hash_spans(data, starts, ends)
    shingles = window_hashes(words, SHINGLE_WORDS)
    for a, b in zip(docs[:-1].tolist(), docs[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(shingles[a:b - SHINGLE_WORDS + 1])
        elif b > a:
            yield window_hashes(words[a:b], b - a)
        else:
            yield np.zeros(0, np.uint64)


def _odd_numbers(draws: np.random.Generator, count: int) -> np.ndarray:
    return draws.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _packed(least: np.ndarray, bit: int = 0) -> np.ndarray:
    return np.packbits((least >> np.uint32(bit)) & np.uint32(1)).view(np.int64)


def _minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    values = mix(shingles).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    block = max(16, (1 << 17) // len(factors))
    for i in range(0, len(values), block):
        hashed = values[i:i + block, None] * factors
        np.minimum(least, (hashed ^ (hashed >> np.uint32(15))).min(axis=0), out=least)
    return least


_SIGNED = "id long, n_shingles long, set_high long, set_low long, signature array<long>, keys array<long>"


def signatures(docs: DataFrame, id_col: str, text_col: str, bands: int, rows: int, bits: int) -> DataFrame:
    """Set size, set fingerprint, packed low bits of the minima and bucket keys of each document."""
    draws = np.random.default_rng(5)
    factors = _odd_numbers(draws, bands * rows)
    salts = draws.integers(0, 1 << 63, bands, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            out = []
            for shingles in shingle_sets(batch.column("text")):
                if not len(shingles):
                    out.append((0, 0, 0, None, None))
                    continue
                least = _minima(shingles, factors)
                planes = [_packed(least, b) for b in range(bits)]
                keys = salts.copy()
                for column in least.reshape(bands, rows).T:
                    keys = mix(keys + column)
                out.append((len(shingles), int(shingles.sum().view(np.int64)),
                            int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum().view(np.int64)),
                            np.concatenate(planes), keys.view(np.int64)))
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 *(pa.array(c, pa.list_(pa.int64())) for c in columns[3:])],
                ["id", "n_shingles", "set_high", "set_low", "signature", "keys"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(sign, _SIGNED)


def estimated_similarity(left: Column, right: Column, count: int, bits: int) -> Column:
    """Jaccard similarity by the share of minima whose low bits all agree, less what agrees by chance."""
    longs = count // 64
    differing = sum(F.bit_count(_any([left[b * longs + i].bitwiseXOR(right[b * longs + i]) for b in range(bits)]))
                    for i in range(longs))
    chance = 2.0 ** -bits
    return (1 - differing / count - chance) / (1 - chance)


def _any(parts: list[Column]) -> Column:
    total = parts[0]
    for part in parts[1:]:
        total = total.bitwiseOR(part)
    return total


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left, right = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(confirm, "a long, b long"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75,
                           bands: int = 64, rows: int = 6, bits: int = 1) -> DataFrame:
    """Class of near duplicates of every document.

    Returns one row per input row: ``id_col``, n_shingles, component_id (smallest
    id of the class) and set_high and set_low, a fingerprint of the shingle set.
    ``bands * rows`` must be a multiple of 64.

    Null and wordless texts have no shingles and are alone in their class, as are
    rows with a null id, whose component_id is null. Repeated rows are in one
    class. Other columns are not read. No rows give no rows.
    """
    spark, count = docs.sparkSession, bands * rows
    signed = stored(signatures(docs, id_col, text_col, bands, rows, bits), "signatures")
    nodes = stored(signed.where("n_shingles > 0 and id is not null").groupBy("set_high", "set_low")
                   .agg(F.min(F.struct("id", "n_shingles", "signature", "keys")).alias("n"))
                   .select("set_high", "set_low", "n.*").withColumnRenamed("id", "node"), "nodes")

    # Members of buckets that hold several nodes, with the bucket's first node.
    members = nodes.select("node", F.explode("keys").alias("key"))
    firsts = (members.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .where("first < last").select("key", "first"))
    members = stored(members.join(firsts, "key"), "members")

    # 0.6 of the threshold's distance to chance is over five standard errors below it.
    signature = nodes.select("node", "signature", "n_shingles")
    alike = lambda a, b: (estimated_similarity(F.col(f"{a}.signature"), F.col(f"{b}.signature"), count, bits)
                          >= percent / 100 - 0.18) & (
        100 * F.least(f"{a}.n_shingles", f"{b}.n_shingles") >= percent * F.greatest(f"{a}.n_shingles", f"{b}.n_shingles"))
    pairs = members.where("first <> node").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    pairs = stored(pairs.join(signature.alias("x"), F.col("a") == F.col("x.node"))
                   .join(signature.alias("y"), (F.col("b") == F.col("y.node")) & alike("x", "y"))
                   .select("a", "b"), "pairs")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _odd_numbers(np.random.default_rng(6), FINE_MINIMA)
        for batch in small_batches(batches, "text"):
            sets = list(shingle_sets(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array([_packed(_minima(s, factors)) for s in sets], pa.list_(pa.int64()))],
                ["node", "shingles", "fine"])

    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("string").alias("text"))
    shared = members.select("node").distinct()
    full = stored(texts.join(shared, "node", "left_semi")
                  .mapInArrow(full_sets, "node long, shingles binary, fine array<long>"), "sets")
    sets = full.select("node", "shingles")
    links = stored(_confirmed(pairs, sets, percent), "links")
    components = stored(connected_components(spark, links), "components")

    # Buckets whose nodes are not yet in one component: compare across components.
    placed = members.join(components, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    open_keys = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low < high").select("key"))
    rest = stored(placed.join(open_keys, "key", "left_semi").join(nodes.drop("set_high", "set_low"), "node")
                  .join(full.select("node", "fine"), "node"), "open")
    # Over four standard errors below the threshold.
    differing = F.aggregate(F.zip_with("x.fine", "y.fine", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                            lambda total, n: total + n)
    closer = 1 - 2 * differing / FINE_MINIMA >= percent / 100 - 0.045
    # A pair that shares several buckets is compared in the first of them only.
    first_shared = F.array_intersect("x.keys", "y.keys")[0] == F.col("x.key")
    across = (rest.alias("x").join(rest.alias("y"), (F.col("x.key") == F.col("y.key"))
                                   & (F.col("x.node") < F.col("y.node"))
                                   & (F.col("x.component") != F.col("y.component"))
                                   & alike("x", "y") & first_shared & closer)
              .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    across = stored(across.join(pairs, ["a", "b"], "left_anti"), "across")
    more = _confirmed(across, sets, percent)
    components = connected_components(spark, links.union(more))

    classes = nodes.join(components, "node", "left").select(
        "set_high", "set_low", F.coalesce("component", "node").alias("component"))
    return (signed.join(classes, ["set_high", "set_low"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
                    "set_high", "set_low"))
