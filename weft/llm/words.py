"""Words of whole columns of text at once: splitting, hashing and rolling windows.

The functions work on the UTF-8 bytes of an Arrow column, so one call handles
every text of a batch without a Python loop over texts or words. A word is a run
of bytes other than the ASCII white space characters (space, \\t, \\n, \\v, \\f,
\\r). Null texts have no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_WORD = np.ones(256, bool)
IS_WORD[[32, *range(9, 14)]] = False
# Letters and digits: words without the signs around them.
IS_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes kept of an eight-byte load when so many bytes of a word are left.
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_LONG_WORD = 1024


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; different values stay different."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    return x


def small_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``max_bytes``; a longer text stays whole."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts (one more entry than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray,
                is_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of the first word of each text."""
    word = is_word[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    full = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][full]
    first[edge] = word[edge]
    edge = offsets[1:][full] - 1
    last[edge] = word[edge]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = ends - starts
    hashes = mix((eight[starts] & _KEEP[np.minimum(length, 8)]) ^ (length.astype(np.uint64) << np.uint64(56)))
    more = np.flatnonzero((length > 8) & (length <= _LONG_WORD))
    done = 8
    while more.size:
        left = length[more] - done
        hashes[more] = mix(hashes[more] + (eight[starts[more] + done] & _KEEP[np.minimum(left, 8)]))
        more = more[left > 8]
        done += 8
    for i in np.flatnonzero(length > _LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values, by doubling; windows may cross texts."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, size, power, step = None, 0, hashes, 1
    while True:
        if width & step:
            total = power if total is None else _pair(total, power, size)
            size += step
        if size == width:
            return total[:count]
        power = _pair(power, power, step)
        step *= 2


def _pair(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
    right = right[gap:]
    n = min(len(left), len(right))
    return mix(left[:n] * np.uint64(0x9E3779B97F4A7C15) + right[:n])


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... (count of them) for each pair, one after the other."""
    total = np.cumsum(counts)
    return np.repeat(starts - total + counts, counts) + np.arange(total[-1] if len(total) else 0)
