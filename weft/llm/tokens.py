"""Token ids of whole columns of text under a byte-level BPE vocabulary.

A text is cut where white space follows another character. No token crosses such
a cut, so every distinct piece is encoded once and its ids are reused; the pieces
are found and put together for a whole column at once.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from weft.llm.words import IS_WORD, hash_spans, ragged, text_bytes

# How byte-level BPE divides a text before merging: contractions, letters, digits, other signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED_PIECES = 1 << 20


def _byte_of_sign() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as signs from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ColumnTokenizer:
    """Encodes columns of text with the vocabulary of a ``tokenizers`` JSON file.

    The file must hold a byte-level BPE whose ids follow the order of merges.
    Special tokens written in a text are ordinary text. Null texts have no ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        signs, merges = _byte_of_sign(), model["merges"]
        joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
        ids = [model["vocab"][m] for m in joined]
        if ids != sorted(ids):
            raise ValueError(f"{path}: token ids do not follow the order of merges")
        known = [*signs, *joined]
        ranks = {bytes(signs[s] for s in token): model["vocab"][token] for token in known}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, number in ranks.items():
            self._token_bytes[number] = len(token)
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._first, self._count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and where each text's ids start (one more entry than texts)."""
        data, offsets = text_bytes(texts)
        starts = _piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, sample, place = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        at = self._look_up(hashes, data, starts[sample], ends[sample])
        counts = self._count[at][place]
        ids = self._ids[ragged(self._first[at][place], counts)]
        before = np.append(0, np.cumsum(counts))
        return ids, before[np.searchsorted(starts, offsets)]

    def _look_up(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places of the pieces among those encoded so far, after encoding the new ones."""
        if len(self._known) > _CACHED_PIECES:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self._known, assume_unique=True))
        if len(new):
            # Pieces that start with white space can be encoded as one text; the others one by one.
            alone = IS_WORD[data[starts[new]]]
            new = np.concatenate([new[alone], new[~alone]])
            single = [self._encoding.encode_to_numpy(data[a:b].tobytes().decode(), disallowed_special=())
                      for a, b in zip(starts[new[:alone.sum()]].tolist(), ends[new[:alone.sum()]].tolist())]
            rest = new[alone.sum():]
            size = ends[rest] - starts[rest]
            text = data[ragged(starts[rest], size)].tobytes().decode()
            ids = self._encoding.encode_to_numpy(text, disallowed_special=())
            reached = np.cumsum(self._token_bytes[ids])
            closed = np.searchsorted(reached, np.cumsum(size), side="left") + 1
            counts = np.concatenate([np.array([len(s) for s in single], np.int64), np.diff(closed, prepend=0)])
            first = len(self._ids) + np.cumsum(counts) - counts
            self._ids = np.concatenate([self._ids, *single, ids]).astype(np.uint32)
            known = np.concatenate([self._known, hashes[new]])
            order = np.argsort(known)
            self._known = known[order]
            self._first = np.concatenate([self._first, first])[order]
            self._count = np.concatenate([self._count, counts])[order]
        return np.searchsorted(self._known, hashes)


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts start, and ASCII white space that follows a character which is surely none."""
    cut = np.zeros(len(data), bool)
    word = IS_WORD[data] & ~((data >= 28) & (data < 32))
    cut[1:] = ~IS_WORD[data[1:]] & word[:-1]
    # White space outside ASCII ends in C2 xx or in E1, E2 or E3 xx xx.
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ColumnTokenizer:
    """The tokenizer of a vocabulary file, loaded once per worker process."""
    return ColumnTokenizer(path)
