"""Packing in one pass: every token once, nothing padded, few windows open."""

import collections
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from weft.llm.open_windows import OpenWindows, last_windows, pack_as_they_come


def test_packing_in_one_pass_is_an_exact_round_trip(spark, vocabulary):
    draw = random.Random(1)
    texts = [" ".join(draw.choices(["some", "words", "été", "日本", "x1"], k=draw.randint(0, 400))) for _ in range(120)]
    texts += [None, "", " ", "long " * 30_000, texts[0], texts[0]]
    library = Tokenizer.from_file(vocabulary)
    want = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, length int, row string")
    documents, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in pack_as_they_come(docs.repartition(3), vocabulary, capacity=256, open_windows=4).collect():
        assert zlib.crc32(want[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.doc_tokens == len(want[r.doc_id])
        documents[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    gapless = lambda pieces: all(a + n == b for (a, n), (b, _) in zip(sorted(pieces), sorted(pieces)[1:])) and min(pieces)[0] == 0
    assert all(map(gapless, [*documents.values(), *sequences.values()]))
    assert {i: sum(n for _, n in p) for i, p in documents.items()} == {i: len(ids) for i, ids in want.items()}
    sizes = [sum(n for _, n in p) for p in sequences.values()]
    assert all(size & size - 1 == 0 and size <= 256 for size in sizes)
    assert len([size for size in sizes if size < 256]) <= 8
    same = spark.createDataFrame([(None, "a b")] * 3, "doc_id long, text string")
    assert sum(r.length for r in pack_as_they_come(same, vocabulary).collect()) == 9
    assert pack_as_they_come(docs.limit(0), vocabulary).count() == 0


def test_documents_stay_whole_where_they_fit():
    windows = OpenWindows(10, 2)
    for document, length in enumerate([6, 7, 3, 4, 8, 9]):
        windows.add(document, length)
        assert len(windows.open) <= 2
    # 3 goes to 7 and 4 to 6, the best fit; 9 fits in no window and fills up the fullest.
    assert windows.full == [[(1, 0, 7), (2, 0, 3)], [(0, 0, 6), (3, 0, 4)]]
    windows.add(6, 5)
    assert windows.full[2:] == [[(5, 0, 9), (6, 0, 1)]]


@pytest.mark.parametrize("total,ends", [(0, []), (16, []), (29, [24, 28, 29]), (8, [8]), (17, [17])])
def test_what_fills_no_window_is_cut_into_powers_of_two(total, ends):
    assert last_windows(total, 16) == ends
