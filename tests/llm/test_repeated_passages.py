"""Memory and answers of the task that compares the hashes of all groups. The hashes are made up for the tests."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute

from weft.llm.repeated_passages import _answer, _Question


def test_hashes_are_compared_in_little_memory():
    draw = np.random.default_rng(3)
    hashes = [draw.integers(0, 1 << 21, 60_000, dtype=np.uint64) << np.uint64(43) for _ in range(20)]
    questions = [_Question(h, draw.random(len(h)) < 0.3, 40, 1) for h in hashes]
    offers = pa.concat_tables([q.offers(part) for part, q in enumerate(questions)]).combine_chunks()
    tracemalloc.start()
    answers = _answer(offers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 * sum(offers["size"].to_pylist())
    count = Counter(np.concatenate(hashes).tolist())
    for part, question in enumerate(questions):
        found = question.repeated(answers.filter(pa.compute.equal(answers["part"], part)))
        asked = question.asked[question.place]
        assert found[asked].tolist() == [count[h] > 1 for h in hashes[part][asked].tolist()]
