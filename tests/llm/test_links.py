"""Near-duplicate classes against all pairs of full shingle sets. All texts are made up for the tests."""

import random

from weft.llm.near_duplicates import near_duplicate_classes


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_classes_hold_every_link_that_all_pairs_have(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    texts = []
    for length in (8, 30, 120, 400):
        for _ in range(20):
            base = [word() for _ in range(length)]
            texts.append(base)
            # Copies from nearly equal to just too different.
            for changes in range(1, 9):
                copy = list(base)
                for at in draw.sample(range(length), max(1, min(length, changes * length // 150))):
                    copy[at] = word()
                texts.append(copy)
    draw.shuffle(texts)
    texts = [" ".join(t) for t in texts]
    sets = [_shingles(t) for t in texts]
    smallest, links = list(range(len(texts))), 0

    def root(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    for i, left in enumerate(sets):
        for j in range(i):
            common = len(left & sets[j])
            if common and 100 * common >= 75 * (len(left) + len(sets[j]) - common):
                links += 1
                a, b = sorted((root(i), root(j)))
                smallest[b] = a
    rows = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert links > 200
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), root(i)) for i, s in enumerate(sets)}
