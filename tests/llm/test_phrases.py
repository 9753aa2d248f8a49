"""Phrases and their counts against plain Python over made-up texts."""

import collections
import random
import re

import pytest

from weft.llm.phrases import collocations, frequent_runs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOC = "doc_id long, lang string, text string, n long, f int, key int"


def runs_of(rows):
    """Occurrences of all runs of up to four words, by language."""
    found = collections.defaultdict(collections.Counter)
    for _, lang, text, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            found[lang or "und"][""] += len(words)
            for size in range(1, 5):
                found[lang or "und"].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    return found


def best_phrases(found, least, top):
    rows = []
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if a >= least and " " in p}
        inside = set()
        for phrase, a in often.items():
            words = phrase.split(" ")
            parts = {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)} - {phrase}
            inside |= {p for p in parts if 100 * a >= 80 * counts[p]}
        scored = []
        for phrase in often.keys() - inside:
            words = phrase.split(" ")
            cuts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * often[phrase] // (left + right), k, left, right)
                                        for k, (left, right) in enumerate(cuts))
            scored.append((-score, -often[phrase], phrase.encode(), phrase, left, right))
        rows += [(lang, i + 1, phrase, -a, left, right, counts[""], -score)
                 for i, (score, a, _, phrase, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    """Repeated rows, line breaks and signs between words, odd white space, empty and null values, one long text."""
    draw = random.Random(4)
    vocabulary = ["en", "es", "the", "The", "cat", "sat", "été", "ÉTÉ", "a-b", "x\x1cy", "日本"]
    marks = [" ", " ", " ", "  ", "\t", ", ", "\n", "\x0b", ".", " ?", " "]
    rows = [(i, draw.choice(["en", "es", None, "und"]),
             "".join(draw.choice(vocabulary) + draw.choice(marks) for _ in range(draw.randint(0, 40)))) for i in range(150)]
    rows += [(900, "en", "of the sea " * 3000), (901, "en", None), (902, "en", ""), (None, "fr", " .. "), (3, "en", "the cat sat")]
    return [(*row, 1, 2, 3) for row in rows + rows[:20]]


def test_phrases_equal_a_plain_count(spark, texts):
    docs = spark.createDataFrame(texts, DOC).repartition(5)
    for least, top in ((3, 40), (12, 2000)):
        want = best_phrases(runs_of(texts), least, top)
        assert sorted(map(tuple, collocations(docs, least, top).collect())) == want and len(want) > 10
    assert collocations(docs.limit(0)).count() == 0


def test_phrases_that_share_a_fingerprint_are_counted_by_their_words(spark, texts):
    docs = spark.createDataFrame(texts, DOC)
    want = {(lang, phrase, n) for lang, counts in runs_of(texts).items() for phrase, n in counts.items() if n >= 5}
    for bits in (64, 10):
        assert {(r.lang, r.phrase, r.f) for r in frequent_runs(docs, 5, fingerprint_bits=bits).collect()} == want
