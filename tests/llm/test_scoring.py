"""Quality, toxicity and language models: exact formulas and odd rows. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from weft.llm.language_id import fit_languages
from weft.llm.quality import BINS, STATISTICS, WORD_BITS, QualityModel, _features, fit_quality, text_statistics
from weft.llm.toxicity import fit_toxicity

GOOD, BAD = "The river runs past old stone houses.", "buy now !!! click click click $$$"


def test_pairs_summed_in_linear_time_equal_all_pairs():
    draw = np.random.default_rng(1)
    width = (1 << WORD_BITS) + STATISTICS * BINS
    model = QualityModel(np.sort(draw.random((STATISTICS, BINS - 1)), axis=1), 0.3, draw.normal(size=width), draw.normal(size=(width, 3)))
    measured = text_statistics(pa.array([GOOD, BAD, "", None, "a a a b", GOOD * 20]))
    rows, features, values = _features(model.edges, *measured)
    want = []
    for text in range(6):
        own = [(f, v) for r, f, v in zip(rows, features, values) if r == text]
        total = model.bias + sum(model.weights[f] * v for f, v in own)
        for i, (f, v) in enumerate(own):
            total += sum(model.vectors[f] @ model.vectors[g] * v * w for g, w in own[i + 1:])
        want.append(total)
    assert np.allclose(model.raw_scores(*measured), want)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, very long and repeated texts, in a table whose columns are named like those used inside."""
    draw = random.Random(2)
    long = " ".join("".join(draw.choices("abcdefg é", k=6)) for _ in range(300_000))
    texts = [GOOD, GOOD, BAD, BAD, "", "", None, None, " \n\t", long, "\x00", "漢字" * 50]
    return spark.createDataFrame([(i % 5, t, "x", 7, 0.5, None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, row string, label int, bits double, lang string")


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_odd_texts_are_scored(spark, odd, fit):
    examples = spark.createDataFrame([(GOOD, 1.0), (BAD, 0.0), ("", 0.0), (None, 1.0)] * 20, "text string, label double")
    model = fit(examples)
    scored = model.score(odd)
    assert scored.columns == [*odd.columns, "score"]
    rows = scored.collect()
    assert len(rows) == odd.count() and all(0 <= r.score <= 1 for r in rows)
    by_text = {}
    for r in rows:
        by_text.setdefault(r.text or "", set()).add(r.score)
    assert all(len(scores) == 1 for scores in by_text.values())
    assert min(by_text[GOOD]) > max(by_text[BAD])
    assert model.score(odd.limit(0)).count() == 0
    assert model.score(scored).columns == scored.columns
    assert {r.score for r in fit(examples.limit(0)).score(odd).collect()} == {0.5}


def test_odd_texts_have_a_language(spark, odd):
    examples = spark.createDataFrame([(GOOD, "en"), ("漢字仮名", "ja"), (None, "en"), ("x", None)], "text string, lang string")
    scored = fit_languages(examples).predict(odd)
    assert scored.columns == [*odd.columns, "lang_pred", "score"]
    found = {}
    for r in scored.collect():
        found.setdefault(r.text or "", set()).add((r.lang_pred, r.score))
    assert all(len(f) == 1 for f in found.values())
    assert found[""] == found[" \n\t"] == found["\x00"] == {("und", 0.0)}
    assert {p for p, _ in found[GOOD] | found["漢字" * 50]} == {"en", "ja"}
    assert fit_languages(examples).predict(odd.limit(0)).count() == 0
