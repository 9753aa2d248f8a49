"""Cross-validated naive Bayes against plain Python over whole tables and made-up rows."""

import hashlib
import math
from collections import Counter, defaultdict

import pytest

from compare import data_dir
from weft.operators.bayes_groups import cross_validate
from weft.operators.numeric import numeric_rows
from weft.plans.lines import parsed_lines
from weft.plans.models import tune_naive_bayes

SMOOTHINGS = (0.1, 1.0, 10.0)


def plain(rows):
    """{(file, smoothing): (rows, right, best)} of (file, fold, label, features) tuples."""
    files = defaultdict(list)
    for file, *row in rows:
        files[file].append(row)
    out = {}
    for file, own in files.items():
        if len({fold for fold, _, _ in own}) == 1:
            continue
        right = dict.fromkeys(SMOOTHINGS, 0)
        for held in {fold for fold, _, _ in own}:
            train = defaultdict(list)
            for fold, label, features in own:
                if fold != held:
                    train[label].append(features)
            n = sum(map(len, train.values()))
            for s in SMOOTHINGS:
                model = {}
                for label, members in train.items():
                    sums = [math.fsum(c) for c in zip(*members)]
                    model[label] = (math.log((len(members) + s) / (n + len(train) * s)),
                                    [math.log((x + s) / (math.fsum(sums) + len(sums) * s)) for x in sums])
                for fold, label, features in own:
                    if fold == held:
                        scores = {c: p + math.fsum(x * w for x, w in zip(features, ws)) for c, (p, ws) in model.items()}
                        top = max(scores.values())
                        right[s] += min(c for c, v in scores.items() if v >= top - 1e-9) == label
        best = min(s for s in SMOOTHINGS if right[s] == max(right.values()))
        out |= {(file, s): (len(own), right[s], s == best) for s in SMOOTHINGS}
    return out


def found(df):
    return {(r.file_id, r.smoothing): (r.n_rows, r.n_correct, r.best) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_labelled_files_equal_plain_python(spark, scale):
    root = data_dir(scale)
    nums = numeric_rows(parsed_lines(spark, root, kinds=["labelled"]), finite=True, non_negative=True, min_fields=2).collect()
    widths = defaultdict(Counter)
    for r in nums:
        widths[r.file_id][len(r["values"])] += 1
    width = {f: max(c, key=lambda w: (c[w], w)) for f, c in widths.items()}
    fold = lambda line: int(hashlib.md5(f"666:{line}".encode()).hexdigest()[:8], 16) % 5
    want = plain([(r.file_id, fold(r.line_id), r["values"][0], r["values"][1:]) for r in nums
                  if len(r["values"]) == width[r.file_id]])
    assert found(tune_naive_bayes(spark, root)) == want and want


def test_ties_unseen_labels_and_files_in_one_fold(spark):
    rows = [(1, 0, 1.0, [2.0, 0.0]), (1, 1, 0.0, [2.0, 0.0]), (1, 2, 1.0, [2.0, 0.0]), (1, 3, 0.0, [2.0, 0.0]),
            (2, 4, 0.0, [1.0]), (2, 4, 1.0, [1.0]),  # one fold only
            (3, 0, 5.0, [0.0, 0.0]), (3, 1, 7.0, [0.0, 0.0])]  # neither label is seen by the other fold
    df = spark.createDataFrame(rows, "file_id long, fold int, label double, features array<double>")
    got = found(cross_validate(df, SMOOTHINGS, 5))
    assert got == plain(rows) and {f for f, _ in got} == {1, 3}
    assert got[3, 0.1] == (2, 0, True)
    assert cross_validate(df.where("false"), SMOOTHINGS, 5).count() == 0
