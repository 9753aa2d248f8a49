"""Model jobs over the tables: brute-force counts, closed forms and laws."""

import math
from collections import Counter
from itertools import combinations

import pytest

from compare import data_dir, duck
from weft.plans import models
from weft.plans.lines_sql import PARSED_LINES_CTE

ROOT_SCALE = "sf0.01"


@pytest.fixture(scope="module")
def root():
    return data_dir(ROOT_SCALE)


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def _lines(con, kind):
    sql = f"WITH {PARSED_LINES_CTE} SELECT fields FROM parsed WHERE kind = '{kind}'"
    return [r[0] for r in con.execute(sql).fetchall()]


def brute_force_itemsets(baskets, min_support):
    """All itemsets in at least ceil(min_support * n) baskets, level by level."""
    need = math.ceil(min_support * len(baskets))
    sets = [frozenset(b) for b in baskets]
    counts = Counter(i for s in sets for i in s)
    frequent = {frozenset([i]): c for i, c in counts.items() if c >= need}
    level = list(frequent)
    size = 1
    while level:
        size += 1
        items = sorted({i for s in level for i in s})
        cands = {frozenset(c) for s in level for c in combinations(items, size) if s < frozenset(c)}
        cands = {c for c in cands if all(frozenset(x) in frequent for x in combinations(c, size - 1))}
        level = []
        for c in cands:
            n = sum(1 for s in sets if c <= s)
            if n >= need:
                frequent[c] = n
                level.append(c)
    return {tuple(sorted(k)): v for k, v in frequent.items()}


def test_frequent_itemsets(spark, root, con):
    got = {tuple(r["items"]): r["freq"] for r in models.frequent_itemsets(spark, root).collect()}
    assert got == brute_force_itemsets(_lines(con, "basket"), 0.01)


def test_clean_basket_itemsets(spark, root, con):
    baskets = [{x.strip().lower() for x in b} - {""} for b in _lines(con, "basket")]
    got = {tuple(r["items"]): r["freq"] for r in models.clean_basket_itemsets(spark, root).collect()}
    assert got == brute_force_itemsets([b for b in baskets if b], 0.01)


def test_word2vec_vocabulary(spark, root, con):
    counts = Counter(t for s in _lines(con, "sentence") for t in s)
    got = {r.word: len(r.vector) for r in models.word2vec_train(spark, root).collect()}
    assert got == {w: 50 for w, n in counts.items() if n >= 5}


def test_word2vec_neighbours_laws(spark, root):
    rows = models.word2vec_neighbours(spark, root).collect()
    by_word = {}
    for r in rows:
        assert -1.0 <= r.similarity <= 1.0 and r.neighbour != r.word
        by_word.setdefault(r.word, []).append((r.rank, r.neighbour, r.similarity))
    assert len(by_word) == 20
    for ranked in by_word.values():
        ranked.sort()
        assert [x[0] for x in ranked] == [1, 2, 3, 4, 5]
        assert len({x[1] for x in ranked}) == 5
        assert all(a[2] >= b[2] for a, b in zip(ranked, ranked[1:]))


def _training(con):
    sql = f"""WITH {PARSED_LINES_CTE}
        SELECT line_id, fields FROM parsed WHERE file_id = 1 ORDER BY line_id"""
    out = []
    for line_id, fields in con.execute(sql).fetchall():
        try:
            vals = [float(x) for x in fields]
        except ValueError:
            continue
        if len(vals) >= 2 and all(math.isfinite(v) and v >= 0 for v in vals):
            out.append((line_id, vals[0], vals[1:]))
    return out


def test_weights_laws(spark, root):
    for job in (models.logistic_binary, models.svm_train):
        w = {r.feature: r.weight for r in job(spark, root).collect()}
        assert w[0] > 0 and w[1] < 0
        assert all(min(abs(w[0]), abs(w[1])) > abs(v) for f, v in w.items() if f > 1)
    imp = {r.feature: r.importance for r in models.decision_tree_train(spark, root).collect()}
    assert abs(sum(imp.values()) - 1) < 1e-9 and all(v >= 0 for v in imp.values())
    assert set(sorted(imp, key=imp.get)[-2:]) == {0, 1}


def test_naive_bayes_closed_form(spark, root, con):
    rows = _training(con)
    labels = sorted({lab for _, lab, _ in rows})
    n, d, k = len(rows), len(rows[0][2]), len(labels)
    want = {}
    for c in labels:
        members = [f for _, lab, f in rows if lab == c]
        s_cj = [sum(f[j] for f in members) for j in range(d)]
        for j in range(d):
            want[(c, j)] = (math.log((len(members) + 1) / (n + k)), math.log((s_cj[j] + 1) / (sum(s_cj) + d)))
    got = {(r.label, r.feature): (r.log_prior, r.log_likelihood) for r in models.naive_bayes_train(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (p, q) in want.items():
        assert abs(got[key][0] - p) < 1e-9 and abs(got[key][1] - q) < 1e-9


def test_predictions(spark, root, con):
    labels = {i: lab for i, lab, _ in _training(con)}
    for job, floor in ((models.predict_logistic, 0.9), (models.predict_tree, 0.8), (models.predict_svm, 0.85),
                       (models.predict_naive_bayes, 0.0)):
        got = {r.line_id: r.prediction for r in job(spark, root).collect()}
        assert got.keys() == labels.keys()
        assert sum(got[i] == labels[i] for i in labels) >= floor * len(labels)
    probs = models.predict_logistic(spark, root).collect()
    assert all(0 <= r.probability <= 1 and r.prediction == float(r.probability > 0.5) for r in probs)


def test_naive_bayes_prediction_is_best_score(spark, root, con):
    rows = _training(con)
    params = {}
    for r in models.naive_bayes_train(spark, root).collect():
        params.setdefault(r.label, [r.log_prior, {}])[1][r.feature] = r.log_likelihood
    got = {r.line_id: r.prediction for r in models.predict_naive_bayes(spark, root).collect()}
    for line_id, _, f in rows:
        scores = {c: p + sum(f[j] * ll[j] for j in range(len(f))) for c, (p, ll) in params.items()}
        best = max(scores.values())
        assert got[line_id] == min(c for c, s in scores.items() if s >= best - 1e-9 * abs(best))


def test_holdout_accuracy(spark, root):
    got = {r.model: (r.test_rows, r.accuracy) for r in models.holdout_accuracy(spark, root).collect()}
    assert set(got) == {"logistic", "svm", "tree", "naive_bayes"}
    floors = {"logistic": 0.85, "svm": 0.85, "tree": 0.8, "naive_bayes": 0.7}
    assert all(got[m][1] >= floors[m] for m in floors)
    assert len({t for t, _ in got.values()}) == 1


def test_logistic_multiclass(spark, root):
    rows = models.logistic_multiclass(spark, root).collect()
    assert rows and all(r.prediction in (0.0, 1.0, 2.0) for r in rows)
    assert sum(r.prediction == r.label for r in rows) >= 0.85 * len(rows)


def _sq(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def test_kmeans_laws(spark, root):
    from weft.plans.models import _clean_points

    pts = {r.line_id: (r.file_id, r["values"]) for r in _clean_points(spark, root).collect()}
    model = models.kmeans_train(spark, root).collect()
    centres = {}
    for r in model:
        centres.setdefault(r.file_id, {})[r.cluster] = (r.size, r.centre)
    assigned = {r.line_id: (r.file_id, r.cluster) for r in models.predict_kmeans(spark, root).collect()}
    assert assigned.keys() <= pts.keys()
    for f, cs in centres.items():
        members = {c: [pts[i][1] for i, (ff, cc) in assigned.items() if ff == f and cc == c] for c in cs}
        assert sum(size for size, _ in cs.values()) == sum(len(m) for m in members.values())
        for c, (size, centre) in cs.items():
            assert len(members[c]) == size
            if size:
                mean = [sum(col) / size for col in zip(*members[c])]
                assert _sq(mean, centre) <= 1e-6 * (1 + sum(x * x for x in mean))
        near = 0
        for c, ms in members.items():
            for p in ms:
                dists = [_sq(p, cs[j][1]) for j in sorted(cs)]
                near += dists.index(min(dists)) == c
        assert near >= 0.99 * sum(len(m) for m in members.values())


def test_kmeans_cost_by_k(spark, root):
    from weft.plans.models import _clean_points

    by_file = {}
    for r in _clean_points(spark, root).collect():
        by_file.setdefault(r.file_id, []).append(r["values"])
    costs = models.kmeans_cost_by_k(spark, root).collect()
    assert costs
    for r in costs:
        vals = by_file[r.file_id]
        mean = [sum(c) / len(vals) for c in zip(*vals)]
        assert 0 <= r.cost <= sum(_sq(v, mean) for v in vals) * (1 + 1e-9)
        assert 2 <= r.k <= 6 and len({tuple(v) for v in vals}) >= r.k


def test_train_save_and_score(spark, root):
    trained = {r.line_id: (r.label, r.prediction) for r in models.train_and_save_logistic(spark, root).collect()}
    assert sum(lab == p for lab, p in trained.values()) >= 0.9 * len(trained)
    scored = {r.line_id: r.prediction for r in models.score_with_saved_model(spark, root).collect()}
    assert scored == {i: p for i, (_, p) in trained.items()}
