"""Trainers, scoring and model save/load on small planted inputs."""

import math

import pytest
from pyspark.sql import functions as F

from weft.operators import train as M
from weft.operators.numeric import label_and_features
from weft.operators.predict import predict
from weft.session import fresh_path
from weft.sources.models import MODEL_CLASSES, account_model_path, load_model, reload_models, save_model


def _labelled(spark, rows):
    df = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "id int, values array<double>")
    return label_and_features(df)


F5 = [(0, 3, 0), (0, 4, 1), (0, 5, 1), (1, 0, 3), (1, 1, 4), (1, 1, 5)]
F6 = [(0, 5, 0, 0), (0, 4, 1, 0), (1, 0, 5, 0), (1, 0, 4, 1), (2, 0, 0, 5), (2, 1, 0, 4)]


def test_fpgrowth_on_deduplicated_baskets(spark):
    baskets = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "c"], ["a", "b", "c", "a"]]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    model = M.train_fpgrowth(df.select(F.array_distinct("items").alias("items")), 0.6)
    got = {tuple(r["items"]): r["freq"] for r in M.frequent_itemsets(model).collect()}
    assert got == {("a",): 4, ("b",): 4, ("c",): 4, ("a", "b"): 3, ("a", "c"): 3, ("b", "c"): 3}


def test_kmeans_finds_planted_centres(spark):
    pts = [(0, 0), (0, 1), (1, 0), (9, 9), (9, 10), (10, 9)]
    df = spark.createDataFrame([([float(a), float(b)],) for a, b in pts], "values array<double>")
    model = M.train_kmeans(df, k=2, max_iter=20)
    centres = sorted(tuple(round(x, 6) for x in c) for c in model.clusterCenters())
    assert centres == [(round(1 / 3, 6), round(1 / 3, 6)), (round(28 / 3, 6), round(28 / 3, 6))]


@pytest.mark.parametrize("trainer", ["logistic", "tree", "naive_bayes", "svm"])
def test_binary_classifiers_recover_labels_after_save_and_load(spark, trainer):
    rows = _labelled(spark, F5)
    fit = {
        "logistic": lambda: (M.train_logistic(rows, 2, 100), "logistic-regression"),
        "tree": lambda: (M.train_decision_tree(rows, 2), "decision-tree"),
        "naive_bayes": lambda: (M.train_naive_bayes(rows, 1.0), "naive-bayes"),
        "svm": lambda: (M.train_svm(rows, 100), "svm"),
    }[trainer]
    model, kind = fit()
    path = fresh_path(spark, "test-model")
    save_model(spark, model, path)
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)
    loaded = load_model(spark, path, kind)
    got = predict(loaded, rows.drop("label").join(rows.select("id", "label"), "id")).collect()
    assert all(r.prediction == r.label for r in got)


@pytest.mark.parametrize("trainer", ["logistic", "tree", "naive_bayes"])
def test_three_class_models(spark, trainer):
    rows = _labelled(spark, F6)
    model = {
        "logistic": lambda: M.train_logistic(rows, 3, 100),
        "tree": lambda: M.train_decision_tree(rows, 3),
        "naive_bayes": lambda: M.train_naive_bayes(rows, 1.0),
    }[trainer]()
    assert all(r.prediction == r.label for r in predict(model, rows).collect())


def test_svm_rejects_three_classes(spark):
    with pytest.raises(ValueError):
        M.train_svm(_labelled(spark, F6), 10)


def test_naive_bayes_keeps_original_labels(spark):
    rows = _labelled(spark, [(3, 2, 0), (3, 1, 0), (7, 0, 3)])
    pipeline = M.train_naive_bayes(rows, 1.0)
    nb = pipeline.stages[0]
    assert [round(math.exp(p), 6) for p in nb.pi.toArray()] == [0.6, 0.4]
    theta = [[round(math.exp(t), 6) for t in row] for row in nb.theta.toArray()]
    assert theta == [[0.8, 0.2], [0.2, 0.8]]
    got = sorted((r.id, r.prediction) for r in predict(pipeline, rows).collect())
    assert got == [(0, 3.0), (1, 3.0), (2, 7.0)]


def test_naive_bayes_rejects_negative_features(spark):
    with pytest.raises(Exception):
        M.train_naive_bayes(_labelled(spark, [(0, -1, 2), (1, 2, 3)]), 1.0)


def test_word2vec_vocabulary_is_tokens_seen_five_times(spark):
    sentences = [["red", "apple", "sweet"]] * 5 + [["green", "apple", "sour"]] * 4
    df = spark.createDataFrame([(s,) for s in sentences], "tokens array<string>")
    vocab = {r.word: len(r.vector) for r in M.word_vectors(M.train_word2vec(df, 8)).collect()}
    assert vocab == {"apple": 8, "red": 8, "sweet": 8}


def test_models_without_prediction_are_refused(spark):
    df = spark.createDataFrame([(["a", "b"],), (["a"],)], "items array<string>")
    model = M.train_fpgrowth(df, 0.5)
    with pytest.raises(TypeError):
        predict(model, df)


def test_loading_refuses_unknown_types_and_missing_paths(spark):
    with pytest.raises(ValueError):
        load_model(spark, fresh_path(spark, "x"), "random-forest")
    with pytest.raises(FileNotFoundError):
        load_model(spark, fresh_path(spark, "x"), "kmeans")
    assert set(MODEL_CLASSES) == {"kmeans", "fpgrowth", "logistic-regression", "word2vec", "decision-tree",
                                  "svm", "naive-bayes"}


def test_models_without_labels_are_reloaded(spark):
    words = spark.createDataFrame([(["a", "b", "c"],)] * 6, "items array<string>")
    points = spark.createDataFrame([([0.0, 1.0],), ([9.0, 8.0],)], "values array<double>")
    models = {"kmeans": M.train_kmeans(points, 2), "fpgrowth": M.train_fpgrowth(words, 0.5),
              "word2vec": M.train_word2vec(words, 4, "items")}
    folder = fresh_path(spark, "test-models")
    for kind, model in models.items():
        save_model(spark, model, account_model_path(folder, 7, f"models/{kind}"))
    asked = [(7, f"models/{kind}", kind) for kind in models]
    refused = [(8, "models/kmeans", "kmeans"), (7, "models/kmeans", "svm"), (7, "models/kmeans", "other")]
    got = [(r.status, r.model_class) for r in reload_models(spark, folder, asked + refused).collect()]
    assert got == [("loaded", type(m).__name__) for m in models.values()] + [
        ("missing_path", None), ("type_mismatch", None), ("unknown_type", None)]


@pytest.mark.parametrize("train", [M.train_logistic, M.train_decision_tree, M.train_svm, M.train_naive_bayes])
def test_rows_of_different_widths_are_refused(spark, train):
    with pytest.raises(ValueError, match="same number of features"):
        train(_labelled(spark, [*F5, (1, 2)]))
