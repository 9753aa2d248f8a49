"""Multinomial naive Bayes for every file at once, judged by cross-validation.

A model is a table of counts and sums per class, so the models of all files and
folds come from one pre-aggregated pass over the rows, and a second pass scores
each row with the model that has not seen it.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.sources.delimited import join_catalog
from weft.sources.tables import stored

# Scores this close count as equal.
TIE = 1e-9


def _total(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def held_out_classes(rows: DataFrame, folds: int) -> DataFrame:
    """Per file, the classes of all rows outside each fold.

    Returns ``(file_id, models)``: a map from the fold left out to its classes in
    ascending order of ``label``, each with its row count ``n``, the ``sums`` of its
    features and their ``total``.
    """
    per_fold = rows.groupBy("file_id", "fold", "label").agg(
        F.count(F.lit(1)).alias("n"), Summarizer.sum(array_to_vector("features")).alias("sums"))
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    seen = per_fold.withColumn("held_out", F.explode(others)).groupBy("file_id", "held_out", "label").agg(
        F.sum("n").alias("n"), vector_to_array(Summarizer.sum(F.col("sums"))).alias("sums"))
    classes = seen.withColumn("total", _total("sums")).groupBy("file_id", "held_out").agg(
        F.array_sort(F.collect_list(F.struct("label", "n", "sums", "total"))).alias("classes"))
    return classes.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.struct("held_out", "classes"))).alias("models"))


def smoothed(classes: Column, smoothing: float) -> Column:
    """Each class's ``label``, log ``prior`` and log likelihoods ``weights`` of its features."""
    s = F.lit(float(smoothing))
    rows = F.aggregate(classes, F.lit(0).cast("long"), lambda n, c: n + c["n"])
    return F.transform(classes, lambda c: F.struct(
        c["label"].alias("label"),
        F.log((c["n"] + s) / (rows + F.size(classes) * s)).alias("prior"),
        F.transform(c["sums"], lambda x: F.log((x + s) / (c["total"] + F.size(c["sums"]) * s))).alias("weights")))


def cross_validate(rows: DataFrame, smoothings: tuple[float, ...], folds: int) -> DataFrame:
    """Right predictions of naive Bayes per file and smoothing, by ``folds``-fold cross-validation.

    ``rows`` has ``file_id``, ``fold`` (from 0), ``label`` and ``features`` (doubles of at
    least 0, one length per file). It is read twice, so pass a stored table. Each row is
    predicted by the model of its file's other folds; the smaller label wins a tie. Returns
    file_id, smoothing, n_rows, n_correct and ``best``, true for the smoothing with the
    most right predictions (the smallest of several). A file with all rows in one fold has
    no model to predict them and gives no row.

    The models of a file form one row, so its classes times features must fit in a task.
    """
    smoothings = tuple(sorted(smoothings))
    models = held_out_classes(rows, folds)
    per_smoothing = stored(models.select("file_id", *[
        F.transform_values("models", lambda _, classes: smoothed(classes, s)).alias(f"model{i}")
        for i, s in enumerate(smoothings)]), "naive-bayes")
    scored = join_catalog(rows, per_smoothing)
    for i in range(len(smoothings)):
        scored = scored.withColumn(f"model{i}", F.try_element_at(f"model{i}", F.col("fold"))).withColumn(
            f"scores{i}", F.transform(f"model{i}", lambda m: m["prior"] + _total(
                F.zip_with("features", m["weights"], lambda x, w: x * w)))
        ).withColumn(f"top{i}", F.array_max(f"scores{i}"))
    right = [F.count_if(F.array_min(F.zip_with(
        f"model{i}", f"scores{i}", lambda m, score: F.when(score >= F.col(f"top{i}") - TIE, m["label"])
    )) == F.col("label")).alias(f"n{i}") for i in range(len(smoothings))]
    counts = scored.where(F.col("model0").isNotNull()).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"), *right)
    tried = F.array(*[F.struct(F.lit(s).alias("smoothing"), F.col(f"n{i}").alias("n_correct"))
                      for i, s in enumerate(smoothings)])
    most = F.array_max(F.transform("tried", lambda t: t["n_correct"]))
    best = F.filter("tried", lambda t: t["n_correct"] == most)[0]["smoothing"]
    results = counts.select("file_id", "n_rows", tried.alias("tried")).withColumn("winner", best)
    return results.select("file_id", "n_rows", "winner", F.explode("tried").alias("t")).select(
        "file_id", "t.smoothing", "n_rows", "t.n_correct", (F.col("t.smoothing") == F.col("winner")).alias("best"))
