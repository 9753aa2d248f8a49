"""Models of many files fitted together equal those fitted one by one. All rows are made up."""

import numpy as np
from pyspark.sql import functions as F

from weft.operators.logistic_groups import fit_grouped_logistic, predicted_class, softmax
from weft.operators.train import train_logistic


def test_each_file_gets_its_own_model(spark):
    draw = np.random.default_rng(1)
    rows = []
    for file_id, width, size in ((1, 2, 400), (2, 5, 900), (7, 3, 60)):
        scale = draw.uniform(0.1, 50, width)
        truth = draw.normal(size=(3, width)) / scale
        for x in draw.normal(size=(size, width)) * scale:
            rows.append((file_id, float(draw.choice(3, p=softmax((truth @ x)[None])[0])), x.tolist()))
    # Labels that a line tells apart have no finite best fit; the search ends all the same.
    rows += [(9, float(k), [float(k == 0), float(k == 1), float(k == 2)]) for k in range(3) for _ in range(5)]
    df = spark.createDataFrame(rows, "file_id long, label double, features array<double>").repartition(4)
    weights = {r.file_id: np.reshape(r.weights, (3, -1)) for r in fit_grouped_logistic(df, 3).collect()}
    assert set(weights) == {1, 2, 7, 9}
    for file_id in (1, 2, 7):
        alone = train_logistic(df.where(F.col("file_id") == file_id), num_classes=3, max_iter=200).coefficientMatrix.toArray()
        x = np.array([r[2] for r in rows if r[0] == file_id])
        assert np.abs(softmax(x @ weights[file_id].T) - softmax(x @ alone.T)).max() < 0.01
    fitted = df.join(fit_grouped_logistic(df.where("file_id = 9"), 3), "file_id")
    assert fitted.where(predicted_class("features", "weights", 3) != F.col("label")).isEmpty()
