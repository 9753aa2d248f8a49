"""Map and filter with expressions and with Python callables; the README example."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.operators import rows as R
from weft.operators import train as M
from weft.operators.numeric import label_and_features
from weft.operators.predict import predict
from weft.session import fresh_path
from weft.sources.delimited import read_delimited_text, write_delimited_text


def _rows(spark):
    data = [(1, ["a", "b", "c"]), (2, ["x"]), (3, ["", "y"])]
    return spark.createDataFrame(data, "id int, fields array<string>")


def test_map_and_filter_with_expressions(spark):
    df = R.map_expr(_rows(spark), n="size(fields)", first=F.col("fields")[0])
    assert sorted((r.id, r.n, r.first) for r in df.collect()) == [(1, 3, "a"), (2, 1, "x"), (3, 2, "")]
    assert sorted(r.id for r in R.filter_expr(df, "n > 1").collect()) == [1, 3]


def test_map_and_filter_with_python_functions(spark):
    df = R.map_udf(_rows(spark), lambda f: "-".join(reversed(f)), T.StringType(), output="joined")
    assert sorted((r.id, r.joined) for r in df.collect()) == [(1, "c-b-a"), (2, "x"), (3, "y-")]
    kept = R.filter_udf(_rows(spark), lambda f: "" not in f)
    assert sorted(r.id for r in kept.collect()) == [1, 2]


def test_word2vec_models_are_not_scored(spark):
    df = spark.createDataFrame([(["a", "b"],)] * 6, "tokens array<string>")
    model = M.train_word2vec(df, 4)
    with pytest.raises(TypeError):
        predict(model, df)


def test_readme_pipeline(spark):
    # Made-up points file: label first, then two features.
    rows = [["0", "3.0", "0.5"], ["1", "0.2", "4.0"], ["0", "2.5", "0.1"], ["1", "0.1", "3.5"], ["x", "1", "1"]]
    src = spark.createDataFrame([(r,) for r in rows], "fields array<string>")
    path = fresh_path(spark, "readme")
    write_delimited_text(src, path, ";")
    df = read_delimited_text(spark, path, separator=";")
    df = R.convert(df, "float")
    df = label_and_features(df.withColumnRenamed("fields", "values"), label=0)
    model = M.train_logistic(df, num_classes=2, max_iter=100)
    scored = predict(model, df).collect()
    assert len(scored) == 4 and all(r.prediction == r.label for r in scored)
    # Writing observed a metric in this session; the fitted model keeps its training summary all the same.
    assert model.hasSummary
