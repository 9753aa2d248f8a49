"""Scoring: append a prediction to each row with a fitted model.

The whole row (here ``features``) is the model input, so a label must have
been split off first. Input columns are kept, so predictions stay attached to
their rows. FP-growth and Word2Vec models have no prediction and are refused.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LinearSVCModel,
    LogisticRegressionModel,
)
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.fpm import FPGrowthModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.train import VECTOR, with_vectors


def predict(model, df: DataFrame, features: str = "features") -> DataFrame:
    """Rows of ``df`` with a ``prediction`` column (and ``probability`` where defined).

    k-means gives the index of the nearest centre; classifiers give a label.
    """
    if isinstance(model, (FPGrowthModel, Word2VecModel)):
        raise TypeError(f"{type(model).__name__} has no prediction")
    vec = with_vectors(df, features)
    if isinstance(model, PipelineModel):
        out = model.transform(vec)
        return out.withColumn("prediction", F.col("predicted_label")).drop(
            VECTOR, "predicted_label", "rawPrediction", "probability"
        )
    if isinstance(model, KMeansModel):
        model = model.copy().setFeaturesCol(VECTOR).setPredictionCol("prediction")
        return model.transform(vec).withColumn("prediction", F.col("prediction").cast("int")).drop(VECTOR)
    if isinstance(model, (LogisticRegressionModel, DecisionTreeClassificationModel, LinearSVCModel)):
        model = model.copy().setFeaturesCol(VECTOR)
        if isinstance(model, LogisticRegressionModel):
            # The summary of the fit refers to the session, which cannot be sent to the tasks
            # once the session has observed a metric. The model passed in keeps its summary.
            model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
        out = model.transform(vec)
        if "probability" in out.columns and isinstance(model, LogisticRegressionModel):
            out = out.withColumn("probability", vector_to_array("probability"))
        elif "probability" in out.columns:
            out = out.drop("probability")
        return out.drop(VECTOR, "rawPrediction")
    raise TypeError(f"cannot score with {type(model).__name__}")
