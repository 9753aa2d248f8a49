"""Saving and loading fitted models.

Saving refuses a path that already exists, leaving the stored model
untouched; loading refuses a missing path and an unknown model type.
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
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

from weft.session import path_exists

# Model type names (as the trainers are called) and the classes that load them.
MODEL_CLASSES = {
    "kmeans": KMeansModel,
    "fpgrowth": FPGrowthModel,
    "logistic-regression": LogisticRegressionModel,
    "word2vec": Word2VecModel,
    "decision-tree": DecisionTreeClassificationModel,
    "svm": LinearSVCModel,
    "naive-bayes": PipelineModel,
}


def save_model(spark: SparkSession, model, path: str) -> None:
    """Save a fitted model; an existing path is an error and is left as it is."""
    if path_exists(spark, path):
        raise FileExistsError(f"{path} already holds something; the model was not saved")
    model.write().save(path)


def load_model(spark: SparkSession, path: str, model_type: str):
    """Load a model saved under ``path`` as the declared ``model_type``."""
    if model_type not in MODEL_CLASSES:
        raise ValueError(f"model type {model_type!r} is none of {sorted(MODEL_CLASSES)}")
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no model to load at {path}")
    return MODEL_CLASSES[model_type].load(path)


def account_model_path(folder: str, account_id: int, path: str) -> str:
    """Where an account's model of that relative path is stored under ``folder``."""
    return f"{folder}/{account_id}/{path}"


def reload_models(spark: SparkSession, folder: str, requests: list[tuple[int, str, str]]) -> DataFrame:
    """Load models by account, relative path and declared type, and report each outcome.

    Returns one row per request: account_id, path, model_type, status and
    model_class. The status is 'loaded', 'unknown_type', 'missing_path', or
    'type_mismatch' when a model of another type is stored there; only loaded
    models have a class.
    """
    rows = []
    for account_id, path, model_type in requests:
        loaded = None
        try:
            loaded = type(load_model(spark, account_model_path(folder, account_id, path), model_type)).__name__
            status = "loaded"
        except FileNotFoundError:
            status = "missing_path"
        except IllegalArgumentException:
            status = "type_mismatch"
        except ValueError:
            status = "unknown_type"
        rows.append((account_id, path, model_type, status, loaded))
    return spark.createDataFrame(
        rows, "account_id bigint, path string, model_type string, status string, model_class string")
