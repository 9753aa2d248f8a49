"""Trainers: k-means, FP-growth, Word2Vec, logistic regression, decision tree,
naive Bayes and linear SVM, on ``pyspark.ml``.

Inputs are DataFrames: numeric rows as ``array<double>`` (``values``) or a
``label`` / ``features`` split (see ``weft.operators.numeric``), baskets and
sentences as ``array<string>``. Defaults follow the behaviour this package
reproduces: no intercept for the linear models, L2 penalty 0.01 and unscaled
features for the SVM, Gini trees of depth 5 with 32 bins, and a fixed seed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, Word2Vec
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 666
VECTOR = "features_vec"


def with_vectors(df: DataFrame, features: str = "features", output: str = VECTOR) -> DataFrame:
    """Add a dense ml vector column built from an ``array<double>`` column."""
    return df.withColumn(output, array_to_vector(F.col(features)))


def _check_width(least: int | None, most: int | None) -> None:
    if least != most:
        raise ValueError(f"examples need the same number of features, but have {least} to {most}")


def _check_examples(df: DataFrame, num_classes: int, features: str, label: str = "label") -> None:
    """Labels must be integers in 0..num_classes-1 and rows equally long (one aggregate over the data)."""
    bad, least, most = df.agg(F.count_if(~F.col(label).isin(*[float(i) for i in range(num_classes)])),
                              F.min(F.size(features)), F.max(F.size(features))).first()
    if bad:
        raise ValueError(f"labels must be in 0..{num_classes - 1}")
    _check_width(least, most)


def train_kmeans(df: DataFrame, k: int, max_iter: int = 20, values: str = "values", seed: int = SEED):
    """Euclidean k-means (k-means|| start) on whole rows of doubles."""
    if k < 1 or max_iter < 1:
        raise ValueError("k and max_iter must be positive")
    km = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol=VECTOR)
    return km.fit(with_vectors(df, values))


def train_fpgrowth(df: DataFrame, min_support: float, items: str = "items", num_partitions: int | None = None):
    """FP-growth over baskets; an itemset is frequent in ceil(min_support * n) baskets.

    A basket must not repeat an item (de-duplicate rows first).
    """
    if not 0.0 < min_support <= 1.0:
        raise ValueError("min_support must lie in (0, 1]")
    fp = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    return fp.fit(df.select(items))


def frequent_itemsets(model) -> DataFrame:
    """The model's frequent itemsets with sorted items: items, freq."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq"))


def train_word2vec(df: DataFrame, vector_size: int, tokens: str = "tokens", min_count: int = 5,
                   window: int = 5, max_iter: int = 1, seed: int = SEED, num_partitions: int = 1,
                   max_sentence_length: int = (1 << 31) - 1):
    """Skip-gram word vectors; each row is a sentence of tokens.

    ``max_sentence_length`` is large so that long lines are used whole.
    More ``num_partitions`` train faster at some cost in accuracy.
    """
    w2v = Word2Vec(vectorSize=vector_size, minCount=min_count, windowSize=window, maxIter=max_iter,
                   seed=seed, numPartitions=num_partitions, inputCol=tokens,
                   maxSentenceLength=max_sentence_length)
    return w2v.fit(df.select(tokens))


def word_vectors(model) -> DataFrame:
    """Vocabulary of a Word2Vec model as (word, vector array<double>)."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def train_logistic(df: DataFrame, num_classes: int = 2, max_iter: int = 100, fit_intercept: bool = False,
                   reg_param: float = 0.0, features: str = "features"):
    """Logistic regression by L-BFGS: binomial for 2 classes, else multinomial."""
    _check_examples(df, num_classes, features)
    lr = LogisticRegression(
        featuresCol=VECTOR, labelCol="label", maxIter=max_iter, regParam=reg_param,
        fitIntercept=fit_intercept, tol=1e-6,
        family="binomial" if num_classes == 2 else "multinomial",
    )
    return lr.fit(with_vectors(df, features))


def train_decision_tree(df: DataFrame, num_classes: int = 2, max_depth: int = 5, max_bins: int = 32,
                        features: str = "features", seed: int = SEED):
    """Classification tree: Gini impurity, all features continuous."""
    _check_examples(df, num_classes, features)
    dt = DecisionTreeClassifier(featuresCol=VECTOR, labelCol="label", impurity="gini", maxDepth=max_depth,
                                maxBins=max_bins, minInstancesPerNode=1, seed=seed)
    return dt.fit(with_vectors(df, features))


def train_svm(df: DataFrame, max_iter: int = 100, reg_param: float = 0.01, fit_intercept: bool = False,
              standardization: bool = False, features: str = "features"):
    """Binary linear SVM (hinge loss, L2 penalty); labels must be 0 or 1."""
    _check_examples(df, 2, features)
    svm = LinearSVC(featuresCol=VECTOR, labelCol="label", maxIter=max_iter, regParam=reg_param,
                    fitIntercept=fit_intercept, standardization=standardization)
    return svm.fit(with_vectors(df, features))


def train_naive_bayes(df: DataFrame, smoothing: float = 1.0, features: str = "features") -> PipelineModel:
    """Multinomial naive Bayes for any numeric labels.

    Labels are indexed in ascending order for training, and the returned
    model maps predicted indexes back to the original labels, so it predicts
    labels as they appear in the data (ties go to the smaller label).
    Features must be non-negative.
    """
    found = df.groupBy("label").agg(F.min(F.size(features)), F.max(F.size(features))).orderBy("label").collect()
    _check_width(min((r[1] for r in found), default=None), max((r[2] for r in found), default=None))
    labels = [r[0] for r in found]
    if any(lab is None for lab in labels):
        raise ValueError("labels must not be null")
    index = (F.array_position(F.lit([float(lab) for lab in labels]), F.col("label").cast("double")) - 1).cast("double")
    listed = ", ".join(f"{float(lab)!r}D" for lab in labels)
    back = f"element_at(array({listed}), CAST(prediction AS INT) + 1)"
    nb = NaiveBayes(featuresCol=VECTOR, labelCol="label_index", smoothing=smoothing, modelType="multinomial")
    model = nb.fit(with_vectors(df, features).withColumn("label_index", index))
    to_label = SQLTransformer(
        statement=f"SELECT *, {back} AS predicted_label FROM __THIS__"
    )
    return PipelineModel(stages=[model, to_label])
