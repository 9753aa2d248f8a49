"""Model jobs: frequent itemsets, word vectors, classifiers, clustering and
the train / save / load / score cycle, over uploaded files.

Classifiers train on the shared labelled file (file 1 by default): its rows
whose fields are all finite, non-negative numbers with at least two fields,
field 0 being the label and the rest the features.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.text import hash_fraction_key, in_hash_sample
from weft.operators import train as M
from weft.operators.bayes_groups import cross_validate
from weft.operators.kmeans_groups import assign_clusters, fit_grouped_kmeans
from weft.operators.logistic_groups import fit_grouped_logistic, predicted_class
from weft.operators.numeric import clean_points, label_and_features, numeric_rows, rows_of_modal_width
from weft.operators.predict import predict
from weft.operators.rules import association_rules, recommend
from weft.plans.lines import parsed_lines
from weft.session import checkpoint_root, fresh_path
from weft.sources.models import load_model, save_model
from weft.sources.tables import read_table, stored
from weft.sources.delimited import parse_catalog_lines

SHARED_FILE = 1


def training_rows(spark: SparkSession, root: str, file_id: int = SHARED_FILE) -> DataFrame:
    """Labelled rows of one file: line_id, label, features (array<double>).

    Rows must have all-numeric, finite, non-negative fields and at least two
    of them. Trainers refuse rows of different widths. The file filter reaches
    the Parquet scan of the lines. The lines of one file lie side by side in the
    table, so they are dealt to all tasks before they are parsed. Training reads
    the rows many times, so they are parsed once and stored.
    """
    lines = read_table(spark, root, "text_lines").where(F.col("file_id") == file_id).repartition("line_id")
    files = read_table(spark, root, "data_files").where(F.col("file_id") == file_id)
    parsed = parse_catalog_lines(lines, files)
    nums = numeric_rows(parsed, finite=True, non_negative=True, min_fields=2)
    return stored(label_and_features(nums).select("line_id", "label", "features"), "training-rows")


def _weights(spark: SparkSession, values, name: str) -> DataFrame:
    rows = [(i, float(w)) for i, w in enumerate(values)]
    return spark.createDataFrame(rows, T.StructType([
        T.StructField("feature", T.IntegerType()), T.StructField(name, T.DoubleType()),
    ]))


# Frequent itemsets -----------------------------------------------------------

def basket_itemsets(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Frequent itemsets (sorted items, freq) of a DataFrame of ``items`` arrays."""
    return M.frequent_itemsets(M.train_fpgrowth(baskets, min_support))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Frequent itemsets of all basket lines at minimum support 0.01."""
    baskets = parsed_lines(spark, root, kinds=["basket"]).select(F.array_distinct("fields").alias("items"))
    return basket_itemsets(baskets, 0.01)


def _basket_rules(baskets: DataFrame) -> DataFrame:
    return association_rules(basket_itemsets(baskets, 0.01), baskets.count())


def basket_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which item tends to come with which others: rules with a confidence of 0.3 or more."""
    return _basket_rules(parsed_lines(spark, root, kinds=["basket"]).select(F.array_distinct("fields").alias("items")))


def recommend_basket_items(spark: SparkSession, root: str) -> DataFrame:
    """Items that each basket lacks and that the association rules derive from its contents."""
    baskets = parsed_lines(spark, root, kinds=["basket"]).select("line_id", F.array_distinct("fields").alias("items"))
    return recommend(baskets, _basket_rules(baskets.select("items")), "line_id")


def normalized_items(fields: str = "fields"):
    """Items trimmed of (Unicode) white space and lower-cased, empties dropped, de-duplicated."""
    cleaned = F.transform(F.col(fields), lambda x: F.lower(F.regexp_replace(x, r"(?U)\A\s+|\s+\z", "")))
    return F.array_distinct(F.filter(cleaned, lambda x: x != ""))


def clean_basket_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Frequent itemsets after normalizing item names; empty baskets are dropped."""
    baskets = parsed_lines(spark, root, kinds=["basket"]).select(normalized_items().alias("items"))
    return basket_itemsets(baskets.where(F.size("items") > 0), 0.01)


# Word vectors ----------------------------------------------------------------

def _sentences(spark: SparkSession, root: str) -> DataFrame:
    return parsed_lines(spark, root, kinds=["sentence"]).select(F.col("fields").alias("tokens"))


def fit_word_vectors(spark: SparkSession, root: str, num_partitions: int | None = None):
    """Skip-gram vectors (size 50, min count 5, window 5, one pass, seed 666) of sentence lines.

    Training is spread over ``num_partitions`` tasks (default: the cluster's
    parallelism); each trains on its share and the vectors are merged.
    """
    parts = num_partitions or spark.sparkContext.defaultParallelism
    return M.train_word2vec(_sentences(spark, root), 50, min_count=5, window=5, max_iter=1, seed=666,
                            num_partitions=parts)


def word2vec_train(spark: SparkSession, root: str) -> DataFrame:
    """50-dimensional skip-gram vectors of every token seen at least 5 times."""
    return M.word_vectors(fit_word_vectors(spark, root))


def _norm(c):
    return F.sqrt(F.aggregate(c, F.lit(0.0), lambda s, x: s + x * x))


def word2vec_neighbours(spark: SparkSession, root: str, top: int = 20, neighbours: int = 5) -> DataFrame:
    """For the most frequent vocabulary words, the nearest other words by cosine similarity.

    The ``top`` query words and their vectors (a bounded, small set) are
    placed in every task as a literal; each vocabulary word is scored against
    them, and a per-word top-``neighbours`` keeps the best, with a partial
    top-k before the shuffle.
    """
    vectors = M.word_vectors(fit_word_vectors(spark, root))
    counts = (_sentences(spark, root).select(F.explode("tokens").alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    frequent = (vectors.join(counts, "word")
                .orderBy(F.col("n").desc(), F.col("word").asc()).limit(top)
                .select("word", "vector").collect())
    if not frequent:
        return spark.createDataFrame([], "word string, rank int, neighbour string, similarity double")
    queries = F.array(*[
        F.struct(F.lit(r["word"]).alias("q"), F.array(*[F.lit(float(x)) for x in r["vector"]]).alias("qv"))
        for r in frequent
    ])
    pairs = vectors.select(F.col("word").alias("neighbour"), F.col("vector").alias("v"),
                           F.explode(queries).alias("query"))
    dot = F.aggregate(F.zip_with("query.qv", "v", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    sims = pairs.where(F.col("neighbour") != F.col("query.q")).select(
        F.col("query.q").alias("word"), "neighbour",
        (dot / (_norm(F.col("query.qv")) * _norm(F.col("v")))).alias("similarity"),
    ).where(F.col("similarity").isNotNull() & ~F.isnan("similarity"))
    w = Window.partitionBy("word").orderBy(F.col("similarity").desc(), F.col("neighbour").asc())
    ranked = sims.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= neighbours)
    return ranked.select("word", F.col("rank").cast("int"), "neighbour",
                         F.least(F.greatest("similarity", F.lit(-1.0)), F.lit(1.0)).alias("similarity"))


# Classifiers on the shared labelled file --------------------------------------

def logistic_binary(spark: SparkSession, root: str) -> DataFrame:
    """Weights of a binary logistic regression (no intercept, no penalty)."""
    model = M.train_logistic(training_rows(spark, root), num_classes=2, max_iter=100)
    return _weights(spark, model.coefficients.toArray(), "weight")


def svm_train(spark: SparkSession, root: str) -> DataFrame:
    """Weights of a binary linear SVM (hinge loss, L2 0.01, no intercept, unscaled)."""
    model = M.train_svm(training_rows(spark, root), max_iter=100)
    return _weights(spark, model.coefficients.toArray(), "weight")


def decision_tree_train(spark: SparkSession, root: str) -> DataFrame:
    """Feature importances of a Gini classification tree of depth at most 5."""
    model = M.train_decision_tree(training_rows(spark, root), num_classes=2)
    return _weights(spark, model.featureImportances.toArray(), "importance")


def naive_bayes_train(spark: SparkSession, root: str) -> DataFrame:
    """Log priors and log likelihoods of multinomial naive Bayes with smoothing 1."""
    rows = training_rows(spark, root)
    nb = M.train_naive_bayes(rows, smoothing=1.0).stages[0]
    # Class indexes follow the labels in ascending order.
    labels = [r[0] for r in rows.select("label").distinct().orderBy("label").collect()]
    pi, theta = nb.pi.toArray(), nb.theta.toArray()
    out = [(labels[c], j, float(pi[c]), float(theta[c][j])) for c in range(len(labels))
           for j in range(theta.shape[1])]
    return spark.createDataFrame(out, "label double, feature int, log_prior double, log_likelihood double")


def predict_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Probability of class 1 and prediction of the binary logistic model for each row."""
    rows = training_rows(spark, root)
    model = M.train_logistic(rows, num_classes=2, max_iter=100)
    scored = predict(model, rows.drop("label"))
    return scored.select("line_id", F.col("probability")[1].alias("probability"), "prediction")


def predict_tree(spark: SparkSession, root: str) -> DataFrame:
    """Prediction of the classification tree for each row."""
    rows = training_rows(spark, root)
    model = M.train_decision_tree(rows, num_classes=2)
    return predict(model, rows.drop("label")).select("line_id", "prediction")


def predict_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes prediction for each row, as an original label."""
    rows = training_rows(spark, root)
    model = M.train_naive_bayes(rows, smoothing=1.0)
    return predict(model, rows.drop("label")).select("line_id", "prediction")


def predict_svm(spark: SparkSession, root: str) -> DataFrame:
    """Linear SVM prediction (1 when the margin is positive) for each row."""
    rows = training_rows(spark, root)
    model = M.train_svm(rows, max_iter=100)
    return predict(model, rows.drop("label")).select("line_id", "prediction")


def holdout_accuracy(spark: SparkSession, root: str, test_fraction: float = 0.2) -> DataFrame:
    """Test accuracy of four classifiers with a repeatable split by line_id hash."""
    rows = training_rows(spark, root).withColumn("_test", in_hash_sample("line_id", test_fraction, 666))
    train, test = rows.where(~F.col("_test")), rows.where(F.col("_test"))
    trainers = {
        "logistic": lambda: M.train_logistic(train, num_classes=2, max_iter=100),
        "svm": lambda: M.train_svm(train, max_iter=100),
        "tree": lambda: M.train_decision_tree(train, num_classes=2),
        "naive_bayes": lambda: M.train_naive_bayes(train, smoothing=1.0),
    }
    # The four fits are independent: submitted from separate threads, their
    # Spark jobs run side by side and share the cluster.
    with ThreadPoolExecutor(max_workers=len(trainers)) as pool:
        futures = {name: pool.submit(fit) for name, fit in trainers.items()}
        models = {name: f.result() for name, f in futures.items()}
    results = None
    for name, model in models.items():
        scored = predict(model, test).agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        ).select(F.lit(name).alias("model"), "test_rows", "accuracy")
        results = scored if results is None else results.unionByName(scored)
    return results


def logistic_multiclass(spark: SparkSession, root: str) -> DataFrame:
    """Three-class logistic regression per labelled file whose labels are 0, 1 and 2.

    All qualifying files are fitted together, each with its own coefficients.
    """
    checkpoint_root(spark)
    nums = label_and_features(numeric_rows(parsed_lines(spark, root, kinds=["labelled"]), finite=True))
    size = F.size("values")
    files = nums.groupBy("file_id").agg(
        F.min(size).alias("least"), F.max(size).alias("most"), F.max("label").alias("highest"),
        F.every(F.col("label").isin(0.0, 1.0, 2.0)).alias("known"),
    ).where("least = most and most > 1 and known and highest = 2")
    # Parsed once for all steps.
    rows = nums.join(files.select("file_id"), "file_id").select("line_id", "file_id", "label", "features").checkpoint()
    fitted = rows.join(fit_grouped_logistic(rows, classes=3, max_iter=100), "file_id")
    return fitted.select("line_id", "file_id", "label", predicted_class("features", "weights", 3).alias("prediction"))


def tune_naive_bayes(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Smoothing of naive Bayes for every labelled file, chosen by cross-validation.

    Rows are dealt to folds by a hash of their id, so the choice is repeatable.
    """
    nums = numeric_rows(parsed_lines(spark, root, kinds=["labelled"]), finite=True, non_negative=True, min_fields=2)
    rows = label_and_features(rows_of_modal_width(nums, "values")).select(
        "file_id", (hash_fraction_key("line_id", 666) % folds).cast("int").alias("fold"), "label", "features")
    return cross_validate(stored(rows, "labelled-rows"), (0.1, 1.0, 10.0), folds)


# Clustering of points files ----------------------------------------------------

def _clean_points(spark: SparkSession, root: str) -> DataFrame:
    """Numeric rows of points files, parsed once for fitting and assignment."""
    checkpoint_root(spark)
    return clean_points(parsed_lines(spark, root, kinds=["points"])).select("line_id", "file_id", "values").checkpoint()


def kmeans_train(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """k-means (k = 3, 20 iterations, seed 666) per points file: centres and sizes."""
    pts = _clean_points(spark, root)
    centres = fit_grouped_kmeans(pts, [k], max_iter=20, seed=666)
    sizes = assign_clusters(pts, centres).groupBy("file_id", "cluster").agg(F.count(F.lit(1)).alias("size"))
    listed = centres.select("file_id", F.posexplode("centres").alias("cluster", "centre"))
    return listed.join(sizes, ["file_id", "cluster"], "left").select(
        "file_id", F.col("cluster").cast("int"), F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        "centre",
    )


def kmeans_cost_by_k(spark: SparkSession, root: str) -> DataFrame:
    """Clustering cost of k-means for k = 2..6 per points file, to choose k."""
    pts = _clean_points(spark, root)
    centres = fit_grouped_kmeans(pts, [2, 3, 4, 5, 6], max_iter=20, seed=666)
    assigned = assign_clusters(pts, centres)
    return assigned.groupBy("file_id", "k").agg(F.sum("d2").alias("cost")).select(
        "file_id", F.col("k").cast("int"), "cost"
    )


def predict_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Each clean points row with the nearest centre of its file's k-means model."""
    pts = _clean_points(spark, root)
    centres = fit_grouped_kmeans(pts, [3], max_iter=20, seed=666)
    return assign_clusters(pts, centres).select("line_id", "file_id", "cluster")


# Train, save, load and score ------------------------------------------------------

def fit_models(spark: SparkSession, root: str, model_types: list[str]) -> dict[str, object]:
    """Fit one model of each type on the uploaded files, with the parameters of that type's job.

    The shared labelled file is parsed once for all its models, and the fits run side by side.
    """
    rows = training_rows(spark, root)
    baskets = parsed_lines(spark, root, kinds=["basket"]).select(F.array_distinct("fields").alias("items"))
    trainers = {
        "kmeans": lambda: M.train_kmeans(rows, 3, values="features"),
        "fpgrowth": lambda: M.train_fpgrowth(baskets, 0.01),
        "word2vec": lambda: fit_word_vectors(spark, root),
        "logistic-regression": lambda: M.train_logistic(rows),
        "decision-tree": lambda: M.train_decision_tree(rows),
        "svm": lambda: M.train_svm(rows),
        "naive-bayes": lambda: M.train_naive_bayes(rows),
    }
    with ThreadPoolExecutor(max_workers=len(trainers)) as pool:
        fits = {t: pool.submit(trainers[t]) for t in model_types}
        return {t: fit.result() for t, fit in fits.items()}


def fit_and_save_logistic(spark: SparkSession, root: str, model_path: str):
    """Fit the binary logistic model on the shared file and save it (refusing an existing path)."""
    model = M.train_logistic(training_rows(spark, root), num_classes=2, max_iter=100)
    save_model(spark, model, model_path)
    return model


def train_and_save_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Train job: fit, save, reload and score the training rows with the reloaded model."""
    path = fresh_path(spark, "model")
    fitted = fit_and_save_logistic(spark, root, path)
    reloaded = load_model(spark, path, "logistic-regression")
    if list(reloaded.coefficients) != list(fitted.coefficients):
        raise RuntimeError("reloaded model differs from the saved one")
    rows = training_rows(spark, root)
    return predict(reloaded, rows).select("line_id", "label", "prediction")


def score_saved_logistic(spark: SparkSession, root: str, model_path: str, out_path: str) -> DataFrame:
    """Score job: load a saved logistic model, score feature rows, write and read back."""
    model = load_model(spark, model_path, "logistic-regression")
    rows = training_rows(spark, root).drop("label")
    scored = predict(model, rows).select("line_id", "prediction")
    scored.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def score_with_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Save a logistic model as the train job does, then score with the loaded copy."""
    path = fresh_path(spark, "model")
    fit_and_save_logistic(spark, root, path)
    return score_saved_logistic(spark, root, path, fresh_path(spark, "scores"))
