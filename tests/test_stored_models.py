"""Load requests matched with the models stored by then. All requests are made up."""

from datetime import datetime

from weft.plans.jobs import match_stored_models


def test_a_request_sees_the_models_saved_before_it(spark):
    at = lambda day: datetime(2025, 1, day)
    saves = spark.createDataFrame(
        [(1, 7, "a", "svm", at(5)), (2, 7, "a", "kmeans", at(6)), (3, 7, "b", "SVM", at(1)), (4, 8, "a", "kmeans", at(5))],
        "save_id long, account_id long, path string, model_type string, requested_at timestamp")
    loads = [(1, 7, "a", "svm", at(4)), (2, 7, "a", "svm", at(5)), (3, 7, "a", "kmeans", at(9)), (4, 7, "b", "svm", at(9)),
             (5, 8, "a", "kmeans", at(9)), (6, 7, "A", "svm", at(9)), (7, 7, "a", " svm", at(9)), (8, 9, "a", "svm", at(9))]
    found = match_stored_models(spark.createDataFrame(
        loads, "load_id long, account_id long, path string, model_type string, requested_at timestamp"), saves, "requested_at")
    assert {r.load_id: (r.status, r.save_id) for r in found.collect()} == {
        1: ("missing_path", None), 2: ("ok", 1), 3: ("type_mismatch", 1), 4: ("missing_path", None),
        5: ("ok", 4), 6: ("missing_path", None), 7: ("unknown_type", 1), 8: ("missing_path", None)}
