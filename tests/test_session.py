"""Scratch locations come from the shared checkpoint setting, never a local default."""

from weft.session import RECOMMENDED_CONF, checkpoint_root, fresh_path, path_exists


def test_fresh_paths_are_new_and_under_the_shared_folder(spark):
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    root = checkpoint_root(spark)
    assert a != b and a.startswith(root) and not path_exists(spark, a)


def test_recommended_settings_enable_adaptive_execution():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
