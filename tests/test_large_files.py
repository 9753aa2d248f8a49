"""Jobs per file when the catalog is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from weft.plans import lines, models
from weft.sources.delimited import join_catalog


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_large_files_are_not_shuffled_by_file(spark, no_broadcast):
    # One file holds nearly all lines.
    rows = [(i, 1 if i % 50 else i, str(i)) for i in range(5000)]
    lines = spark.createDataFrame(rows, "line_id long, file_id long, line string").repartition(6)
    catalog = spark.createDataFrame([(i, ",") for i in range(0, 5000, 100)] + [(1, ";")], "file_id long, separator string")
    sizes = {}
    for large in (1000, 10_000):
        joined = join_catalog(lines, catalog, large)
        assert joined.count() == 4900 + 50 and joined.where("separator = ';'").count() == 4900
        found = joined.where("file_id = 1").groupBy(F.spark_partition_id()).count().collect()
        sizes[large] = len(found)
    assert sizes[1000] == 6 and sizes[10_000] == 1


def test_a_small_catalog_is_broadcast_with_one_row_per_file(spark):
    plan = lines.read_delimited(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Generate" not in plan


def test_same_rows_without_broadcast(spark, no_broadcast):
    root = data_dir("sf0.001")
    shuffled = {job: sorted(map(str, job(spark, root).collect())) for job in (lines.file_profile, lines.preview_file_heads)}
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for job, rows in shuffled.items():
        assert rows and rows == sorted(map(str, job(spark, root).collect()))


def test_training_rows_are_parsed_once_by_many_tasks(spark, tmp_path):
    # All lines lie in one row group, which a single task reads.
    number = lambda seed: F.abs(F.hash("id", F.lit(seed))).cast("string")
    (spark.range(200_000).coalesce(1)
     .select(F.col("id").alias("line_id"), F.lit(1).cast("long").alias("file_id"), F.col("id").alias("line_no"),
             F.concat_ws(",", (F.col("id") % 2).cast("string"), number(1), number(2)).alias("line"))
     .write.parquet(f"{tmp_path}/text_lines.parquet"))
    spark.createDataFrame([(1, ",", "labelled")], "file_id long, separator string, kind string").write.parquet(
        f"{tmp_path}/data_files.parquet")
    rows = models.training_rows(spark, str(tmp_path))
    files = rows.inputFiles()
    assert len(files) > 1 and not [f for f in files if "text_lines" in f]
    assert rows.count() == rows.select("line_id").distinct().count() == 200_000
