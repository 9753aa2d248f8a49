"""What changes when a file is uploaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from weft.operators.ordered import previous_value, range_sorted
from weft.sources.delimited import join_catalog
from weft.sources.tables import read_table


def file_versions(files: DataFrame) -> DataFrame:
    """file_id and previous_file_id of every upload that replaces an earlier one of its owner and path."""
    order = ["uploaded_at", "file_id"]
    named = files.select(F.struct("account_id", "path").alias("name"), *order)
    return (previous_value(range_sorted(named, ["name", *order]), "name", order, "file_id", "previous_file_id")
            .where(F.col("previous_file_id").isNotNull()).select("file_id", "previous_file_id"))


def changed_lines(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines kept, added and removed between ``previous_file_id`` and ``file_id``, as n_kept, n_added and n_removed.

    Lines compare as whole texts whatever their order, and repeated lines count each
    time: of a line found twice before and three times now, two are kept and one is
    added. A version without lines is empty. Counts are summed per line before they
    are compared, so a large file spreads over many tasks.
    """
    sides = versions.select("file_id", F.col("file_id").alias("version"), F.lit(True).alias("now")).union(
        versions.select("previous_file_id", "file_id", F.lit(False)))
    counts = join_catalog(lines.select("file_id", "line"), sides).groupBy("version", "line").agg(
        F.count_if("now").alias("now"), F.count_if(~F.col("now")).alias("before"))
    both = F.least("now", "before")
    changes = counts.groupBy("version").agg(
        F.sum(both).alias("n_kept"), F.sum(F.col("now") - both).alias("n_added"), F.sum(F.col("before") - both).alias("n_removed"))
    return versions.join(changes.withColumnRenamed("version", "file_id"), "file_id", "left").fillna(
        0, ["n_kept", "n_added", "n_removed"])


def reupload_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines kept, added and removed by every upload that replaces an earlier one."""
    return changed_lines(read_table(spark, root, "text_lines"), file_versions(read_table(spark, root, "data_files")))
