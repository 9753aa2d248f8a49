"""Access to the service's tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.session import fresh_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of a versioned table (folders v=<n> holding _SUCCESS)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def read_versioned(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None if it has none."""
    versions = _versions(spark, path)
    return spark.read.parquet(f"{path}/v={versions[-1]}") if versions else None


def upsert_versioned(spark: SparkSession, path: str, updates: DataFrame, merge) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` and commit the result as a new version.

    ``merge(current_or_None, updates)`` returns the new contents keyed as the
    table is keyed. A version is committed when its write completes (its
    ``_SUCCESS`` marker exists), so a failed upsert leaves the previous
    version current; readers always see one whole version.
    """
    versions = _versions(spark, path)
    current = spark.read.parquet(f"{path}/v={versions[-1]}") if versions else None
    target = f"{path}/v={(versions[-1] + 1) if versions else 1}"
    merge(current, updates).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts its lineage and gives Spark its true size for later joins.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
