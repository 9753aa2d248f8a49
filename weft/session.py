"""Session helpers: a sensibly configured SparkSession and scratch locations.

Jobs that write intermediate or final folders put them under the shared folder
named by ``spark.checkpoint.dir``, which a cluster points at reliable storage
(HDFS, S3, ...). Only a session that runs in one process on one machine gets a
temporary folder if the setting is missing; on a cluster that is an error, so a
job never writes where another executor cannot read.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings that matter for the workloads in this package: adaptive execution
# re-plans joins and partition counts at run time and splits skewed join
# partitions (one uploaded file may hold a large share of all lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Iterative jobs checkpoint every step; let Spark delete checkpoint files
    # once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "weft", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a SparkSession with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared scratch folder of the cluster.

    Taken from ``spark.checkpoint.dir`` (a startup setting), or else from the
    folder given to ``SparkContext.setCheckpointDir``. If neither is set, a local
    session gets a new temporary folder, and a cluster an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        root = tempfile.mkdtemp(prefix="weft-")
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the shared scratch folder."""
    return f"{checkpoint_root(spark)}/weft-{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
