"""Where the library keeps intermediate data, read from the Spark session.

Checkpoints and the scratch output of drills live under the folder the
cluster names in ``spark.checkpoint.dir``; it must be shared storage that
every executor can reach, so a lost executor loses nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is set."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any storage that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/clickwell/{purpose}-{uuid.uuid4().hex[:12]}"


# Settings for large runs, applied by the command line where the cluster has
# not set them: adaptive execution re-plans joins from measured sizes, merges
# small shuffle partitions, splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def apply_recommended(spark: SparkSession) -> None:
    """Set each recommended option the session has not set explicitly."""
    current = dict(spark.sparkContext.getConf().getAll())
    for key, value in RECOMMENDED_CONF.items():
        if key not in current:
            spark.conf.set(key, value)
