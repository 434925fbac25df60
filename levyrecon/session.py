"""Spark session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the levy jobs rely on; a cluster's own settings win where already set.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


MIB = 1024 * 1024


def sizing_conf(
    largest_shuffle_bytes: int, target_partition_bytes: int = 256 * MIB
) -> dict[str, str]:
    """Shuffle and scan sizes for a job whose largest shuffle moves ``largest_shuffle_bytes``.

    Shuffles start with enough partitions that each holds about ``target_partition_bytes``
    (so no task has to spill a huge partition) and adaptive execution coalesces the small ones
    of lighter stages back to the same size; scans read splits of the same size.
    """
    partitions = max(1, -(-largest_shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def build_session(
    master: str | None = None,
    app_name: str = "levyrecon",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    largest_shuffle_bytes: int | None = None,
) -> SparkSession:
    """A session with the recommended settings (the Spark UI stays off).

    ``largest_shuffle_bytes`` sizes shuffle partitions and scan splits (see ``sizing_conf``).
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if largest_shuffle_bytes is not None:
        for key, value in sizing_conf(largest_shuffle_bytes).items():
            builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that store stages, outputs or progress without an explicit folder write under it. On a
    cluster it must be set; only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="levyrecon-"))
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """The rows, computed once, written to the shared checkpoint folder and read from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def job_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder for one job over one set of inputs, under the shared checkpoint folder."""
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/levyrecon/{job}/{digest}"
