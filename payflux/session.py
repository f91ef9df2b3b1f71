"""Session settings and shared storage locations.

Every job calls :func:`prepare` first: the caller owns the session, and the
jobs need UTC timestamps and adaptive execution regardless of how it was
built.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. UTC makes hour/day buckets and unix-time
# arithmetic independent of the machine; AQE re-plans joins and shuffle
# sizes from runtime statistics and splits skewed join partitions.
_JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in _JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not spark.sparkContext.getCheckpointDir():
        # The cluster names its shared folder in the configuration; make
        # DataFrame.checkpoint() use it too.
        spark.sparkContext.setCheckpointDir(configured)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, staging copies or checkpoints put them here so
    that every executor sees them and they survive the loss of any one
    machine. The folder must be configured by the caller.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example a distributed file system path) before running "
            "jobs that write tables"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below :func:`shared_dir` for one job run."""
    from payflux.sources.storage import register_created

    return register_created(f"{shared_dir(spark)}/payflux/{job}-{uuid.uuid4().hex[:12]}")
