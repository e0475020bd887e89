"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans are designed for: adaptive execution (coalescing small
# partitions, splitting skewed joins) and co-partitioned joins that reuse an
# existing hash partitioning on a subset of the join keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    # A payload object that repeats a key keeps its last value instead of
    # failing the parse.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the plans are designed for."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "touchline") -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    Jobs that materialize intermediate tables or cut lineage write below it, so
    every executor can read what any other wrote.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; use a
        # fresh folder of its own.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder as the RDD checkpoint folder, so
    ``DataFrame.checkpoint()`` writes there."""
    d = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/touchline/{name}-{uuid.uuid4().hex[:12]}"
