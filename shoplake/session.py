"""Session settings and the location of the lake.

The lake root is taken from, in order: the ``spark.shoplake.lakeRoot`` setting,
or a ``shoplake`` folder inside the session's ``spark.checkpoint.dir``.  Both are
expected to name a folder that every executor can reach (HDFS, S3A, ABFS, ...).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_SETTING = "spark.shoplake.lakeRoot"

# Settings the jobs rely on: AQE re-plans joins and aggregations from runtime sizes
# (so a small side becomes a broadcast only when it is measured small), splits
# skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # zstd: smaller lake files than the default snappy at similar decode speed.
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(app_name: str = "shoplake", master: str | None = None, **conf: str) -> SparkSession:
    """Create or get a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext; the setting above is all there is
        return None


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake for this session."""
    configured = spark.conf.get(LAKE_ROOT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError(
            f"No lake root: set {LAKE_ROOT_SETTING} or spark.checkpoint.dir to a shared folder"
        )
    return shared.rstrip("/") + "/shoplake"


def run_folder(spark: SparkSession, job_name: str) -> str:
    """A fresh folder under the lake root for one run of a job."""
    return f"{lake_root(spark)}/runs/{job_name}/{uuid.uuid4().hex}"
