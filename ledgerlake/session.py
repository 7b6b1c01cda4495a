"""Session settings and shared storage locations.

All durable intermediate state (warehouse tables, stream checkpoints, exports)
lives under the folder the cluster names in ``spark.checkpoint.dir``; that is
the one location every executor can reach. Local runs and tests set it
themselves when it is unset.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "ledgerlake",
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    ``driver_memory`` only matters in local mode, where the driver JVM runs the tasks.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder as it was configured, the same for every application that uses it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    own = spark.sparkContext.getCheckpointDir()
    if root and not own:
        spark.sparkContext.setCheckpointDir(root)
    if own and not root:
        root = own.rstrip("/").rpartition("/")[0]  # Spark adds a folder for each application
    if not root and required:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for durable state")
    return root


def state_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """A stable folder for state derived from one landing folder.

    The same landing folder always maps to the same place, so rerunning a load
    merges into what an earlier run stored instead of starting over.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/ledgerlake/{purpose}-{tag}"
