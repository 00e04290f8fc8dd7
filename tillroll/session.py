"""SparkSession setup for the CLI."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the application starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The remaining settings are defaults, applied only if neither the cluster nor the caller sets them.
_COMMON_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Spark's minimum partition sizes are tuned for clusters and leave most cores idle in local mode.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with forced skew join optimisation and defaults for local or cluster use.

    Job results do not depend on these settings.
    """
    builder = SparkSession.builder.appName("tillroll")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    defaults = dict(_COMMON_SETTINGS)
    if is_local(spark):
        defaults |= _LOCAL_SETTINGS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Append the driver's library path to ``PYTHONPATH`` for workers without it installed."""
    environment = spark.sparkContext.environment
    existing_paths = [
        entry for entry in environment.get("PYTHONPATH", "").split(os.pathsep) if entry
    ]
    library_root = str(Path(__file__).parents[1])
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*existing_paths, library_root])
    )
