"""SparkSession setup and configuration helpers for sizing jobs."""

import math
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_MIN_TASK_BYTES = 4 * 1024**2
_MOST_TASK_BYTES = 128 * 1024**2


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, preserving SQL settings from the caller or the cluster.

    The library works with any session; this one just provides tuned defaults.
    """
    builder = SparkSession.builder.appName("rollwatch")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as '128MB' or '10485760b' as a number of bytes."""
    raw_value = spark.conf.get(key).strip().lower()
    amount, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", raw_value).groups()
    return int(amount) * 1024 ** ["", *"kmgtp"].index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, byte_size: int) -> int:
    """Estimate a task count that caps the bytes per task and keeps the available cores busy."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, byte_size // _MIN_TASK_BYTES
    )
    return max(1, parallelism, math.ceil(byte_size / _MOST_TASK_BYTES))
