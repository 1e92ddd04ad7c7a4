"""Spark session configuration tuned for these jobs. The jobs also run on any other session."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every Column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Some streaming jobs generate more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}
# By default, Hadoop spawns several shell commands per checkpoint file on a local disk.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def local_tuning(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply local-mode defaults to unset config keys. No-op on a cluster."""
    cores = spark.sparkContext.defaultParallelism
    settings = (
        {**_LOCAL_SETTINGS, "spark.sql.shuffle.partitions": cores}
        if is_local(spark)
        else {}
    )
    return defaults(spark, settings)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Passing this count explicitly stops Spark from coalescing small but expensive partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
