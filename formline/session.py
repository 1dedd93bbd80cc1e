"""Spark session configuration for the library's jobs."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that cannot be changed in a running session. The last three reduce job startup latency.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Defaults that apply unless the cluster or the caller overrides them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, which avoids a sort, when every build-side partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Tables are partitioned by year or split, so there are few enough partitions for a task to write without sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_AUTO_PARTITIONS_SETTING = "spark.formline.fittedShufflePartitions"

# Entries take about 20x their Parquet size in memory, so this much input fills a task's share of executor memory.
_INPUT_BYTES_PER_PARTITION = 16 << 20

# Above this, the overhead of tracking shuffle blocks outweighs the cost of sorts spilling to disk.
_MAX_SHUFFLE_PARTITIONS = 131_072


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("formline").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in RECOMMENDED_SETTINGS.items():
        _set_conf_if_missing(spark, name, value)
    return spark


def has_explicit_shuffle_partitions(spark: SparkSession) -> bool:
    """Return whether the caller or cluster set the shuffle partition count, rather than ``tune_shuffle_partitions``."""
    return spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) not in (
        None,
        spark.conf.get(_AUTO_PARTITIONS_SETTING, None),
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the shuffle partition count to the cluster and the largest input so far, unless it was set explicitly.

    Adaptive query execution coalesces small partitions, but cannot split those of a window or an aggregation.
    """
    if not has_explicit_shuffle_partitions(spark):
        required_partitions = min(
            math.ceil(input_bytes / _INPUT_BYTES_PER_PARTITION), _MAX_SHUFFLE_PARTITIONS
        )
        current_partitions = int(
            spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
        for name in (SHUFFLE_PARTITIONS_SETTING, _AUTO_PARTITIONS_SETTING):
            spark.conf.set(name, str(max(required_partitions, current_partitions)))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def _set_conf_if_missing(spark: SparkSession, name: str, value: str) -> None:
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)
