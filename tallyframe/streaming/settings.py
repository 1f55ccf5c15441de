"""State store settings for streaming queries. Spark pins them in the checkpoint when a query first runs."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyframe.runtime import is_local

STATE_PARTITIONS_SETTING = "spark.tallyframe.statePartitions"

# RocksDB supports state larger than the JVM heap. Values set on the session override these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state store partitions to use.

    Each one commits in every micro-batch and adaptive execution cannot coalesce them, so a shuffle partition count
    tuned for batch jobs may be far too high. In local mode, more than one per core has no benefit.
    """
    if configured_count := spark.conf.get(STATE_PARTITIONS_SETTING, None):
        return int(configured_count)
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    return (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else shuffle_partitions
    )


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings so a query started in this context inherits them."""
    with _QUERY_START_LOCK:
        overrides = {
            key: spark.conf.get(key, None) or value
            for key, value in STATE_STORE_DEFAULTS.items()
        }
        overrides[_SHUFFLE_PARTITIONS_SETTING] = str(get_state_partition_count(spark))
        original_settings = {key: spark.conf.get(key, None) for key in overrides}
        _apply_settings(spark, overrides)
        try:
            yield
        finally:
            _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
