"""SparkSession setup for the CLI. The jobs themselves run on any session."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Chained jobs compile more distinct stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Streaming state retains every report and fingerprint, so it outgrows the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share buffers across each executor instead of allocating them per partition.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Applied unless already set by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Nested records explode into many rows, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    **ROCKSDB_STATE_SETTINGS,
}

CASE_SENSITIVE = {"spark.sql.caseSensitive": "true"}


def build_session(
    app_name: str = "geneweft",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, deferring to ``spark-submit`` if ``master`` is omitted."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(SQL_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_isolated_session(
    spark: SparkSession, values: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext whose config overrides affect no other job."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key) or key.startswith("fs."):
            session.conf.set(key, value)
    for key, value in values.items():
        session.conf.set(key, value)
    return session


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definitions, which executors may be unable to import."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
