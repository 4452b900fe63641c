"""Shared helpers for starting streaming queries and merging micro-batches into tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geneweft.session import ROCKSDB_STATE_SETTINGS, changed_settings
from geneweft.sources import files
from geneweft.sources.merge_table import MergeTable


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every ``interval``; if unset, process available files and stop.

    State is kept in RocksDB unless the session or checkpoint already specifies another state store.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    spark = stream_df.sparkSession
    state_store_conf = {
        key: spark.conf.get(key, value) for key, value in ROCKSDB_STATE_SETTINGS.items()
    }
    # A streaming query copies the session configuration when it starts.
    with changed_settings(spark, state_store_conf):
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", files.join_path(output, "_checkpoint"))
            .trigger(**trigger)
            .start()
        )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines duplicates before the shuffle. In a stream, ``current_timestamp`` is the batch
    timestamp, which stays the same when the batch is replayed.
    """
    return (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def make_merge_sink(table: MergeTable) -> Callable[[DataFrame, int], None]:
    """Create a sink that merges each batch into ``table`` exactly once, even if a restart replays it."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.apply_batch(batch_df, batch_id):
            # Spark commits a batch's state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        table.expire_own_copies()

    return process_batch


def make_sum_table(spark: SparkSession, path: str, keys: Sequence[str]) -> MergeTable:
    """Create a table that keeps running sums of all non-key columns, grouped by ``keys``."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*sums)

    return MergeTable(spark, path, sum_by_key)
