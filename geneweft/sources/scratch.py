"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.session import changed_settings
from geneweft.sources import files

# Shuffle files are never read again once a table is materialized, but by default they stay on the
# executors' disks until a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory accessible to all executors.

    A checkpoint directory must be configured unless Spark runs in local mode.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, for data kept until the application ends."""
    return files.join_path(
        files.TemporaryFolder(spark, shared_folder(spark)).path, name
    )


def materialize(df: DataFrame, read_by: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once, write it to the shared directory as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()`` it also gives
    the planner accurate size statistics, so joins broadcast the table only when it really is
    small, and size estimates do not compound across loop iterations. The result is bound to the
    ``read_by`` session, which defaults to that of ``df``.
    """
    spark = df.sparkSession
    temp_dir = files.TemporaryFolder(spark, shared_folder(spark))
    path = files.join_path(temp_dir.path, "table")
    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    materialized_df = (read_by or spark).read.schema(df.schema).parquet(path)
    materialized_df._transient_folder = temp_dir
    return materialized_df


def materialize_with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique row ID and materialize ``df``, so later task retries cannot change the IDs."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results. Call only after their last read."""
    for df in dfs:
        vars(df).pop("_transient_folder").remove()
