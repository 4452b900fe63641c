"""Repartitioning for stages whose compute cost is high relative to their input size.

Adaptive query execution sizes tasks by input bytes and would give such stages too few tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

MAX_TASKS_PER_SLOT = 16


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the number of task slots."""
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    )


def hash_repartition(df: DataFrame, *by: str) -> DataFrame:
    """Hash-partition rows into a fixed number of partitions, using all columns by default."""
    # With the raw columns as keys, Spark would skip the shuffle after a groupBy on those columns.
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), F.xxhash64(*(by or df.columns))
    )


def group_round_robin(df: DataFrame, group_id_col: str, n_groups: int) -> GroupedData:
    """Group by a sequential ID, assigning about ``n_groups`` large groups to tasks round-robin.

    Hash partitioning so few keys would give some tasks several groups and others none.
    """
    n_tasks = min(
        n_groups, MAX_TASKS_PER_SLOT * get_shuffle_partitions(df.sparkSession)
    )
    assigned = df.withColumn("task", (F.col(group_id_col) % n_tasks).cast("int"))
    return assigned.repartitionById(n_tasks, "task").groupBy("task", group_id_col)
