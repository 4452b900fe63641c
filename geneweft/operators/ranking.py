"""Ranking within groups, without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geneweft.operators.joins import join_lookup
from geneweft.operators.partitioning import get_shuffle_partitions
from geneweft.sources.scratch import materialize, materialize_with_row_ids


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit on both sides of the shuffle, so a task receives at most ``k`` rows per
    group from each upstream task.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_positions(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 0-based row number within each group in the given order.

    Range partitioning spreads a large group across partitions, even if its rows are all identical.
    Rows are numbered within each partition and offset by the group's row count in earlier ones.
    """
    partitioned = materialize(
        materialize_with_row_ids(df, "_row")
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), group_col, *order_by, "_row"
        )
        .sortWithinPartitions(group_col, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    running_count = F.sum("_rows").over(Window.partitionBy(group_col).orderBy("_range"))
    offsets = (
        partitioned.groupBy(group_col, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            group_col,
            "_range",
            (running_count - F.col("_rows") - F.col("_first")).alias("_shift"),
        )
    )
    with_offsets = join_lookup(partitioned, offsets, [group_col, "_range"])
    return with_offsets.selectExpr(*df.columns, "_row + _shift AS position")
