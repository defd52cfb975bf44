"""Ranking within groups without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from postlake.operators.joins import join_lookup, join_null_safe
from postlake.storage import materialize


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    name: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark turns the filter into a group limit on both sides of the shuffle, so each map task sends
    at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= k)


def top_k_overall(
    df: DataFrame, order_by: Sequence[Column | str], k: int, name: str = "position"
) -> DataFrame:
    """Return the top ``k`` rows overall, numbered from 1. The unpartitioned window only processes those rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], count_col: str, name: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a greater ``count_col``.

    The rank depends only on the count, so the window runs over a histogram of the counts. Counts that
    sum to n have fewer than sqrt(2n) distinct values. A count of 1 is a hot key when joining the ranks back.
    """
    histogram = df.groupBy(*group_cols, count_col).agg(count("*").alias("_items"))
    desc_window = Window.partitionBy(*group_cols).orderBy(desc(count_col))
    ranks = histogram.withColumn(
        name, F.sum("_items").over(desc_window) - col("_items") + 1
    )
    return join_lookup(
        df, ranks, [*group_cols, count_col], weight="_items", spread_by=df.columns
    ).drop("_items")


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number within each group as ``position``. Scales to groups of any size.

    A range sort spreads large groups across partitions. Rows are numbered within each partition, then
    offset by the group's row count in the preceding partitions. The sorted rows are materialized
    first so that a task retry cannot change the numbering.
    """
    numbered = materialize(
        df.orderBy(*group_cols, *order_by).withColumns(
            {"_stretch": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = numbered.groupBy(*group_cols, "_stretch").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_stretch")
    )
    offsets = partition_stats.select(
        *group_cols, "_stretch", (running_count - col("_last")).alias("_shift")
    )
    return join_null_safe(numbered, offsets, [*group_cols, "_stretch"], "left").select(
        *df.columns, (col("_serial") + col("_shift")).alias("position")
    )


def with_running_sums(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add a running sum (``<column>_so_far``) and a group total (``<column>_total``) for each value column.

    ``order_col`` must be unique within a group. As in :func:`with_row_number`, range partitioning splits
    large groups, so each window covers either a single partition or one summary row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "_stretch", spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_stretch"]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_sums = partitioned.groupBy(*partition_keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = partition_sums.select(
        *partition_keys,
        *[
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}_shift")
            for name in value_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols],
    )
    partition_window = Window.partitionBy(*partition_keys).orderBy(order_col)
    return join_null_safe(partitioned, offsets, partition_keys).select(
        *df.columns,
        *[
            (F.sum(name).over(partition_window) + col(f"_{name}_shift")).alias(
                f"{name}_so_far"
            )
            for name in value_cols
        ],
        *[f"{name}_total" for name in value_cols],
    )
