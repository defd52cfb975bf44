"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    posexplode,
    size,
    when,
)

from postlake.operators.joins import join_lookup
from postlake.storage import materialize

# A bracket that is still too wide is split into this many bins, of which at most two are kept.
_NUM_BINS = 64


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    row_id: str,
    accuracy: int = 20_000,
    max_sorted: int = 20_000,
) -> DataFrame:
    """Compute linearly interpolated quantiles of non-null values, with one row per group and one column per quantile.

    Spark's built-in ``percentile`` holds all of a group's values in one buffer. Instead, this first uses a
    quantile sketch to find a narrow bracket guaranteed to contain each quantile. The second pass only counts
    the values below the bracket and keeps the distinct values inside it, about ``8 / accuracy`` of the group.
    The bracket is narrowed while more than ``max_sorted`` remain, which bounds how much of a group a task sorts.
    """
    values_df = df.filter(col(value_col).isNotNull()).select(
        *group_cols, row_id, col(value_col).alias("_value")
    )
    margin = 4 / accuracy
    edge_quantiles = [
        min(max(q + offset, 0.0), 1.0)
        for q in quantiles.values()
        for offset in (-margin, margin)
    ]
    brackets_df = values_df.groupBy(*group_cols).agg(
        count("*").alias("_n"),
        percentile_approx("_value", edge_quantiles, accuracy).alias("_edges"),
    )
    exploded_df = join_lookup(
        values_df, brackets_df, group_cols, weight="_n", spread_by=[row_id]
    ).select(
        "*",
        posexplode(array(*[lit(float(q)) for q in quantiles.values()])).alias(
            "_index", "_q"
        ),
    )

    # In a group smaller than `accuracy`, the margin can be less than the rank gap between adjacent values.
    is_large_group = col("_n") > accuracy
    lower_bound, upper_bound = (
        col("_edges")[2 * col("_index") + offset] for offset in (0, 1)
    )
    collapsed_value = when(
        is_large_group & (col("_value") < lower_bound), float("-inf")
    ).otherwise(col("_value"))
    value_counts_df = materialize(
        exploded_df.filter(~is_large_group | (col("_value") <= upper_bound))
        .groupBy(*group_cols, "_n", "_q", collapsed_value.alias("_value"))
        .agg(count("*").alias("_copies"))
    )
    while (
        not value_counts_df.groupBy(*group_cols, "_q")
        .count()
        .filter(col("count") > max(max_sorted, _NUM_BINS))
        .isEmpty()
    ):
        value_counts_df = materialize(
            _narrow_brackets(value_counts_df, [*group_cols, "_n", "_q"])
        )
    value_counts_df = value_counts_df.withColumn(
        "_reached",
        F.sum("_copies").over(Window.partitionBy(*group_cols, "_q").orderBy("_value")),
    )

    def interpolate_quantile(q: float) -> Column:
        position = q * (col("_n") - 1)
        lower_value, upper_value = (
            F.min(when((col("_q") == q) & (col("_reached") > index), col("_value")))
            for index in (floor(position), ceil(position))
        )
        return lower_value + (upper_value - lower_value) * (position - floor(position))

    return (
        value_counts_df.groupBy(*group_cols, "_n")
        .agg(*[interpolate_quantile(q).alias(name) for name, q in quantiles.items()])
        .drop("_n")
    )


def _narrow_brackets(value_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each bracket to the bins that contain its quantile, collapsing lower values into a single count."""
    value = col("_value")
    position = col("_q") * (col("_n") - 1)
    bin_edges_df = value_counts_df.groupBy(*keys).agg(
        count("*").alias("_size"),
        percentile_approx(value, [i / _NUM_BINS for i in range(_NUM_BINS)]).alias(
            "_cuts"
        ),
    )
    bins_df = (
        join_lookup(
            value_counts_df, bin_edges_df, keys, weight="_size", spread_by=[value]
        )
        .groupBy(*keys, "_size", size(F.filter("_cuts", lambda edge: edge < value)))
        .agg(
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
            F.sum("_copies").alias("_copies"),
        )
        .withColumn(
            "_reached", F.sum("_copies").over(Window.partitionBy(*keys).orderBy("_low"))
        )
    )
    contains_quantile = (col("_reached") > floor(position)) & (
        col("_reached") - col("_copies") <= ceil(position)
    )
    grouped_bins = bins_df.filter(contains_quantile).groupBy(*keys, "_size")
    bounds_df = grouped_bins.agg(
        F.min("_low").alias("_low"), F.max("_high").alias("_high")
    )
    return (
        join_lookup(
            value_counts_df,
            materialize(bounds_df),
            keys,
            weight="_size",
            spread_by=[value],
        )
        .filter(value <= col("_high"))
        .groupBy(
            *keys,
            when(value < col("_low"), float("-inf")).otherwise(value).alias("_value"),
        )
        .agg(F.sum("_copies").alias("_copies"))
    )
