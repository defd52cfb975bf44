"""Co-occurrence counts for items in small baskets, such as the tags of a post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from postlake.operators.joins import join_lookup

# Large baskets are split into blocks of this many items, so a row explodes into at most BLOCK_SIZE ** 2 pairs.
BLOCK_SIZE = 64


def find_frequent_pairs(
    basket_items_df: DataFrame, basket_col: str, item_col: str, min_baskets: int = 2
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_baskets`` baskets. The input must be deduplicated.

    Returns ``item_a < item_b`` with ``both``, ``count_a`` and ``count_b``. Three optimizations keep the
    work close to the output size without approximation: infrequent items are pruned first, identical
    baskets are expanded once, and large baskets are distributed across tasks in blocks.
    """
    item_counts_df = basket_items_df.groupBy(item_col).agg(count("*").alias("count"))
    baskets_df = (
        join_lookup(
            basket_items_df,
            item_counts_df,
            [item_col],
            weight="count",
            spread_by=[basket_col],
        )
        .filter(col("count") >= min_baskets)
        .groupBy(basket_col)
        .agg(
            sort_array(
                collect_list(struct(col(item_col).alias("item"), "count"))
            ).alias("items")
        )
        .filter(size("items") > 1)
    )

    def explode_block_starts(start: Column) -> Column:
        return explode(sequence(start, size("items"), lit(BLOCK_SIZE)))

    block_pairs_df = (
        baskets_df.select("items", explode_block_starts(lit(1)).alias("i"))
        .select("*", explode_block_starts(col("i")).alias("j"))
        .groupBy(
            F.slice("items", "i", BLOCK_SIZE).alias("left"),
            F.slice("items", "j", BLOCK_SIZE).alias("right"),
        )
        .agg(count("*").alias("baskets"))
    )
    return (
        block_pairs_df.select(
            "baskets", "right", inline("left").alias("item_a", "count_a")
        )
        .select(
            "baskets", "item_a", "count_a", inline("right").alias("item_b", "count_b")
        )
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b", "count_a", "count_b")
        .agg(F.sum("baskets").alias("both"))
        .filter(col("both") >= min_baskets)
    )


def build_comparison_grid(numbered_df: DataFrame) -> DataFrame:
    """Self-join a small DataFrame to pair each row with every preceding row.

    ``numbered_df`` must have a 1-based ``position`` column. Its other columns are returned with the
    suffix ``_a`` for the earlier row and ``_b`` for the later one.

    The hint forces a shuffle join. Without it, the planner estimates the exploded side (one row per
    pair) to be no larger than the input and broadcasts it.
    """

    def suffix_columns(suffix: str) -> list[Column]:
        return [
            col(name).alias(name + suffix)
            for name in numbered_df.columns
            if name != "position"
        ]

    earlier_positions = explode(sequence(lit(1), col("position") - 1))
    later_df = numbered_df.filter(col("position") > 1).select(
        *suffix_columns("_b"), earlier_positions.alias("position")
    )
    return (
        numbered_df.select("position", *suffix_columns("_a"))
        .hint("shuffle_hash")
        .join(later_df, "position")
        .drop("position")
    )
