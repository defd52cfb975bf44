"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    call_function,
    col,
    count,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
)

from postlake.analytics.hashtags import explode_hashtags
from postlake.functions.names import has_author
from postlake.operators.columns import explode_rows
from postlake.operators.features import with_engagement
from postlake.operators.pairs import build_comparison_grid
from postlake.operators.ranking import top_k_overall
from postlake.storage import materialize

# Distinct-count sketches keep 2^14 entries, for a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

PERCENTILES = (25, 50, 75, 90, 95, 99)


def daily_author_sketches(posts: DataFrame) -> DataFrame:
    """Compute exact ``posts`` and a HyperLogLog ``sketch`` of authors per platform and day, to be persisted."""
    return (
        posts.filter(has_author())
        .groupBy("platform", "event_date")
        .agg(
            count("*").alias("posts"),
            hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def active_authors(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate ``authors_<n>d``, the distinct authors in a trailing n-day window, from the daily sketches alone."""
    date_window = Window.partitionBy("platform").orderBy(unix_date("event_date"))

    def estimate_authors(days: int) -> Column:
        merged = hll_union_agg("sketch").over(date_window.rangeBetween(1 - days, 0))
        return hll_sketch_estimate(merged).alias(f"authors_{days}d")

    return sketches.select(
        "platform", "event_date", "posts", *map(estimate_authors, window_days)
    )


def engagement_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 5000
) -> DataFrame:
    """Estimate engagement and virality percentiles per platform, with a rank error of at most 1/``accuracy``."""
    metrics = [
        {
            "metric": lit(name),
            "rated_posts": count(name),
            "estimates": percentile_approx(
                name, [pct / 100 for pct in percentiles], accuracy
            ),
        }
        for name in ("engagement_rate", "virality_score")
    ]
    return (
        with_engagement(posts)
        .groupBy("platform")
        .agg(explode_rows(*metrics))
        .select(
            "*",
            inline(arrays_zip(lit(list(percentiles)), "estimates")).alias(
                "pct", "estimate"
            ),
        )
        .select("platform", "metric", "pct", "rated_posts", "estimate")
    )


def frequent_hashtags(
    posts: DataFrame, min_share: float = 0.01, num_counters: int = 4000
) -> DataFrame:
    """Find hashtags with at least ``min_share`` of a platform's hashtag uses, using a frequent-items sketch.

    The sketch's error is below 3.5/``num_counters`` of all uses. Hashtags within that margin of the threshold
    are also reported, so no heavy hitter is missed.
    """
    adjusted_min_share = min_share - 3.5 / num_counters
    if adjusted_min_share <= min_share / 2:
        raise ValueError(
            f"{num_counters} counters are too few to tell a share of {min_share}"
        )
    top_tags = call_function(
        "approx_top_k", col("tag"), lit(int(2 / adjusted_min_share)), lit(num_counters)
    )
    return (
        explode_hashtags(posts, "platform")
        .groupBy("platform")
        .agg(top_tags.alias("leaders"), count("*").alias("total_uses"))
        .select(
            "platform", inline("leaders").alias("tag", "estimated_posts"), "total_uses"
        )
        .filter(col("estimated_posts") >= col("total_uses") * adjusted_min_share)
    )


def hashtag_author_overlap(posts: DataFrame, top: int = 50) -> DataFrame:
    """Estimate author union and intersection sizes for each pair of ``top`` tags, using one theta sketch per tag."""
    tag_uses = explode_hashtags(posts.filter(has_author()), "user_id")
    top_tags = top_k_overall(
        tag_uses.groupBy("tag").count(), [desc("count"), "tag"], top
    )
    sketches = materialize(
        tag_uses.join(broadcast(top_tags), "tag")
        .groupBy("position", "tag")
        .agg(theta_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"))
    )
    return build_comparison_grid(sketches).select(
        least("tag_a", "tag_b").alias("tag_a"),
        greatest("tag_a", "tag_b").alias("tag_b"),
        theta_sketch_estimate(
            theta_union("sketch_a", "sketch_b", HLL_LG_CONFIG_K)
        ).alias("authors_either"),
        theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")).alias(
            "authors_both"
        ),
    )
