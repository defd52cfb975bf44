"""Engagement analytics by time, content format and metric formula."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    sequence,
    try_divide,
    weekday,
)

from postlake.functions.metrics import (
    CANONICAL_THRESHOLD,
    NETWORK_THRESHOLDS,
    Thresholds,
    canonical_engagement_rate,
    engagement_rate,
    is_trending,
    virality_score,
)
from postlake.functions.times import utc_date, utc_hour
from postlake.operators.features import with_engagement
from postlake.operators.joins import join_null_safe
from postlake.operators.quantiles import exact_quantiles
from postlake.operators.ranking import top_k_per_group


def compare_formulas(posts: DataFrame) -> DataFrame:
    """Compare engagement rates and trending counts per platform under the canonical (old) and current formulas."""
    old_rate = canonical_engagement_rate()
    new_rate = engagement_rate()
    is_trending_old = coalesce(old_rate >= CANONICAL_THRESHOLD.default, lit(False))
    is_trending_new = coalesce(is_trending(), lit(False))
    return posts.groupBy("platform").agg(
        count("*").alias("posts"),
        count(old_rate).alias("rated_old"),
        count(new_rate).alias("rated_new"),
        avg(old_rate).alias("avg_old"),
        avg(new_rate).alias("avg_new"),
        count_if(is_trending_old & is_trending_new).alias("trending_both"),
        count_if(is_trending_old & ~is_trending_new).alias("trending_old_only"),
        count_if(is_trending_new & ~is_trending_old).alias("trending_new_only"),
    )


def hour_profile(posts: DataFrame) -> DataFrame:
    """Aggregate post volume and engagement by platform, UTC weekday (Monday is 1) and hour."""
    hourly_stats = posts.groupBy(
        "platform",
        (weekday(utc_date("event_timestamp")) + 1).alias("weekday"),
        utc_hour("event_timestamp").alias("hour_of_day"),
    ).agg(
        count("*").alias("posts"),
        avg(engagement_rate()).alias("avg_engagement"),
        count_if(is_trending()).alias("trending_posts"),
    )
    share = col("posts") / F.sum("posts").over(Window.partitionBy("platform"))
    return hourly_stats.select(
        "platform",
        "weekday",
        "hour_of_day",
        "posts",
        share.alias("share"),
        "avg_engagement",
        "trending_posts",
    )


def rolling_trends(posts: DataFrame) -> DataFrame:
    """Compute rolling seven-day volume, engagement and week-over-week growth per platform.

    The result covers every date in the input's date range, including dates with no posts.
    """
    daily_stats = posts.groupBy("platform", "event_date").agg(
        count("*").alias("posts"),
        F.sum(engagement_rate()).alias("total"),
        count(engagement_rate()).alias("rated"),
    )
    date_range = daily_stats.agg(
        sequence(F.min("event_date"), F.max("event_date"))
    ).scalar()
    platforms = daily_stats.select("platform").distinct().withColumn("span", date_range)
    date_spine = platforms.select("platform", explode("span").alias("event_date"))
    date_window = Window.partitionBy("platform").orderBy("event_date")
    window_7d = date_window.rowsBetween(-6, 0)
    return (
        join_null_safe(date_spine, daily_stats, ["platform", "event_date"], "left")
        .fillna({"posts": 0})
        .select(
            "platform",
            "event_date",
            "posts",
            F.sum("posts").over(window_7d).alias("posts_7d"),
            try_divide(
                F.sum("total").over(window_7d), F.sum("rated").over(window_7d)
            ).alias("engagement_7d"),
        )
        .withColumn(
            "growth", try_divide("posts_7d", lag("posts_7d", 7).over(date_window)) - 1
        )
    )


def top_posts_per_day(posts: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` posts by engagement rate for each day and platform."""
    output_columns = ("post_id", "user_id", "engagement_rate", "virality_score")
    rated_posts = with_engagement(posts).filter(col("engagement_rate").isNotNull())
    top_posts = top_k_per_group(
        rated_posts,
        ["event_date", "platform"],
        [desc("engagement_rate"), "post_id"],
        top_k,
    )
    return top_posts.select("event_date", "platform", "position", *output_columns)


def format_performance(posts: DataFrame) -> DataFrame:
    """Compute exact median and p90 engagement by Instagram format, sponsorship and account verification status."""
    group_keys = ["tipo_contenido", "es_patrocinado", "cuenta_verificada"]
    quantiles = {"median_engagement": 0.5, "p90_engagement": 0.9}
    instagram_posts = posts.filter(col("platform") == "instagram").withColumn(
        "rate", engagement_rate()
    )
    totals = instagram_posts.groupBy(*group_keys).agg(
        count("*").alias("posts"),
        count("rate").alias("rated_posts"),
        avg(virality_score()).alias("avg_virality"),
    )
    rate_quantiles = exact_quantiles(
        instagram_posts, group_keys, "rate", quantiles, row_id="post_id"
    )
    format_stats = join_null_safe(totals, rate_quantiles, group_keys, "left")
    return format_stats.select(
        *group_keys, "posts", "rated_posts", *quantiles, "avg_virality"
    )


def calibrate_thresholds(
    posts: DataFrame,
    current_thresholds: Thresholds = NETWORK_THRESHOLDS,
    top_percents: Sequence[int] = (20, 10, 5),
) -> DataFrame:
    """Report each platform's current trending share of rated posts and propose thresholds for ``top_percents``.

    ``top_<n>_threshold`` is the exact (100 - n)th percentile of engagement rate among the platform's rated posts.
    """
    rated_posts = with_engagement(posts, current_thresholds).filter(
        col("engagement_rate").isNotNull()
    )
    current_stats = rated_posts.groupBy("platform").agg(
        count("*").alias("rated_posts"),
        current_thresholds.of_platform().alias("current_threshold"),
        (count_if("is_trending") / count("*")).alias("trending_share"),
    )
    quantiles = {
        f"top_{percent}_threshold": (100 - percent) / 100 for percent in top_percents
    }
    proposed_thresholds = exact_quantiles(
        rated_posts, ["platform"], "engagement_rate", quantiles, row_id="post_id"
    )
    return join_null_safe(current_stats, proposed_thresholds, ["platform"])
