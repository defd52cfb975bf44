"""Standard reports on the features zone. Dashboards depend on the output column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    grouping_id,
    try_divide,
)

from postlake.functions.exact import rounded_mean, round_half_up
from postlake.functions.names import null_if_empty
from postlake.functions.times import week_start


def platform_trends(features: DataFrame) -> DataFrame:
    """Aggregate volume, engagement, virality, trending posts and toxicity by platform, highest engagement first."""
    return (
        features.groupBy("platform")
        .agg(
            count("*").alias("total_posts"),
            rounded_mean("engagement_rate", 2, factor=100).alias("avg_engagement_pct"),
            rounded_mean("virality_score", 4).alias("avg_virality"),
            count_if("is_trending").alias("trending_posts"),
            rounded_mean("toxicity_score", 4).alias("avg_toxicity"),
        )
        .orderBy(desc_nulls_last("avg_engagement_pct"), asc_nulls_last("platform"))
    )


def daily_evolution(features: DataFrame) -> DataFrame:
    """Aggregate volume, engagement, trending posts and toxicity by date and platform."""
    return (
        features.groupBy("event_date", "platform")
        .agg(
            count("*").alias("posts_del_dia"),
            rounded_mean("engagement_rate", 2, factor=100).alias("engagement_promedio"),
            count_if("is_trending").alias("posts_trending"),
            rounded_mean("toxicity_score", 4).alias("toxicidad_promedio"),
        )
        .orderBy(asc_nulls_last("event_date"), asc_nulls_last("platform"))
    )


def languages(features: DataFrame) -> DataFrame:
    """Aggregate post count, engagement and toxicity by detected language, most common first."""
    return (
        features.groupBy("detected_language")
        .agg(
            count("*").alias("total_posts"),
            rounded_mean("engagement_rate", 2, factor=100).alias("avg_engagement_pct"),
            rounded_mean("toxicity_score", 4).alias("avg_toxicity"),
            count_if("is_toxic").alias("posts_toxicos"),
        )
        .orderBy(desc("total_posts"), "detected_language")
    )


def hashtag_ranks(features: DataFrame, top: int = 20) -> DataFrame:
    """Return each platform's best hashtag rank, number of distinct best ranks and average posts per rank."""
    rank_counts = (
        features.filter(col("best_hashtag_rank").isNotNull())
        .groupBy("platform", "best_hashtag_rank")
        .count()
    )
    return (
        rank_counts.groupBy("platform")
        .agg(
            F.min("best_hashtag_rank").alias("mejor_ranking_hashtag"),
            count("*").alias("frecuencia"),
            avg("count").alias("promedio_posts"),
        )
        .orderBy("mejor_ranking_hashtag", "platform")
        .limit(top)
    )


def active_users(features: DataFrame, top: int = 20) -> DataFrame:
    """Return the most active authors, one row per (author, platform, language), so an author may repeat."""
    metric_cols = (
        "total_posts_by_user",
        "active_days",
        "posting_frequency",
        "avg_engagement_per_user",
    )
    return (
        features.select("user_id", "platform", "detected_language", *metric_cols)
        .distinct()
        .orderBy(
            desc("total_posts_by_user"),
            *map(asc_nulls_last, ("user_id", "platform", "detected_language")),
        )
        .limit(top)
        .select(
            "user_id",
            "platform",
            "total_posts_by_user",
            "active_days",
            round_half_up("posting_frequency", 2).alias("posts_por_dia"),
            round_half_up("avg_engagement_per_user", 2, factor=100).alias(
                "engagement_promedio_pct"
            ),
            "detected_language",
        )
    )


def dashboard_totals(features: DataFrame) -> DataFrame:
    """Build a cube of metrics over platform, language and week, including all subtotals.

    ``level`` is the grouping ID: it adds 4, 2 and 1 when platform, language and week are rolled up, respectively.
    Posts are pre-aggregated by author and dimensions, so the cube expands those aggregates rather than every post.
    """
    dimensions = ("platform", "detected_language", "week_start")
    per_author = (
        features.withColumn("week_start", week_start("event_date"))
        .groupBy(*dimensions, null_if_empty("user_id").alias("author"))
        .agg(
            count("*").alias("posts"),
            count_if("is_trending").alias("trending_posts"),
            count_if("is_toxic").alias("toxic_posts"),
            F.sum("engagement_rate").alias("engagement"),
            count("engagement_rate").alias("with_engagement"),
            F.sum("virality_score").alias("virality"),
            count("virality_score").alias("with_virality"),
        )
    )
    metrics = {
        "posts": F.sum("posts"),
        "authors": count_distinct("author"),
        "trending_posts": F.sum("trending_posts"),
        "toxic_posts": F.sum("toxic_posts"),
        "avg_engagement": try_divide(F.sum("engagement"), F.sum("with_engagement")),
        "avg_virality": try_divide(F.sum("virality"), F.sum("with_virality")),
    }
    return (
        per_author.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            *[expr.alias(name) for name, expr in metrics.items()],
        )
        .select("level", *dimensions, *metrics)
    )
