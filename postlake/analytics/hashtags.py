"""Hashtag usage, trend, location and engagement analytics. Tags are normalized and counted once per post.

All window functions run over pre-aggregated daily or per-group counts, never over individual tag occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    lag,
    lit,
    struct,
    transform,
    trim,
    try_divide,
    unix_date,
    when,
)

from postlake.functions.exact import SUM_DECIMAL_TYPE, mean_from_total
from postlake.functions.metrics import engagement_rate, is_trending
from postlake.functions.names import (
    normalize_names,
    resolve_platform_alias,
    null_if_empty,
    normalized_hashtags,
)
from postlake.functions.times import week_start
from postlake.operators.joins import join_lookup, join_null_safe
from postlake.operators.pairs import find_frequent_pairs
from postlake.operators.ranking import with_rank
from postlake.storage import materialize


def explode_hashtags(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode normalized hashtags into one row per post and ``tag``, keeping the given columns."""
    return posts.select(*columns, explode(normalized_hashtags()).alias("tag"))


def top_hashtags(posts: DataFrame, top_k: int = 20) -> DataFrame:
    """Return each platform's most used tags, including ties, with distinct author counts and share of posts."""
    tag_counts = (
        explode_hashtags(posts, "platform")
        .groupBy("platform", "tag")
        .agg(count("*").alias("posts"))
    )
    # Spark also applies the rank limit map-side, so only top-k candidates are shuffled.
    rank = F.rank().over(Window.partitionBy("platform").orderBy(desc("posts")))
    top_tags = materialize(
        tag_counts.withColumn("tag_rank", rank).filter(col("tag_rank") <= top_k)
    )
    # Count authors only for the top tags. Once materialized, they are broadcast unless ties make the table too large.
    tag_stats = (
        join_null_safe(
            explode_hashtags(posts, "platform", "user_id"),
            top_tags,
            ["platform", "tag"],
        )
        .groupBy(top_tags.columns)
        .agg(count_distinct(null_if_empty("user_id")).alias("authors"))
    )
    return join_null_safe(
        tag_stats, posts.groupBy("platform").count(), ["platform"]
    ).select(
        "platform",
        "tag",
        "posts",
        "authors",
        (col("posts") / col("count")).alias("share"),
        "tag_rank",
    )


def detect_bursts(
    posts: DataFrame, lookback_days: int = 7, min_posts: int = 5, min_lift: int = 3
) -> DataFrame:
    """Flag bursts by comparing each tag's daily post count with its mean over the previous ``lookback_days``.

    The first ``lookback_days`` days of the input have no full baseline and are excluded.
    """
    daily_counts = (
        explode_hashtags(posts, "event_date")
        .groupBy("tag", "event_date")
        .agg(count("*").alias("posts"))
    )
    lookback_window = (
        Window.partitionBy("tag")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    post_count = col("posts")
    prior_count = col("earlier")
    return (
        daily_counts.withColumn(
            "earlier", coalesce(F.sum("posts").over(lookback_window), lit(0))
        )
        .filter(
            datediff("event_date", posts.agg(F.min("event_date")).scalar())
            >= lookback_days
        )
        .select(
            "tag",
            "event_date",
            "posts",
            (prior_count / lookback_days).alias("baseline"),
            try_divide(post_count * lookback_days, prior_count).alias("lift"),
            (
                (post_count >= min_posts)
                & (post_count * lookback_days >= prior_count * min_lift)
            ).alias("is_burst"),
        )
    )


def weekly_rankings(posts: DataFrame, top_k: int = 20) -> DataFrame:
    """Return each platform's weekly top tags with their previous week's rank, even if it was outside ``top_k``."""
    group_keys = ["platform", "week_start"]
    weekly_counts = (
        explode_hashtags(
            posts, "platform", week_start("event_date").alias("week_start")
        )
        .groupBy(*group_keys, "tag")
        .agg(count("*").alias("posts"))
    )
    ranked_tags = with_rank(weekly_counts, group_keys, "posts", "tag_rank").withColumn(
        "tag_rank", col("tag_rank").cast("int")
    )
    previous_week_window = (
        Window.partitionBy("platform", "tag")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        ranked_tags.withColumns(
            {
                "previous_posts": coalesce(
                    F.max("posts").over(previous_week_window), lit(0)
                ),
                "previous_rank": F.max("tag_rank").over(previous_week_window),
            }
        )
        .filter(col("tag_rank") <= top_k)
        .withColumn("rank_gain", col("previous_rank") - col("tag_rank"))
    )


def cooccurring_pairs(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Find tag pairs that co-occur in at least ``min_posts`` posts and compute their lift."""
    tagged_post_count = posts.agg(
        count_if(array_size(normalized_hashtags()) > 0)
    ).scalar()
    pair_count = col("both").cast("double")
    return find_frequent_pairs(
        explode_hashtags(posts, "post_id"), "post_id", "tag", min_posts
    ).select(
        col("item_a").alias("tag_a"),
        col("item_b").alias("tag_b"),
        col("both").alias("posts_both"),
        col("count_a").alias("posts_a"),
        col("count_b").alias("posts_b"),
        (
            pair_count
            * tagged_post_count
            / (col("count_a").cast("double") * col("count_b"))
        ).alias("lift"),
    )


def engagement_lift(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compare the mean engagement of posts with and without each tag, per platform."""
    rated_posts = posts.select(
        "platform",
        "hashtags",
        engagement_rate().cast(SUM_DECIMAL_TYPE).alias("rate"),
        is_trending().alias("is_trending"),
    ).filter(col("is_trending").isNotNull())
    tag_totals = (
        explode_hashtags(rated_posts, "platform", "rate", "is_trending")
        .groupBy("platform", "tag")
        .agg(
            count("*").alias("posts"),
            F.sum("rate").alias("total"),
            count_if("is_trending").alias("trending"),
        )
        .filter(col("posts") >= min_posts)
    )
    platform_totals = rated_posts.groupBy("platform").agg(
        count("*").alias("all_posts"), F.sum("rate").alias("all_total")
    )
    avg_with = mean_from_total(col("total"), col("posts"))
    avg_without = mean_from_total(
        col("all_total") - col("total"), col("all_posts") - col("posts")
    )
    return join_lookup(
        tag_totals, platform_totals, ["platform"], weight="all_posts", spread_by=["tag"]
    ).select(
        "platform",
        "tag",
        "posts",
        avg_with.alias("avg_with"),
        avg_without.alias("avg_without"),
        try_divide(avg_with, avg_without).alias("lift"),
        (col("trending") / col("posts")).alias("trending_share"),
    )


def lifecycle(posts: DataFrame) -> DataFrame:
    """Compute each tag's origin platform, first appearance on a second platform, peak date and longest daily streak."""
    daily_stats = (
        explode_hashtags(
            posts.filter(col("platform").isNotNull()),
            "event_date",
            "event_timestamp",
            "platform",
        )
        .groupBy(
            "tag",
            "event_date",
            resolve_platform_alias(col("platform")).alias("platform"),
        )
        .agg(
            count("*").alias("posts"),
            F.min("event_timestamp").alias("first"),
            F.max("event_timestamp").alias("last"),
        )
    )
    tag_window = Window.partitionBy("tag")
    date_window = tag_window.orderBy("event_date")
    is_streak_start = coalesce(
        datediff("event_date", lag("event_date").over(date_window)) > 1, lit(True)
    )
    tag_history = daily_stats.withColumns(
        {
            "origin_platform": F.min(struct("first", "platform")).over(tag_window)[
                "platform"
            ],
            "day_posts": F.sum("posts").over(
                date_window.rangeBetween(Window.currentRow, Window.currentRow)
            ),
            "streak_start": when(is_streak_start, col("event_date")),
        }
    ).withColumn(
        "streak", datediff("event_date", F.max("streak_start").over(date_window)) + 1
    )
    return tag_history.groupBy("tag").agg(
        F.sum("posts").alias("posts"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.min("origin_platform").alias("origin_platform"),
        F.min(when(col("platform") != col("origin_platform"), col("first"))).alias(
            "crossed_at"
        ),
        F.min(struct(-col("day_posts"), "event_date"))["event_date"].alias("peak_date"),
        F.max("streak").alias("longest_streak"),
    )


def geo_grid(raw_posts: DataFrame) -> DataFrame:
    """Count geotagged raw posts per one-degree grid cell and find each cell's most used tag."""
    lat = col("coordenadas.lat")
    lon = col("coordenadas.lon")
    tags = normalize_names(transform("hashtags", lambda tag: trim(tag)), "#")
    # Append a null tag to every post so the same aggregation also yields the cell's total.
    tag_counts = (
        raw_posts.filter(
            col("id").isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
        )
        .select(
            "id",
            floor(lat).cast("int").alias("lat_cell"),
            floor(lon).cast("int").alias("lon_cell"),
            explode(
                array_append(coalesce(tags, array()), lit(None).cast("string"))
            ).alias("tag"),
        )
        .groupBy("lat_cell", "lon_cell", "tag")
        .agg(count_distinct("id").alias("ids"))
    )
    top_tag = F.min(
        when(col("tag").isNotNull(), struct((-col("ids")).alias("minus_ids"), "tag"))
    )
    return tag_counts.groupBy("lat_cell", "lon_cell").agg(
        F.max("ids").alias("posts"),
        top_tag["tag"].alias("top_tag"),
        coalesce(-top_tag["minus_ids"], lit(0)).alias("top_tag_posts"),
    )
