"""Hashtag themes: communities in the hashtag co-occurrence graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    sqrt,
    struct,
    when,
)

from postlake.analytics import hashtags
from postlake.functions.times import week_start
from postlake.graph.algorithms import propagate_labels
from postlake.operators.joins import join_lookup
from postlake.storage import materialize


def hashtag_themes(posts: DataFrame, min_lift: float = 2.0) -> DataFrame:
    """Return each ``tag`` with its ``posts`` count and its ``theme``, named after the theme's most frequent tag.

    Two tags share an edge if their co-occurrence lift is at least ``min_lift``, so globally popular tags
    do not merge themes. Edges are weighted by cosine similarity, and an isolated tag forms its own theme.
    ``theme_tags`` and ``theme_uses`` count a theme's distinct tags and total tag occurrences.
    """
    cosine = col("posts_both") / sqrt("posts_a") / sqrt("posts_b")
    edges = (
        hashtags.cooccurring_pairs(posts)
        .filter(col("lift") >= min_lift)
        .select(
            col("tag_a").alias("source"),
            col("tag_b").alias("target"),
            ceil(cosine * 1e6).alias("weight"),
        )
    )
    labels = propagate_labels(edges).withColumnRenamed("node", "tag")
    counts = (
        hashtags.explode_hashtags(posts).groupBy("tag").agg(count("*").alias("posts"))
    )
    tags = materialize(
        counts.join(labels, "tag", "left").withColumn("label", coalesce("label", "tag"))
    )
    themes = tags.groupBy("label").agg(
        F.min(struct(-col("posts"), "tag"))["tag"].alias("theme"),
        count("*").alias("theme_tags"),
        F.sum("posts").alias("theme_uses"),
    )
    tags_with_theme = join_lookup(
        tags, themes, ["label"], weight="theme_tags", spread_by=["tag"]
    )
    return tags_with_theme.select("tag", "posts", "theme", "theme_tags", "theme_uses")


def with_theme(
    tag_occurrences: DataFrame, themes: DataFrame, salt_col: str
) -> DataFrame:
    """Add a ``theme`` column to ``tag_occurrences``, set to null for single-tag themes."""
    lookup = themes.select("tag", "theme", "theme_tags", col("posts").alias("_uses"))
    joined = join_lookup(
        tag_occurrences, lookup, ["tag"], weight="_uses", spread_by=[salt_col]
    )
    return joined.select(
        *tag_occurrences.columns,
        when(col("theme_tags") > 1, col("theme")).alias("theme"),
    )


def weekly_trends(posts: DataFrame, themes: DataFrame) -> DataFrame:
    """Compute each multi-tag theme's post count and share of all posts per platform and week."""
    group_keys = ["platform", "week_start"]
    posts_with_week = posts.withColumn("week_start", week_start("event_date"))
    counts = (
        with_theme(
            hashtags.explode_hashtags(posts_with_week, "post_id", *group_keys),
            themes,
            "post_id",
        )
        .dropna(subset="theme")
        .groupBy(*group_keys, "theme")
        .agg(count_distinct("post_id").alias("posts"))
    )
    totals = join_lookup(
        counts,
        posts_with_week.groupBy(*group_keys).count(),
        group_keys,
        weight="count",
        spread_by=["theme"],
    )
    return totals.select(*counts.columns, (col("posts") / col("count")).alias("share"))
