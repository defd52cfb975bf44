"""Graph queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.graph import mentions, reposts, themes
from postlake.sources.tables import Tables


def mention_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted mention graph, flagging mutual edges."""
    return mentions.mention_graph(Tables(spark, data_dir).read("curated_posts"))


def mention_answer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whether and how quickly the target of each mention mentioned the author back."""
    return mentions.reply_delays(Tables(spark, data_dir).read("curated_posts"))


def influence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's influence by its PageRank in the mention graph."""
    return mentions.influence(Tables(spark, data_dir).read("curated_posts"))


def mention_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual mention graph."""
    return mentions.mutual_mention_components(
        Tables(spark, data_dir).read("curated_posts")
    )


def repost_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by repost count and count their distinct reposters."""
    return reposts.leaders(Tables(spark, data_dir).read("raw_posts"))


def repost_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance in repost hops from the nearest verified account."""
    return reposts.hops_from_verified(Tables(spark, data_dir).read("raw_posts"))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hashtag a theme: its community in the co-occurrence graph."""
    return themes.hashtag_themes(Tables(spark, data_dir).read("curated_posts"))


def theme_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag theme's post count and share per platform and week."""
    posts = Tables(spark, data_dir).read("curated_posts")
    return themes.weekly_trends(posts, themes.hashtag_themes(posts))
