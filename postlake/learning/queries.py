"""Queries that train models on the tables in a data directory. Holdout metrics are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.learning import (
    forecast,
    recommendations,
    segments,
    text_labels,
    topics,
    trending,
)
from postlake.sources.tables import Tables
from postlake.storage import ScratchDir


def learn_language(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a language detector on ``labeled_texts`` and return out-of-fold predictions."""
    texts = Tables(spark, data_dir).read_spread("labeled_texts")
    return text_labels.learn_language(
        texts, model_path or ScratchDir(spark, "language").path("model")
    ).rows


def learn_toxicity(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a toxicity classifier on ``labeled_texts`` and return out-of-fold probabilities."""
    texts = Tables(spark, data_dir).read_spread("labeled_texts")
    return text_labels.learn_toxicity(
        texts, model_path or ScratchDir(spark, "toxicity").path("model")
    ).rows


def predict_trending(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the probability of trending, as of posting time, for each post from the last two weeks."""
    posts = Tables(spark, data_dir).read("curated_posts")
    return trending.predict_trending(
        posts, model_path or ScratchDir(spark, "trending").path("model")
    ).rows


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into five segments by post volume and hashtag, mention and trending rates."""
    return segments.segment_authors(Tables(spark, data_dir).read("curated_posts"))


def recommend_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unused hashtags to each author, based on what similar authors use."""
    return recommendations.recommend_hashtags(
        Tables(spark, data_dir).read("curated_posts")
    ).rows


def forecast_daily_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each platform's daily volume forecast on the last week, returning forecasts and actuals."""
    return forecast.forecast_daily_posts(Tables(spark, data_dir).read("curated_posts"))


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in posts and compute each topic's weekly share per platform."""
    tables = Tables(spark, data_dir)
    posts = tables.read_spread("curated_posts")
    return topics.weekly_shares(
        posts, topics.learn_topics(posts, tables.read("language_markers"))
    )


def relabel_curated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both text models, then return each curated post's predictions and stored language."""
    tables = Tables(spark, data_dir)
    models_dir = ScratchDir(spark, "models")
    texts = tables.read_spread("labeled_texts")
    language_path = models_dir.path("language")
    toxicity_path = models_dir.path("toxicity")
    text_labels.learn_language(texts, language_path)
    text_labels.learn_toxicity(texts, toxicity_path)
    posts = tables.read_spread("curated_posts").select(
        "post_id", "content", "detected_language"
    )
    toxicity_scores = text_labels.predict_toxicity(posts, toxicity_path)
    return text_labels.predict_language(
        posts, language_path, keep=["detected_language"]
    ).join(toxicity_scores, "post_id")
