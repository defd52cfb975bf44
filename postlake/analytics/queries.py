"""Entry points that run the reports and analyses on the tables in a data directory.

Each standard report computes only the features it needs, using the same decimal types as the features zone,
so its output matches the same report run on the persisted zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from postlake.analytics import (
    authors,
    drift,
    engagement,
    hashtags,
    moderation,
    reports,
    sketches,
    vocabulary,
)
from postlake.functions.times import utc_hour
from postlake.operators import features
from postlake.operators.toxicity import with_toxicity
from postlake.sources.tables import Tables
from postlake.storage import ScratchDir


def report_platform_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, engagement, virality, trending posts and toxicity per platform."""
    return reports.platform_trends(_read_post_features(spark, data_dir))


def report_daily_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, engagement, trending posts and toxicity per platform."""
    return reports.daily_evolution(_read_post_features(spark, data_dir))


def report_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post counts, engagement and toxicity by detected language."""
    return reports.languages(_read_post_features(spark, data_dir))


def report_hashtag_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of each platform's tagged posts by best hashtag rank."""
    posts = features.nullify_empty_platform(_read_posts(spark, data_dir))
    return reports.hashtag_ranks(
        features.compute_post_hashtag_ranks(posts, ["post_id", "platform"])
    )


def report_active_users(
    spark: SparkSession, data_dir: str, top_k: int = 20
) -> DataFrame:
    """Report the most active (author, platform, language) profiles."""
    posts = features.with_engagement(
        features.nullify_empty_platform(_read_posts(spark, data_dir))
    )
    # Every author has at least one profile, so the top k profiles come from at most k authors.
    top_author_activity = (
        features.compute_author_activity(posts)
        .orderBy(desc("total_posts_by_user"), "user_id")
        .limit(top_k)
    )
    return reports.active_users(
        posts.join(
            broadcast(features.cast_to_storage_types(top_author_activity)), "user_id"
        ),
        top_k,
    )


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics for every combination of platform, language and week, with subtotals."""
    return reports.dashboard_totals(_read_post_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week distribution drift for each feature and platform."""
    extra_features = {
        "hashtag_count": features.hashtag_count(),
        "hour_of_day": utc_hour("event_timestamp"),
    }
    return drift.weekly_drift(
        _read_post_features(spark, data_dir).withColumns(extra_features)
    )


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most used hashtags per platform, with distinct author counts and share of posts."""
    return hashtags.top_hashtags(_read_posts(spark, data_dir))


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hashtag's daily usage with its mean over the previous seven days and flag bursts."""
    return hashtags.detect_bursts(_read_posts(spark, data_dir))


def hashtag_weekly_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's weekly top hashtags with their week-over-week rank change."""
    return hashtags.weekly_rankings(_read_posts(spark, data_dir))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring hashtag pairs and compute their lift."""
    return hashtags.cooccurring_pairs(_read_posts(spark, data_dir))


def hashtag_engagement_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's engagement lift over other posts on the same platform."""
    return hashtags.engagement_lift(_read_posts(spark, data_dir))


def hashtag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's origin platform, first cross-platform use, peak date and longest daily streak."""
    return hashtags.lifecycle(_read_posts(spark, data_dir))


def geo_activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geotagged posts on a one-degree grid and find each cell's most used hashtag."""
    return hashtags.geo_grid(Tables(spark, data_dir).read("raw_posts"))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most active authors with their main platform and language."""
    return authors.top_authors(_read_posts(spark, data_dir))


def user_history_at_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time author features for each post."""
    return authors.add_author_history(_read_posts(spark, data_dir))


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly author retention by first-post cohort."""
    return authors.retention(_read_posts(spark, data_dir))


def posting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's posts by inactivity gap."""
    return authors.sessionize_posts(_read_posts(spark, data_dir))


def platform_author_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author overlap for each pair of platforms, and the shared authors' engagement on each."""
    return authors.platform_overlap(_read_posts(spark, data_dir))


def compare_metric_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare engagement rates and trending counts under the old and new formulas."""
    return engagement.compare_formulas(_read_posts(spark, data_dir))


def posting_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post volume and engagement by platform, weekday and hour."""
    return engagement.hour_profile(_read_posts(spark, data_dir))


def rolling_platform_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day volume, engagement and week-over-week growth per platform."""
    return engagement.rolling_trends(_read_posts(spark, data_dir))


def top_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 posts by engagement rate for each day and platform."""
    return engagement.top_posts_per_day(_read_posts(spark, data_dir))


def content_format_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and p90 engagement for each Instagram format."""
    return engagement.format_performance(_read_posts(spark, data_dir))


def calibrate_trending_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of posts flagged as trending per platform and propose thresholds for target shares."""
    return engagement.calibrate_thresholds(_read_posts(spark, data_dir))


def weekly_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words per week and language, excluding stop words."""
    tables = Tables(spark, data_dir)
    return vocabulary.weekly_top_words(
        tables.read_spread("curated_posts"), tables.read("language_markers")
    )


def language_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the declared language of posts with the language detected from their text."""
    tables = Tables(spark, data_dir)
    return vocabulary.language_agreement(
        tables.read_spread("raw_posts"), tables.markers()
    )


def toxicity_threshold_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lexicon-based toxicity flag against human labels at several thresholds."""
    tables = Tables(spark, data_dir)
    return moderation.threshold_quality(
        tables.read_spread("labeled_texts"), tables.terms()
    )


def toxic_author_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authors with repeated toxic posts, their peak seven-day toxic post count and most targeted account."""
    tables = Tables(spark, data_dir)
    return moderation.watchlist(tables.read_spread("curated_posts"), tables.terms())


def disguised_insults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leetspeak occurrences of each offensive term, which exact word matching misses."""
    tables = Tables(spark, data_dir)
    return moderation.disguised_insults(
        tables.read_spread("canonical_posts"), tables.read("offensive_terms")
    )


def forum_comment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posts, top comments and comment toxicity per subreddit."""
    tables = Tables(spark, data_dir)
    return moderation.forum_summary(tables.read("raw_posts"), tables.terms())


def coordinated_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect waves in which several accounts post the same message within minutes."""
    return moderation.detect_coordinated_posting(_read_posts(spark, data_dir))


def approx_active_authors(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and four-week active authors per platform from persisted daily sketches."""
    sketch_path = sketch_path or ScratchDir(spark, "sketches").root
    daily_sketches = sketches.daily_author_sketches(_read_posts(spark, data_dir))
    daily_sketches.write.parquet(sketch_path)
    return sketches.active_authors(
        spark.read.schema(daily_sketches.schema).parquet(sketch_path)
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engagement and virality percentiles per platform, for setting trending thresholds."""
    return sketches.engagement_quantiles(_read_posts(spark, data_dir))


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each platform's heavy-hitter hashtags using bounded memory."""
    return sketches.frequent_hashtags(_read_posts(spark, data_dir))


def approx_hashtag_author_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate author overlap between the top hashtags using sketches."""
    return sketches.hashtag_author_overlap(_read_posts(spark, data_dir))


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("curated_posts")


def _read_post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read curated posts and add the row-level features, which require no joins."""
    tables = Tables(spark, data_dir)
    posts = features.with_engagement(
        features.nullify_empty_platform(tables.read_spread("curated_posts"))
    )
    return features.cast_to_storage_types(
        with_toxicity(posts, "content", tables.terms())
    )
