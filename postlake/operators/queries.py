"""Standalone queries that run each transformation or audit on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlake.functions.metrics import NETWORK_THRESHOLDS, UNIFORM_THRESHOLD, Thresholds
from postlake.functions.times import utc_date, utc_hour
from postlake.operators import expectations, features, quality
from postlake.operators.language import with_language
from postlake.operators.staging import ALL_NETWORK_RULES, normalize_posts
from postlake.operators.toxicity import with_toxicity
from postlake.schemas import COUNTERS
from postlake.sources.tables import Tables


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw post's text before and after stripping emoji, markup and punctuation noise."""
    posts_df = normalize_posts(Tables(spark, data_dir).read_spread("raw_posts"))
    return posts_df.select("post_id", "content_raw", "content_clean", "text_length")


def post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw post's hashtags and mentions, normalized if supplied and otherwise extracted from its text."""
    posts_df = normalize_posts(Tables(spark, data_dir).read("raw_posts"))
    return posts_df.select(
        "post_id", "hashtags", "mentions", "hashtag_count", "mention_count"
    )


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw post's original timestamp string with the parsed UTC timestamp, date and hour."""
    raw_df = (
        Tables(spark, data_dir)
        .read("raw_posts")
        .withColumn("time_text", col("timestamp"))
    )
    return normalize_posts(raw_df, keep=["time_text"]).select(
        "post_id",
        "time_text",
        col("timestamp").alias("event_timestamp"),
        utc_date("timestamp").alias("event_date"),
        utc_hour("timestamp").alias("hour_of_day"),
    )


def map_network_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw post's platform-specific counters to the six standard counters."""
    posts_df = normalize_posts(
        Tables(spark, data_dir).read("raw_posts"), ALL_NETWORK_RULES
    )
    return posts_df.select("post_id", "platform", *COUNTERS)


def account_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's handle variants and the platforms they post on."""
    return quality.resolve_aliases(Tables(spark, data_dir).read("raw_posts"))


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate raw ids as retries, revisions or collisions."""
    return quality.audit_repeated_ids(Tables(spark, data_dir).read("raw_posts"))


def raw_counter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and validity of each platform's raw counters."""
    return quality.profile_counters(Tables(spark, data_dir).read("raw_posts"))


def raw_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types observed in payloads to detect schema drift."""
    return quality.profile_payload_fields(
        Tables(spark, data_dir).read_spread("stream_records")
    )


def post_engagement(
    spark: SparkSession,
    data_dir: str,
    uniform_threshold: Thresholds = UNIFORM_THRESHOLD,
    platform_thresholds: Thresholds = NETWORK_THRESHOLDS,
) -> DataFrame:
    """Compute each curated post's engagement, virality and trending flags for the uniform and platform thresholds."""
    return features.with_engagement(
        Tables(spark, data_dir).read("curated_posts"), uniform_threshold
    ).select(
        "post_id",
        "engagement_rate",
        "virality_score",
        "is_trending",
        platform_thresholds.exceeded_by(col("engagement_rate")).alias(
            "is_trending_platform"
        ),
    )


def hashtag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hashtags by frequency within each platform."""
    return features.rank_hashtags(Tables(spark, data_dir).read("curated_posts"))


def post_hashtag_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and best rank of each curated post's hashtags within its platform."""
    posts_df = Tables(spark, data_dir).read("curated_posts")
    ranked_df = features.with_hashtag_ranks(
        posts_df, features.compute_post_hashtag_ranks(posts_df)
    )
    return ranked_df.select(
        "post_id", "hashtag_count", "avg_hashtag_rank", "best_hashtag_rank"
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's post count, active days, posting frequency and mean engagement across platforms."""
    return features.compute_author_activity(
        features.with_engagement(Tables(spark, data_dir).read("curated_posts"))
    )


def post_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each curated post by its share of offensive words and flag toxic posts."""
    tables = Tables(spark, data_dir)
    scored_df = with_toxicity(
        tables.read_spread("curated_posts"), "content", tables.terms()
    )
    return scored_df.select(
        "post_id", "words", "offensive_words", "toxicity_score", "is_toxic"
    )


def post_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each staged post's language from its marker words."""
    tables = Tables(spark, data_dir)
    tagged_df = with_language(
        tables.read_spread("staged_posts"), "content_clean", tables.markers()
    )
    return tagged_df.select("post_id", "detected_language", "marker_hits")


def curated_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the curated posts that fail each data quality check, with an example post per check."""
    return expectations.count_violations(
        Tables(spark, data_dir).read("curated_posts"), expectations.get_curated_checks()
    )


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile curated zone ingestion delays by platform to show when daily metrics are final."""
    return expectations.compute_load_delays(
        Tables(spark, data_dir).read("curated_posts")
    )
