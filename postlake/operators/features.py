"""Per-post features: engagement, hashtag ranks, author activity and toxicity.

Each feature group has its own operator, so a report can compute only the features it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from postlake.functions import metrics
from postlake.functions.exact import mean_from_total, stable_sum
from postlake.functions.metrics import (
    CANONICAL_THRESHOLD,
    UNIFORM_THRESHOLD,
    Thresholds,
)
from postlake.functions.names import null_if_empty
from postlake.functions.times import utc_hour
from postlake.operators.columns import conform_to_schema
from postlake.operators.joins import join_lookup, join_saved_lookup
from postlake.operators.lexicon import Lexicon
from postlake.operators.ranking import with_rank
from postlake.operators.toxicity import with_toxicity
from postlake.schemas import CANONICAL_FEATURES, FEATURES
from postlake.storage import materialize

# Decimal places stored for each column in the features zone.
STORED_DECIMALS = {
    "engagement_rate": 6,
    "virality_score": 6,
    "avg_hashtag_rank": 2,
    "posting_frequency": 4,
    "avg_engagement_per_user": 6,
}


def with_engagement(
    posts_df: DataFrame, thresholds: Thresholds = UNIFORM_THRESHOLD
) -> DataFrame:
    """Add ``engagement_rate``, ``virality_score`` and ``is_trending``."""
    rate_cols = {
        "engagement_rate": metrics.engagement_rate(),
        "virality_score": metrics.virality_score(),
    }
    return posts_df.withColumns(rate_cols).withColumn(
        "is_trending", thresholds.exceeded_by(col("engagement_rate"))
    )


def rank_hashtags(posts_df: DataFrame) -> DataFrame:
    """Compute ``hashtag_frequency`` and ``hashtag_rank`` per platform, without normalizing the hashtags."""
    counts_df = (
        _explode_hashtags(posts_df)
        .groupBy("platform", "hashtag")
        .agg(count("*").alias("hashtag_frequency"))
    )
    ranked_df = with_rank(counts_df, ["platform"], "hashtag_frequency", "hashtag_rank")
    return ranked_df.withColumn("hashtag_rank", col("hashtag_rank").cast("int"))


def compute_post_hashtag_ranks(
    posts_df: DataFrame, keys: Sequence[str] = ("post_id",), save: bool = False
) -> DataFrame:
    """Compute the mean and best hashtag rank of each post with a platform and a hashtag, counting repeated tags.

    Add 'platform' to ``keys`` to include it in the result. With ``save``, the ranking is materialized first,
    so it is computed only once and, if small enough, is broadcast to avoid shuffling the exploded hashtags.
    """
    valid_df = posts_df.filter(col("platform").isNotNull())
    ranking_df = rank_hashtags(valid_df)
    join_fn = join_lookup
    if save:
        ranking_df = materialize(ranking_df)
        join_fn = join_saved_lookup
    join_keys = ["platform", "hashtag"]
    ranked_tags_df = join_fn(
        _explode_hashtags(valid_df),
        ranking_df,
        join_keys,
        weight="hashtag_frequency",
        spread_by=["post_id"],
    )
    return ranked_tags_df.groupBy(*keys).agg(
        avg("hashtag_rank").alias("avg_hashtag_rank"),
        F.min("hashtag_rank").alias("best_hashtag_rank"),
    )


def hashtag_count() -> Column:
    """Return the size of the ``hashtags`` array, or zero if it is null."""
    return zeroifnull(array_size("hashtags"))


def with_hashtag_ranks(posts_df: DataFrame, ranks_df: DataFrame) -> DataFrame:
    """Add ``hashtag_count`` and left-join ``ranks_df`` on ``post_id``."""
    return posts_df.withColumn("hashtag_count", hashtag_count()).join(
        ranks_df, "post_id", "left"
    )


def compute_author_activity(engagement_df: DataFrame) -> DataFrame:
    """Compute post count, active days, posts per active day and mean ``engagement_rate`` for each ``user_id``."""
    daily_df = engagement_df.groupBy("user_id", "event_date").agg(
        count("*").alias("posts"),
        count("engagement_rate").alias("rated_posts"),
        stable_sum(col("engagement_rate")).alias("rate_total"),
    )
    return daily_df.groupBy("user_id").agg(
        F.sum("posts").alias("total_posts_by_user"),
        count("event_date").alias("active_days"),
        try_divide(F.sum("posts"), count("event_date")).alias("posting_frequency"),
        mean_from_total(F.sum("rate_total"), F.sum("rated_posts")).alias(
            "avg_engagement_per_user"
        ),
    )


def with_author_activity(posts_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Join author activity to each post. A null ``user_id`` gets null metrics and a posting frequency of zero."""
    joined_df = join_lookup(
        posts_df,
        activity_df,
        ["user_id"],
        weight="total_posts_by_user",
        spread_by=["post_id"],
    )
    metric_cols = {
        name: when(col("user_id").isNotNull(), col(name))
        for name in activity_df.columns[1:]
    }
    metric_cols["posting_frequency"] = coalesce(
        metric_cols["posting_frequency"], lit(0.0)
    )
    return joined_df.withColumns(metric_cols)


def nullify_empty_platform(posts_df: DataFrame) -> DataFrame:
    """Replace an empty ``platform`` with null to match the partition value it is stored under."""
    return posts_df.withColumn("platform", null_if_empty("platform"))


def cast_to_storage_types(df: DataFrame) -> DataFrame:
    """Round and cast the feature columns present in ``df`` to match the features zone schema."""

    def round_and_cast(name: str) -> Column:
        value = (
            F.round(name, STORED_DECIMALS[name])
            if name in STORED_DECIMALS
            else col(name)
        )
        return value.cast(FEATURES[name].dataType)

    return df.withColumns(
        {name: round_and_cast(name) for name in df.columns if name in FEATURES.names}
    )


def build_features(
    curated_df: DataFrame, terms: Lexicon, thresholds: Thresholds = UNIFORM_THRESHOLD
) -> DataFrame:
    """Build the features zone rows, one per curated post."""
    engagement_df = with_engagement(nullify_empty_platform(curated_df), thresholds)
    posts_df = cast_to_storage_types(
        _with_row_level_features(engagement_df, "content", terms)
    )
    ranked_df = with_hashtag_ranks(
        posts_df,
        cast_to_storage_types(compute_post_hashtag_ranks(engagement_df, save=True)),
    )
    return conform_to_schema(
        with_author_activity(
            ranked_df, cast_to_storage_types(compute_author_activity(engagement_df))
        ),
        FEATURES,
    )


def build_canonical_features(
    curated_df: DataFrame, terms: Lexicon, thresholds: Thresholds = CANONICAL_THRESHOLD
) -> DataFrame:
    """Build features for the canonical feed. Rates are single precision, including in the threshold comparison."""
    rate = metrics.canonical_engagement_rate().cast("float")
    engagement_df = curated_df.withColumns(
        {
            "engagement_rate": rate.cast("double"),
            "virality_score": metrics.canonical_virality_score(),
            "is_trending": thresholds.exceeded_by(rate.cast("double")),
        }
    )
    posts_df = _with_row_level_features(engagement_df, "content_clean", terms)
    ranked_df = with_hashtag_ranks(
        posts_df, compute_post_hashtag_ranks(engagement_df, save=True)
    )
    return conform_to_schema(
        with_author_activity(ranked_df, compute_author_activity(engagement_df)),
        CANONICAL_FEATURES,
    )


def _with_row_level_features(
    engagement_df: DataFrame, text_col: str, terms: Lexicon
) -> DataFrame:
    """Add toxicity and ``hour_of_day``. Text is scored in the scan stage, so only narrow rows reach the two joins."""
    return with_toxicity(engagement_df, text_col, terms).withColumn(
        "hour_of_day", utc_hour("event_timestamp")
    )


def _explode_hashtags(posts_df: DataFrame) -> DataFrame:
    return posts_df.select(
        "post_id", "platform", explode("hashtags").alias("hashtag")
    ).dropna(subset="hashtag")
