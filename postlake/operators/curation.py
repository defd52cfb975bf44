"""Deduplicate staged records into one curated row per post."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, length, lit, struct, unix_micros

from postlake.functions.names import null_if_empty, normalize_platform
from postlake.functions.text import collapse_whitespace
from postlake.functions.times import parse_time, utc_date
from postlake.operators.language import with_language
from postlake.operators.lexicon import Lexicon
from postlake.schemas import (
    ATTRIBUTES,
    CANONICAL_CURATED,
    COUNTERS,
    CURATED,
    OPTIONAL_FLAGS,
)

# Columns that break ties between versions of a post with the same timestamp, in priority order.
_TIE_BREAKERS = (
    *(
        "content",
        "platform",
        "user_id",
        "display_name",
        *COUNTERS,
        "hashtags",
        "mentions",
        *ATTRIBUTES,
    ),
    *("content_raw", *OPTIONAL_FLAGS),
)


def version() -> Column:
    """Return a struct of a post's values that sorts the latest version first.

    Timestamp ties are broken by the remaining values, so the result never depends on row order.
    """
    return struct(
        (-unix_micros("event_timestamp")).alias("age"),
        "event_timestamp",
        *_TIE_BREAKERS,
    )


def get_latest_versions(staged_df: DataFrame) -> DataFrame:
    """Return the latest version of each post. Incomplete rows are dropped first so they cannot replace valid ones."""
    complete_df = staged_df.dropna(
        subset=["post_id", "content_clean", "timestamp"]
    ).withColumnsRenamed({"content_clean": "content", "timestamp": "event_timestamp"})
    return _deduplicate_by_min(complete_df, version()).withColumns(
        {
            "platform": null_if_empty("platform"),
            "event_date": utc_date("event_timestamp"),
        }
    )


def curate_posts(
    staged_df: DataFrame, markers: Lexicon, loaded_at: datetime | None = None
) -> DataFrame:
    """Build the curated zone rows. Language detection runs after deduplication."""
    size_cols = {
        "text_length": length("content"),
        "hashtag_count": array_size("hashtags"),
        "mention_count": array_size("mentions"),
    }
    return (
        _add_language_and_ingestion_time(
            get_latest_versions(staged_df), markers, loaded_at
        )
        .withColumns(size_cols)
        .select(CURATED.names)
    )


def curate_canonical_posts(
    feed_df: DataFrame, markers: Lexicon, loaded_at: datetime | None = None
) -> DataFrame:
    """Curate the canonical feed.

    Unlike :func:`curate_posts`, this deduplicates before validating, so a post whose latest version is
    invalid is dropped instead of falling back to an older version.
    """
    parsed_df = feed_df.filter(col("post_id").isNotNull()).withColumn(
        "event_timestamp", parse_time(col("timestamp"))
    )
    version_struct = struct(
        col("event_timestamp").isNull().alias("lacks_time"),
        (-unix_micros("event_timestamp")).alias("age"),
        col("content").isNull().alias("lacks_content"),
        *(
            "content",
            "platform",
            "user_id",
            "timestamp",
            "hashtags",
            *COUNTERS,
            "event_timestamp",
        ),
    )
    latest_df = (
        _deduplicate_by_min(parsed_df, version_struct)
        .dropna(subset=["content", "event_timestamp"])
        .withColumns(
            {
                "platform": normalize_platform("platform"),
                "content_clean": collapse_whitespace(col("content")),
                "event_date": utc_date("event_timestamp"),
            }
        )
    )
    return _add_language_and_ingestion_time(latest_df, markers, loaded_at).select(
        CANONICAL_CURATED.names
    )


def _deduplicate_by_min(posts_df: DataFrame, version_struct: Column) -> DataFrame:
    """Keep the row with the smallest ``version_struct`` for each ``post_id``.

    Unlike a window, an aggregate reduces a hot key to one row per map task before the shuffle.
    """
    return (
        posts_df.groupBy("post_id")
        .agg(F.min(version_struct).alias("kept"))
        .select("*", "kept.*")
        .drop("kept", "age")
    )


def _add_language_and_ingestion_time(
    posts_df: DataFrame, markers: Lexicon, loaded_at: datetime | None
) -> DataFrame:
    ingestion_timestamp = lit(loaded_at or datetime.now(UTC))
    return with_language(posts_df, "content", markers).withColumn(
        "ingestion_timestamp", ingestion_timestamp
    )
