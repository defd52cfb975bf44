"""Data quality checks to run on the curated zone before it feeds features and dashboards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    exists,
    least,
    lit,
    try_divide,
    when,
)

from postlake.functions.metrics import engagement_rate
from postlake.functions.names import null_if_empty
from postlake.functions.times import utc_date
from postlake.operators.columns import explode_rows
from postlake.operators.language import UNKNOWN
from postlake.schemas import COUNTERS

KNOWN_PLATFORMS = ("instagram", "reddit", "twitter", "x")


def get_curated_checks() -> dict[str, Column]:
    """Map each check name to a condition that is true when a curated post fails the check."""
    platform = null_if_empty("platform")
    return {
        "no_platform": platform.isNull(),
        "unknown_platform": ~platform.isin(*KNOWN_PLATFORMS),
        "no_author": null_if_empty("user_id").isNull(),
        "no_language": col("detected_language") == UNKNOWN,
        "no_engagement_rate": engagement_rate().isNull(),
        "negative_counter": least(*COUNTERS) < 0,
        "reach_above_impressions": col("reach") > col("impressions"),
        "blank_hashtag": exists("hashtags", lambda tag: null_if_empty(tag).isNull()),
        "filed_under_wrong_date": col("event_date") != utc_date("event_timestamp"),
        "loaded_before_posted": col("ingestion_timestamp") < col("event_timestamp"),
    }


def count_violations(posts_df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return the count and share of posts that fail each check, with an example post id, in a single pass."""

    def summarize_check(name: str, is_violation: Column) -> dict[str, Column]:
        return {
            "fault": lit(name),
            "posts": count_if(is_violation),
            "share": try_divide(count_if(is_violation), count("*")),
            "example_post_id": F.min(when(is_violation, col("post_id"))),
        }

    return posts_df.select(
        explode_rows(
            *[
                summarize_check(name, is_violation)
                for name, is_violation in checks.items()
            ]
        )
    )


def compute_load_delays(posts_df: DataFrame) -> DataFrame:
    """Count posts by platform and ingestion delay in days, with the cumulative share loaded as ``complete``.

    This shows how many past dates a load affects, and how long it takes for daily metrics to become reliable.
    """
    delay = datediff(utc_date("ingestion_timestamp"), "event_date").alias("delay_days")
    platform_window = Window.partitionBy("platform")
    cumulative_share = F.sum("posts").over(
        platform_window.orderBy("delay_days")
    ) / F.sum("posts").over(platform_window)
    return (
        posts_df.groupBy("platform", delay)
        .agg(count("*").alias("posts"))
        .withColumn("complete", cumulative_share)
    )
