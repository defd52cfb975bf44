"""Top hashtags over sliding 24-hour windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.names import normalize_names, supplied_or_extracted
from postlake.functions.text import post_text
from postlake.functions.times import HOUR, truncate
from postlake.operators.ranking import top_k_per_group
from postlake.operators.staging import TEXT_FIELDS
from postlake.schemas import INT, LONG, STRING, TIMESTAMP, record
from postlake.streaming.batch_log import BatchLog
from postlake.streaming.runtime import (
    FLUSH_SECONDS,
    with_optional_watermark,
    start_foreach_batch,
    deduplicate_with_salt,
    decode_timestamped_posts,
)

WINDOW_HOURS = 24
SLIDE_HOURS = 6
# Posts with a longer arrival delay are too stale to count toward trends.
MAX_DELAY_HOURS = 6
TOP_K = 10


def track_trending_hashtags(
    records: DataFrame,
    output_path: str,
    checkpoint_path: str,
    flush_seconds: int | None = FLUSH_SECONDS,
    max_disorder: timedelta | None = None,
) -> StreamingQuery:
    """Count distinct posts per hashtag and window, and publish the top hashtags of each window a batch updates.

    Counts never decrease, so a window's top K always appear in the top K of some batch's updates. If the
    source never delivers a record more than ``max_disorder`` out of arrival order, set that bound to
    evict the state of closed windows.
    """
    posts = decode_timestamped_posts(records, ["hashtags", *TEXT_FIELDS])
    delay = unix_micros("arrived_at") - unix_micros("event_timestamp")
    tags = normalize_names(
        supplied_or_extracted(col("hashtags"), post_text(*map(col, TEXT_FIELDS)), "#"),
        "#",
    )
    # All timestamps within a slide interval belong to the same windows.
    post_tags = posts.filter(delay.between(0, MAX_DELAY_HOURS * HOUR)).select(
        "id",
        truncate("event_timestamp", SLIDE_HOURS * HOUR).alias("slide"),
        explode(tags).alias("tag"),
    )
    watermark_delay = (
        None
        if max_disorder is None
        else max_disorder + timedelta(hours=SLIDE_HOURS + MAX_DELAY_HOURS)
    )
    counts = (
        deduplicate_with_salt(
            with_optional_watermark(post_tags, "slide", watermark_delay),
            post_tags.columns,
        )
        .select(
            window("slide", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours"),
            "tag",
            "id",
        )
        .distinct()
        .groupBy("window", "tag")
        .agg(count("*").alias("posts"))
        .select(col("window.start").alias("window_start"), "tag", "posts")
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        _open_batch_log(updates.sparkSession, output_path).append(
            _rank_top_hashtags(updates), batch_id
        )

    return start_foreach_batch(counts, write_batch, checkpoint_path, flush_seconds)


def read_trending_hashtags(spark: SparkSession, path: str) -> DataFrame:
    """Read the top hashtags for every window so far, including open windows."""
    return _open_batch_log(spark, path).current()


def _rank_top_hashtags(counts: DataFrame) -> DataFrame:
    return top_k_per_group(counts, ["window_start"], [desc("posts"), "tag"], TOP_K)


def _open_batch_log(spark: SparkSession, path: str) -> BatchLog:
    def merge_rankings(rankings: DataFrame) -> DataFrame:
        return _rank_top_hashtags(
            rankings.groupBy("window_start", "tag").agg(F.max("posts").alias("posts"))
        )

    return BatchLog(
        spark,
        path,
        record(window_start=TIMESTAMP, tag=STRING, posts=LONG, position=INT),
        merge_rankings,
    )
