"""Running activity metrics per author."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, size
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.names import normalize_handle, has_author
from postlake.functions.times import utc_date
from postlake.schemas import LONG, STRING, TIMESTAMP, record
from postlake.streaming.batch_log import BatchLog
from postlake.streaming.runtime import (
    FLUSH_SECONDS,
    deduplicate_stream,
    start_foreach_batch,
    decode_timestamped_posts,
)

_METRICS_SCHEMA = record(
    user_id=STRING, posts=LONG, active_days=LONG, first_at=TIMESTAMP, last_at=TIMESTAMP
)


def track_author_activity(
    records: DataFrame,
    output_path: str,
    checkpoint_path: str,
    flush_seconds: int | None = FLUSH_SECONDS,
) -> StreamingQuery:
    """Publish updated metrics for the authors in each batch.

    Deduplication state has one entry per post, distributed across all tasks, so per-author state is only a
    count, two timestamps and a set of dates. A revision is not counted as a new post, but its timestamp is used.
    """
    posts = (
        decode_timestamped_posts(records, ["usuario"])
        .select(normalize_handle("usuario").alias("user_id"), "id", "event_timestamp")
        .filter(has_author())
    )
    new_posts = deduplicate_stream(posts.select("user_id", "id"), ["user_id", "id"])
    author_metrics = (
        new_posts.unionByName(posts.drop("id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            count("id").alias("posts"),
            size(collect_set(utc_date("event_timestamp"))).alias("active_days"),
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
        )
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        _open_batch_log(updates.sparkSession, output_path).append(updates, batch_id)

    return start_foreach_batch(
        author_metrics, write_batch, checkpoint_path, flush_seconds
    )


def read_author_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read the current activity metrics for each author."""
    frequency = (col("posts") / col("active_days")).alias("posting_frequency")
    return (
        _open_batch_log(spark, path)
        .current()
        .select("user_id", "posts", "active_days", frequency, "first_at", "last_at")
    )


def _open_batch_log(spark: SparkSession, path: str) -> BatchLog:
    def merge_metrics(metrics: DataFrame) -> DataFrame:
        max_exprs = [
            F.max(name).alias(name) for name in ("posts", "active_days", "last_at")
        ]
        return metrics.groupBy("user_id").agg(
            *max_exprs, F.min("first_at").alias("first_at")
        )

    return BatchLog(spark, path, _METRICS_SCHEMA, merge_metrics)
