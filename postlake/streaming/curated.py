"""Streaming upserts into the curated zone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, explode, lit
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.times import utc_date
from postlake.operators.curation import curate_posts
from postlake.operators.decoding import decode_payloads
from postlake.operators.lexicon import Lexicon
from postlake.operators.staging import (
    PER_LOAD_RULES,
    StagingRules,
    is_stageable,
    normalize_posts,
)
from postlake.plans.merge import as_if_one_load, merge_posts
from postlake.plans.reporting import Report, report
from postlake.sources.zones import curated_zone
from postlake.streaming.runtime import (
    FLUSH_SECONDS,
    start_foreach_batch,
    decode_timestamped_posts,
)


def curate_stream(
    records: DataFrame,
    output_path: str,
    checkpoint_path: str,
    markers: Lexicon,
    flush_seconds: int | None = FLUSH_SECONDS,
    rules: StagingRules = PER_LOAD_RULES,
    on_report: Callable[[Report], None] | None = None,
    sole_writer: bool = False,
) -> StreamingQuery:
    """Clean, validate, tag and upsert each batch, matching the result of a single batch job over all records.

    Replays are idempotent: their rows are already stored, so nothing is written. Each batch's counts are
    logged and passed to ``on_report``.

    By default, each batch scans the whole zone for its post IDs. Set ``sole_writer`` only if no other job has
    ever written to the zone. Streaming state then tracks each ID's event dates, and only those are scanned.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        df = normalize_posts(
            decode_payloads(batch, rules.raw_fields()),
            rules,
            keep=["readable", "seen_on"],
        )
        df.persist()
        try:
            is_record = col("seen_on").isNull()
            is_valid = is_stageable() & col("timestamp").isNotNull()
            total, unreadable, discarded, event_dates = df.agg(
                count_if(is_record),
                count_if(is_record & ~col("readable")),
                count_if(col("readable") & ~is_valid),
                collect_set("seen_on"),
            ).first()
            zone = curated_zone(batch.sparkSession, output_path)
            posts = curate_posts(df.filter(is_valid), markers)
            merge_counts = merge_posts(
                zone,
                posts,
                as_if_one_load,
                stored_on=event_dates if sole_writer else None,
            )
        finally:
            df.unpersist()
        counts = {
            "batch": batch_id,
            "read": total,
            "unreadable": unreadable,
            "discarded": discarded,
            **merge_counts,
        }
        report("stream to curated", **counts)
        if on_report:
            on_report(counts)

    stream = records.withColumn("seen_on", lit(None).cast("date"))
    if sole_writer:
        stream = stream.unionByName(
            _track_event_dates(records), allowMissingColumns=True
        )
    return start_foreach_batch(stream, upsert_batch, checkpoint_path, flush_seconds)


def _track_event_dates(records: DataFrame) -> DataFrame:
    """Emit all event dates seen so far for the post IDs in each batch."""
    dates = (
        decode_timestamped_posts(records)
        .groupBy("id")
        .agg(collect_set(utc_date("event_timestamp")).alias("dates"))
    )
    return dates.select(explode("dates").alias("seen_on"))
