"""Entry points that run each streaming job until it has processed all stream records in a data directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string
from pyspark.sql.streaming import StreamingQuery

from postlake.plans.refresh import Lake, refresh_lake
from postlake.schemas import ATTRIBUTES, DETAILS
from postlake.sources.raw import HOUR_PARTITION_COLUMNS, read_landed_records
from postlake.sources.tables import Tables
from postlake.sources.zones import curated_zone
from postlake.storage import ScratchDir
from postlake.streaming import alerts, authors, curated, daily, hashtags, health, ingest
from postlake.streaming.runtime import DRAIN, ChainedQueries, read_records


def ingest_stream_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream into the raw zone and return each record with its partition hour."""
    raw_df = read_landed_records(spark, _ingest_to_raw(spark, data_dir))
    arrival_hour = format_string("%s-%s-%sT%s:00:00Z", *HOUR_PARTITION_COLUMNS).cast(
        "timestamp_ltz"
    )
    return raw_df.select(
        "seq_no", "partition_key", arrival_hour.alias("arrival_hour"), "payload"
    )


def lake_refresh_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream into the raw zone, run the three batch jobs and return the features zone."""
    tables = Tables(spark, data_dir)
    lake_path = ScratchDir(spark, "lake").root
    raw_path = _ingest_to_raw(spark, data_dir)
    refresh_lake(
        spark, raw_path, lake_path, tables.markers(), tables.terms(), layout="records"
    )
    return Lake.at(spark, lake_path).features.read().drop("ingestion_timestamp")


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's posts, deduplicated across producer retries and redeliveries."""
    deduplicated_df = ingest.read_deduplicated_posts(
        spark, _run_to_completion(spark, data_dir, ingest.pass_posts_once)
    )
    return deduplicated_df.select("post_id", "seq_no", "event_timestamp")


def stream_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming curation job and return the resulting curated zone."""
    path = _run_to_completion(
        spark,
        data_dir,
        partial(curated.curate_stream, sole_writer=True),
        Tables(spark, data_dir).markers(),
    )
    return (
        curated_zone(spark, path)
        .read()
        .drop("display_name", "ingestion_timestamp", *ATTRIBUTES, *DETAILS)
    )


def stream_daily_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report per platform, corrected for late and updated posts."""
    path = _run_to_completion(
        spark, data_dir, daily.track_daily_evolution, Tables(spark, data_dir).terms()
    )
    return daily.read_daily_evolution(spark, path)


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags in each sliding 24-hour window."""
    return hashtags.read_trending_hashtags(
        spark, _run_to_completion(spark, data_dir, hashtags.track_trending_hashtags)
    )


def stream_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's running post count, active days and posting frequency."""
    return authors.read_author_activity(
        spark, _run_to_completion(spark, data_dir, authors.track_author_activity)
    )


def stream_toxicity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per toxic post and mentioned account."""
    path = _run_to_completion(
        spark, data_dir, alerts.raise_toxicity_alerts, Tables(spark, data_dir).terms()
    )
    return alerts.read_alerts(spark, path)


def stream_health_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ingestion metrics: redeliveries, malformed payloads, late posts and the hottest key."""
    return health.read_health(
        spark, _run_to_completion(spark, data_dir, health.monitor_health)
    )


def _ingest_to_raw(spark: SparkSession, data_dir: str) -> str:
    spread_hours = Tables(spark, data_dir).is_lone_file("stream_records")
    return _run_to_completion(
        spark, data_dir, partial(ingest.land_records, spread_hours=spread_hours)
    )


def _run_to_completion(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery | ChainedQueries],
    *job_args: object,
) -> str:
    """Run a streaming job over all available records and return its output path."""
    scratch = ScratchDir(spark, "stream")
    records = read_records(spark, Tables(spark, data_dir).path("stream_records"))
    job(
        records,
        scratch.path("output"),
        scratch.path("checkpoint"),
        *job_args,
        flush_seconds=DRAIN,
    ).awaitTermination()
    return scratch.path("output")
