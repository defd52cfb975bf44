"""Streaming moderation alerts for toxic posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.names import mention_targets
from postlake.operators.decoding import decode_payloads
from postlake.operators.lexicon import Lexicon
from postlake.operators.staging import TEXT_FIELDS, normalize_posts
from postlake.operators.toxicity import with_toxicity
from postlake.schemas import STRING, record
from postlake.storage import make_folder
from postlake.streaming.batch_log import BatchLog
from postlake.streaming.runtime import (
    FLUSH_SECONDS,
    ChainedQueries,
    start_foreach_batch,
)

ALERT_SCHEMA = record(post_id=STRING, user_id=STRING, target=STRING)


def toxicity_alerts(records: DataFrame, terms: Lexicon) -> DataFrame:
    """Return one alert per toxic record and mentioned account, with a null target if there are no mentions."""
    decoded = decode_payloads(
        records, ["id", "usuario", "menciones", *TEXT_FIELDS]
    ).dropna(subset="id")
    toxic_posts = with_toxicity(
        normalize_posts(decoded), "content_clean", terms
    ).filter("is_toxic")
    return toxic_posts.select(
        "post_id", "user_id", explode_outer(mention_targets()).alias("target")
    )


def raise_toxicity_alerts(
    records: DataFrame,
    output_path: str,
    checkpoint_path: str,
    terms: Lexicon,
    flush_seconds: int | None = FLUSH_SECONDS,
) -> ChainedQueries:
    """Append each alert exactly once, no matter how late its post is redelivered.

    One query scores each batch and writes candidate alerts; a second applies stateful deduplication.
    No state depends on ``terms``, so the list can change freely between runs.
    """
    spark = records.sparkSession
    candidates_path = f"{output_path}/candidates"

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        toxicity_alerts(batch, terms).distinct().write.parquet(
            candidates_path, "append"
        )

    def append_alerts(alerts: DataFrame, batch_id: int) -> None:
        _open_batch_log(alerts.sparkSession, output_path).append(alerts, batch_id)

    def start_append_query() -> StreamingQuery:
        new_alerts = (
            spark.readStream.schema(ALERT_SCHEMA)
            .parquet(candidates_path)
            .dropDuplicates()
        )
        return start_foreach_batch(
            new_alerts, append_alerts, f"{checkpoint_path}/appending", flush_seconds
        )

    make_folder(spark, candidates_path)
    scoring_query = start_foreach_batch(
        records, score_batch, f"{checkpoint_path}/scoring", flush_seconds
    )
    return ChainedQueries(scoring_query, start_append_query, flush_seconds)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read all alerts raised so far."""
    return _open_batch_log(spark, path).current()


def _open_batch_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(spark, f"{path}/alerts", ALERT_SCHEMA, fold=lambda alerts: alerts)
