"""Hourly ingestion health metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.times import HOUR, SECOND, parse_time, truncate, floor_div
from postlake.operators.decoding import decode_payloads
from postlake.schemas import LONG, TIMESTAMP, record
from postlake.streaming.batch_log import BatchLog
from postlake.streaming.runtime import (
    FLUSH_SECONDS,
    deduplicate_stream,
    with_optional_watermark,
    start_foreach_batch,
)

# Posts with an arrival lag above this threshold are counted as late.
LATENESS_THRESHOLD = HOUR

_REPORTED_METRICS = (
    "unreadable",
    "untimed",
    "late",
    "early",
    "max_lag_seconds",
    "top_key_records",
)
_METRIC_FIELDS = dict.fromkeys(("deliveries", "records", *_REPORTED_METRICS), LONG)


def monitor_health(
    records: DataFrame,
    output_path: str,
    checkpoint_path: str,
    flush_seconds: int | None = FLUSH_SECONDS,
    max_disorder: timedelta | None = None,
) -> StreamingQuery:
    """Publish redelivery, malformed payload, lateness and hot key metrics for each hour a batch updates.

    A single aggregation counts each new record under its partition key and under a null key, which is the
    hourly rollup and also counts every delivery. Set ``max_disorder``, the furthest a record can be out of
    arrival order, to evict the state of older hours.
    """
    hourly_records = with_optional_watermark(
        records.withColumn("arrival_hour", truncate("arrived_at", HOUR)),
        "arrival_hour",
        None if max_disorder is None else max_disorder + timedelta(hours=1),
    )
    lag = unix_micros("arrived_at") - unix_micros(parse_time(col("timestamp")))
    decoded = decode_payloads(hourly_records, ["timestamp"]).select(
        "arrival_hour", "seq_no", "partition_key", "readable", lag.alias("lag")
    )
    new_records = deduplicate_stream(decoded, ["arrival_hour", "seq_no"]).select(
        "arrival_hour",
        "readable",
        "lag",
        explode(array("partition_key", lit(None))).alias("key"),
    )
    metrics = (
        new_records.unionByName(
            hourly_records.select("arrival_hour"), allowMissingColumns=True
        )
        .groupBy("arrival_hour", "key")
        .agg(
            count_if(col("readable").isNull()).alias("deliveries"),
            count("readable").alias("records"),
            count_if(~col("readable")).alias("unreadable"),
            count_if(col("readable") & col("lag").isNull()).alias("untimed"),
            count_if(col("lag") > LATENESS_THRESHOLD).alias("late"),
            count_if(col("lag") < 0).alias("early"),
            floor_div(F.max("lag"), SECOND).alias("max_lag_seconds"),
            count("key").alias("top_key_records"),
        )
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        _open_batch_log(updates.sparkSession, output_path).append(
            _aggregate_max_metrics(updates), batch_id
        )

    return start_foreach_batch(metrics, write_batch, checkpoint_path, flush_seconds)


def read_health(spark: SparkSession, path: str) -> DataFrame:
    """Read the current health metrics for each arrival hour."""
    redelivered = (col("deliveries") - col("records")).alias("redelivered")
    return (
        _open_batch_log(spark, path)
        .current()
        .select("arrival_hour", "records", redelivered, *_REPORTED_METRICS)
    )


def _aggregate_max_metrics(figures: DataFrame) -> DataFrame:
    """Return the maximum of each metric per hour.

    Metrics never decrease and per-key values never exceed the hourly value, so the maximum is the latest value.
    """
    return figures.groupBy("arrival_hour").agg(
        *[F.max(name).alias(name) for name in _METRIC_FIELDS]
    )


def _open_batch_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(
        spark,
        path,
        record(arrival_hour=TIMESTAMP, **_METRIC_FIELDS),
        _aggregate_max_metrics,
    )
