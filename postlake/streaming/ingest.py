"""Stream ingestion to Parquet, either raw or deduplicated by post ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import day, format_string, month, spark_partition_id, year
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.times import utc_date, utc_hour
from postlake.schemas import STREAM_RECORDS, STRING, TIMESTAMP, with_field_types
from postlake.sources.raw import HOUR_PARTITION_COLUMNS
from postlake.streaming.runtime import (
    FLUSH_SECONDS,
    deduplicate_stream,
    start,
    decode_timestamped_posts,
)

DEDUPLICATED_SCHEMA = with_field_types(
    STREAM_RECORDS, post_id=STRING, event_timestamp=TIMESTAMP
)


def land_records(
    records: DataFrame,
    output_path: str,
    checkpoint_path: str,
    flush_seconds: int | None = FLUSH_SECONDS,
    spread_hours: bool = False,
) -> StreamingQuery:
    """Write every record unmodified and exactly once, partitioned by UTC arrival hour.

    By default there is no shuffle: each input split, which Spark sizes by bytes, produces one file per hour.
    ``spread_hours`` distributes the same files across all cores, for backlogs with many hours in few splits.
    """
    date = utc_date("arrived_at")
    date_parts = (year(date), month(date), day(date), utc_hour("arrived_at"))
    df = records.withColumns(
        {
            name: format_string("%02d", part)
            for name, part in zip(HOUR_PARTITION_COLUMNS, date_parts)
        }
    )
    if spread_hours:
        num_partitions = records.sparkSession.sparkContext.defaultParallelism
        df = df.withColumn("_split", spark_partition_id()).repartition(
            num_partitions, "_split", *HOUR_PARTITION_COLUMNS
        )
    writer = (
        df.drop("_split")
        .writeStream.format("parquet")
        .partitionBy(*HOUR_PARTITION_COLUMNS)
        .option("path", output_path)
    )
    return start(records.sparkSession, writer, checkpoint_path, flush_seconds)


def pass_posts_once(
    records: DataFrame,
    output_path: str,
    checkpoint_path: str,
    flush_seconds: int | None = FLUSH_SECONDS,
) -> StreamingQuery:
    """Deduplicate by post ID, appending the first record with a valid timestamp.

    Duplicates can arrive arbitrarily late, so there is no watermark. State stores only IDs, not payloads.
    """
    posts = (
        decode_timestamped_posts(records)
        .withColumnRenamed("id", "post_id")
        .select(DEDUPLICATED_SCHEMA.names)
    )
    writer = (
        deduplicate_stream(posts, ["post_id"])
        .writeStream.format("parquet")
        .option("path", output_path)
    )
    return start(records.sparkSession, writer, checkpoint_path, flush_seconds)


def read_deduplicated_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated records written by :func:`pass_posts_once`."""
    return spark.read.schema(DEDUPLICATED_SCHEMA).parquet(path)
