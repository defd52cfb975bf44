"""Shared utilities for streaming jobs: the source, triggers, state store settings and deduplication."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postlake import storage
from postlake.functions.times import parse_time
from postlake.operators.columns import with_columns_evaluated_once
from postlake.operators.decoding import decode_payloads
from postlake.schemas import STREAM_RECORDS
from postlake.session import is_local, overridden

BATCH_BYTES = 256 << 30
FLUSH_SECONDS = 60
# Pass as the flush interval to process all available data and then stop (availableNow trigger).
DRAIN = None

# Number of salt buckets used to partially deduplicate each key before the final pass.
DEDUP_SALTS = 256

# State grows with the number of posts, so keep it off-heap in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_records(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream records from a single Parquet file or from files arriving in a directory.

    A backlog is processed in micro-batches of ``batch_bytes``, so only one batch is reprocessed after a failure.
    Any other source, such as Kafka, can be used instead if it is projected to the same four columns.
    """
    if storage.file_size(spark, path) is not None:
        # The file source only accepts directories and globs, so convert a single file's path to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return (
        spark.readStream.schema(STREAM_RECORDS)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def decode_timestamped_posts(
    records: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Decode records that have an ``id`` and a parsable ``event_timestamp``, including any extra raw ``fields``."""
    decoded_df = decode_payloads(records, ["id", "timestamp", *fields])
    return with_columns_evaluated_once(
        decoded_df, event_timestamp=parse_time(col("timestamp"))
    ).dropna(subset=["id", "event_timestamp"])


def with_optional_watermark(
    df: DataFrame, event_time_col: str, delay: timedelta | None
) -> DataFrame:
    """Set a watermark of ``delay`` so Spark can evict state and drop late rows. ``None`` retains everything."""
    return (
        df
        if delay is None
        else df.withWatermark(event_time_col, f"{int(delay.total_seconds())} seconds")
    )


def deduplicate_with_salt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partially deduplicate the stream, keeping between one and ``DEDUP_SALTS`` rows per key.

    Streaming deduplication has no map-side step, so a retry storm would overload a single task. Salting
    spreads that load. The salt is derived from the input partition ID, which is stable across task retries.
    """
    salted_df = df.withColumn("_salt", pmod(spark_partition_id(), lit(DEDUP_SALTS)))
    return salted_df.dropDuplicates([*keys, "_salt"]).drop("_salt")


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key in the stream, using a salted first pass to handle skew."""
    return deduplicate_with_salt(df, keys).dropDuplicates(list(keys))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    flush_seconds: int | None,
) -> StreamingQuery:
    """Start a query that triggers every ``flush_seconds``. With ``DRAIN``, process the available data and stop."""
    trigger = (
        {"availableNow": True}
        if flush_seconds is DRAIN
        else {"processingTime": f"{flush_seconds} seconds"}
    )
    with overridden(spark, _get_missing_state_settings(spark)):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    flush_seconds: int | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``process_batch``, which must be idempotent."""

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution in stateful queries, but the batch logic needs it to handle skew.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            process_batch(batch_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch_with_aqe)
    return start(df.sparkSession, writer, checkpoint_path, flush_seconds)


class ChainedQueries:
    """Two streaming queries that are awaited and stopped together. The second reads the output of the first."""

    def __init__(
        self,
        upstream: StreamingQuery,
        start_downstream: Callable[[], StreamingQuery],
        flush_seconds: int | None,
    ):
        try:
            if flush_seconds is DRAIN:
                upstream.awaitTermination()
            self.queries = (upstream, start_downstream())
        except BaseException:
            upstream.stop()
            raise

    def awaitTermination(self) -> None:
        """Block until the chain terminates. If either query fails, stop the other and raise the error."""
        upstream, downstream = self.queries
        try:
            while not downstream.awaitTermination(1):
                if error := upstream.exception():
                    raise error
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop both queries."""
        for query in self.queries:
            query.stop()


def _get_missing_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default state store settings that are not already set on the session."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark.sparkContext.master):
        # State partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
