"""Parse landed data into typed raw posts, quarantining unreadable input in the same pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from postlake.operators.decoding import decode_payloads
from postlake.schemas import RAW
from postlake.sources.deliveries import (
    extract_posts,
    split_files,
    with_corruption_marker,
)
from postlake.sources.zones import Zone, as_they_come


def unpack_records(
    records: DataFrame, output_path: str, fields: Sequence[str] = tuple(RAW.names)
) -> DataFrame:
    """Decode the raw ``fields`` of stream records, deduplicate and write them, and return the written rows.

    Unreadable records go to the ``readable=false`` partition and retain their payload. For readable
    records, the payload is set to null before the deduplication shuffle.
    """
    decoded = decode_payloads(records, fields).withColumn(
        "payload", when(~col("readable"), col("payload"))
    )
    return _write_partitioned_by_readable(decoded.distinct(), output_path)


def unpack_files(
    files: DataFrame, output_path: str, fields: Sequence[str] = tuple(RAW.names)
) -> DataFrame:
    """Extract posts with their raw ``fields`` from delivery files, write them, and return the written rows.

    The ``readable=false`` partition lists corrupt files, each with the ``position`` where parsing stopped.
    """
    return _write_partitioned_by_readable(
        extract_posts(with_corruption_marker(split_files(files)), fields), output_path
    )


def _write_partitioned_by_readable(df: DataFrame, path: str) -> DataFrame:
    zone = Zone(df.sparkSession, path, df.schema, partition_by=("readable",))
    zone.overwrite(df, as_they_come)
    return zone.read()
