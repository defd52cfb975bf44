"""Shared utilities for the corpus operators: document keys, Arrow batch processing and intermediate tables."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from postlake import storage
from postlake.session import overridden

# Composite key that identifies and orders documents, even when ids are null or duplicated.
KEY = ["key_id", "key_text"]

BATCH_BYTES = 2 << 20

_MAX_ID = 2**63 - 1
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A single file in this size range is worth parallelizing, but has too few row groups to be split on read.
_REPARTITION_BYTES_RANGE = range(1 << 20, 512 << 20)


class Workspace(storage.ScratchDir):
    """Scratch space for corpus-sized steps. A step's shuffle files are deleted as soon as its table is written."""

    def save(self, df: DataFrame) -> DataFrame:
        with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return super().save(df)


def persist_to_shared_dir(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory so that a lazily evaluated result can read it later."""
    return Workspace(df.sparkSession, "table").save(df)


def repartition_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` to the default parallelism if its source ``path`` is a single medium-sized file."""
    if (storage.file_size(df.sparkSession, path) or 0) in _REPARTITION_BYTES_RANGE:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def sanitized_text(name: str = "text") -> Column:
    """Return the text column with invalid UTF-8 replaced and nulls converted to empty strings."""
    return coalesce(make_valid_utf8(name), lit("")).alias(name)


def document_key() -> list[Column]:
    """Return the ``KEY`` columns: the id (nulls last) and a hash that distinguishes texts with the same id."""
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    # Null maps to the maximum id; the sign of the hash sorts it after any document that actually has that id.
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("key_id"),
        when(isnull("doc_id"), text_hash)
        .otherwise(bitwise_not(text_hash))
        .alias("key_text"),
    ]


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``KEY``, with its original columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), struct("*").alias("row"))


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield the ``schema_ddl`` columns as arrays or lists."""
    schema = arrow_schema(schema_ddl)
    limit_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.record_batch(list(result) or [[] for _ in schema], schema=schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema_ddl)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema_ddl: str
) -> DataFrame:
    """Like :func:`map_partitions`, but ``func`` takes one batch at a time."""
    return map_partitions(df, lambda batches: map(func, batches), schema_ddl)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Like :func:`map_partitions`, but ``func`` takes the values of one row and yields zero or more rows."""

    def process_batch(batch: pa.RecordBatch) -> Iterable[tuple]:
        return zip(*(result for row in rows_of(batch) for result in func(*row)))

    return map_batches(df, process_batch, schema_ddl)


def rows_of(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def _release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle workers alive, and each would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
