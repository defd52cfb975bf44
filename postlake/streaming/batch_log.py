"""A streaming output table backed by an append-only changelog of micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlake import storage
from postlake.operators.columns import conform_to_schema

# Batch ranges of these sizes are compacted into one directory, so readers open few directories as the log grows.
SUMMARY_SPANS = (32**3, 32**2, 32)


@dataclass(frozen=True)
class BatchLog:
    """A changelog with one directory per batch under ``path``. ``fold`` reduces any batch range to its net rows.

    Each batch writes only its own changes, regardless of table size. A batch is visible once its commit
    marker is written, and a replay overwrites its directory. A log must be used with only one checkpoint.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes and compact any batch ranges it completes."""
        self._write(conform_to_schema(df, self.schema), batch_id, 1)
        end = batch_id + 1
        for span in reversed(SUMMARY_SPANS):
            if end % span == 0 and not self._is_finished(end - span, span):
                self._write(self.fold(self.changes(end - span, end)), end - span, span)

    def current(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.fold(self.changes())

    def changes(self, start: int = 0, before: float = math.inf) -> DataFrame:
        """Read committed changes with ``start <= batch_id < before``, without applying the final ``fold``."""
        paths = []
        for span in (*SUMMARY_SPANS, 1):
            while start + span <= before and self._is_finished(start, span):
                paths.append(self._folder(start, span))
                start += span
        if not paths:
            return conform_to_schema(self.spark.range(0), self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _folder(self, start: int, span: int) -> str:
        return (
            f"{self.path}/batch_id={start}"
            if span == 1
            else f"{self.path}/_summaries/{start}-{start + span - 1}"
        )

    def _is_finished(self, start: int, span: int) -> bool:
        return storage.exists(self.spark, f"{self._folder(start, span)}/_FINISHED")

    def _write(self, df: DataFrame, start: int, span: int) -> None:
        df.write.mode("overwrite").parquet(self._folder(start, span))
        storage.write_note(self.spark, f"{self._folder(start, span)}/_FINISHED")
