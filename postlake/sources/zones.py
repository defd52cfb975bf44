"""Data lake zones: partitioned Parquet directories readable by any engine. Concurrent writers are not supported."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit
from pyspark.sql.types import StructType

from postlake import schemas, storage
from postlake.functions.listed import is_in_list
from postlake.session import overridden

# Distributes rows across write tasks, which determines the number of files per partition.
Layout = Callable[[DataFrame], DataFrame]


def as_they_come(rows: DataFrame) -> DataFrame:
    """No-shuffle layout for zones with few partitions: each task writes one file per partition."""
    return rows


@dataclass(frozen=True)
class Zone:
    """A partitioned Parquet dataset at ``path``. Partitions are identified by keys such as '2024-03-01/x'."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ("event_date", "platform")

    def partition_key(self) -> Column:
        """Return an expression for each row's partition key."""
        return concat_ws(
            "/",
            *[
                coalesce(col(name).cast("string"), lit(""))
                for name in self.partition_by
            ],
        )

    def is_in(self, keys: Sequence[str]) -> Column:
        """Return a predicate matching rows in the partitions ``keys``. It supports partition pruning."""
        return is_in_list(self.partition_key(), keys)

    def is_complete(self) -> bool:
        """Return whether the last :meth:`overwrite` completed."""
        return storage.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read the zone, overlaying open journals so that an interrupted swap appears complete."""
        rows = self._scan(self.path)
        for journal_path in self._open_journals():
            rows = rows.filter(~self.is_in(self._keys_in(journal_path))).unionByName(
                self._scan(f"{journal_path}/rows")
            )
        return rows

    def overwrite(self, rows: DataFrame, layout: Layout | None = None) -> int:
        """Overwrite the entire zone and return the number of rows written."""
        return self._write(rows, layout, "overwrite", partitionOverwriteMode="static")

    def overwrite_partitions(
        self, rows: DataFrame, layout: Layout | None = None
    ) -> int:
        """Overwrite only the partitions present in ``rows`` and return the number of rows written."""
        self.recover()
        return self._write(rows, layout, "overwrite", partitionOverwriteMode="dynamic")

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` as new files and return the number of rows written."""
        self.recover()
        return self._write(rows, None, "append")

    def empty_partitions(self, keys: Sequence[str]) -> None:
        """Truncate the given partitions, which a dynamic partition overwrite cannot do."""
        if not keys:
            return
        view = f"zone_{uuid.uuid4().hex}"
        partition_spec = ", ".join(f"{name} = :{name}" for name in self.partition_by)
        nulls = ", ".join(
            "NULL" for name in self.schema.names if name not in self.partition_by
        )
        with self._tuned():
            self.spark.read.schema(self.schema).parquet(self.path).createTempView(view)
            try:
                for key in keys:
                    values = [
                        value or None
                        for value in key.split("/", len(self.partition_by) - 1)
                    ]
                    self.spark.sql(
                        f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) SELECT {nulls} WHERE false",
                        args=dict(zip(self.partition_by, values)),
                    )
            finally:
                self.spark.catalog.dropTempView(view)

    def swap_partitions(
        self, keys: Sequence[str], rows: DataFrame, layout: Layout | None = None
    ) -> None:
        """Replace the contents of the partitions ``keys`` with ``rows``, which may be read from this zone.

        Spark replaces partitions one at a time, so a failure could lose rows that exist nowhere else.
        The new data is first written to a write-ahead journal that :meth:`recover` can replay.
        """
        self.recover()
        journal = storage.ScratchDir(self.spark, "swap", parent=f"{self.path}/_journal")
        rows.write.parquet(journal.path("rows"))
        storage.write_note(
            self.spark, journal.path("keys.json"), json.dumps(list(keys))
        )
        # The marker has its own scratch directory so it can be deleted first. This guarantees that
        # a journal marked as open is complete.
        marker = storage.ScratchDir(self.spark, "open", parent=journal.root)
        storage.write_note(self.spark, marker.path("marker"))
        self._apply(journal.root, layout)
        marker.remove()
        journal.remove()

    def recover(self) -> None:
        """Replay any interrupted partition swap. Its journal is marked as closed and retained."""
        for journal_path in self._open_journals():
            self._apply(journal_path)
            storage.write_note(self.spark, f"{journal_path}/closed")

    def abandoned_journals(self) -> dict[str, DataFrame]:
        """Return the rows of obsolete journals left by interrupted runs, keyed by journal path."""
        return {
            journal_path: self._scan(f"{journal_path}/rows")
            for journal_path in self._journals()
            if not self._is_open(journal_path)
            and storage.exists(self.spark, f"{journal_path}/rows")
        }

    def _open_journals(self) -> list[str]:
        return list(filter(self._is_open, self._journals()))

    def _journals(self) -> list[str]:
        journal_root = f"{self.path}/_journal"
        return [
            f"{journal_root}/{name}"
            for name in storage.children(self.spark, journal_root)
        ]

    def _is_open(self, journal_path: str) -> bool:
        names = storage.children(self.spark, journal_path)
        return "closed" not in names and any(name.startswith("open-") for name in names)

    def _keys_in(self, journal_path: str) -> list[str]:
        return json.loads(
            storage.read_text_file(self.spark, f"{journal_path}/keys.json")
        )

    def _apply(self, journal_path: str, layout: Layout | None = None) -> None:
        rows = self._scan(f"{journal_path}/rows")
        self._write(rows, layout, "overwrite", partitionOverwriteMode="dynamic")
        written_keys = {
            key for (key,) in rows.select(self.partition_key()).distinct().collect()
        }
        self.empty_partitions(
            [key for key in self._keys_in(journal_path) if key not in written_keys]
        )

    def _scan(self, path: str) -> DataFrame:
        with self._tuned():
            return (
                self.spark.read.schema(self.schema)
                .parquet(path)
                .select(self.schema.names)
            )

    def _write(
        self, rows: DataFrame, layout: Layout | None, mode: str, **options: str
    ) -> int:
        """Validate column types, write ``rows`` and return the row count.

        By default, a small partition gets one file and adaptive query execution splits large ones by size.
        Rows are counted after the last shuffle, where Spark neither repeats a task nor skips an empty stage.
        """
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        if mismatches := {
            name: dtype
            for name, dtype in rows.dtypes
            if expected_types.get(name, dtype) != dtype
        }:
            raise TypeError(
                f"the zone at {self.path} could not read these columns back: {mismatches}"
            )
        observation = Observation()
        output_df = (
            layout(rows) if layout else rows.hint("rebalance", *self.partition_by)
        )
        writer = output_df.observe(
            observation, count("*").alias("rows")
        ).write.partitionBy(*self.partition_by)
        with self._tuned():
            writer.mode(mode).options(**options).parquet(self.path)
        return observation.get["rows"]

    def _tuned(self) -> AbstractContextManager[None]:
        """Temporarily size tasks by core count, since listing and creation costs scale with files, not bytes."""
        return overridden(
            self.spark,
            {
                "spark.sql.adaptive.enabled": "true",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                    max(self.spark.sparkContext.defaultParallelism, 8)
                ),
            },
        )


def staging_zone(spark: SparkSession, path: str) -> Zone:
    """Return the staging zone: cleaned posts, including duplicates, partitioned by platform."""
    return Zone(spark, path, schemas.STAGING, ("platform",))


def incremental_staging_zone(spark: SparkSession, path: str) -> Zone:
    """Return a staging zone for incremental loads. Each row also records its source file and load ID."""
    schema = schemas.with_field_types(
        schemas.STAGING, file_path=schemas.STRING, load_id=schemas.INT
    )
    return Zone(spark, path, schema, ("platform", "load_id"))


def curated_zone(spark: SparkSession, path: str) -> Zone:
    """Return the curated zone: one row per post, partitioned by date and platform."""
    return Zone(spark, path, schemas.CURATED)


def features_zone(spark: SparkSession, path: str) -> Zone:
    """Return the features zone: per-post features, partitioned by date and platform."""
    return Zone(spark, path, schemas.FEATURES)


def canonical_curated_zone(spark: SparkSession, path: str) -> Zone:
    """Return the curated zone for the canonical feed."""
    return Zone(spark, path, schemas.CANONICAL_CURATED)


def canonical_features_zone(spark: SparkSession, path: str) -> Zone:
    """Return the features zone for the canonical feed."""
    return Zone(spark, path, schemas.CANONICAL_FEATURES)
