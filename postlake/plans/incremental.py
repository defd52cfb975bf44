"""Incrementally stage delivery files that earlier runs have not processed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    size,
    timestamp_micros,
    unix_micros,
)

from postlake import storage
from postlake.functions.times import utc_date, week_start
from postlake.operators.staging import PER_LOAD_RULES, StagingRules, stage_posts
from postlake.plans.reporting import Report, report
from postlake.schemas import BOOLEAN, INT, STRING, TIMESTAMP, record
from postlake.sources.deliveries import extract_posts, split_files
from postlake.sources.zones import Zone, as_they_come, incremental_staging_zone

LEDGER_SCHEMA = record(
    file_path=STRING, landed_at=TIMESTAMP, posts_read=INT, damaged=BOOLEAN, load_id=INT
)


@dataclass(frozen=True)
class IncrementalFileLoader:
    """Appends new files to the staging zone at ``staging_path`` and records them at ``ledger_path``.

    Each run has a sequential load ID. It writes its posts to ``platform=*/load_id=N``, records its files in
    the ledger, and commits only after both writes finish. A retry reuses the interrupted run's load ID and
    overwrites its partitions, so no rows are duplicated.
    """

    spark: SparkSession
    staging_path: str
    ledger_path: str
    rules: StagingRules = PER_LOAD_RULES

    def zone(self) -> Zone:
        """Return the target staging zone."""
        return incremental_staging_zone(self.spark, self.staging_path)

    def ledger(self) -> DataFrame:
        """Return the ledger entries of all committed loads."""
        return self._ledger_before(self._next_load())

    def load(self, files: DataFrame) -> Report:
        """Stage the ``files`` that are not yet in the ledger.

        New files are identified by path only. Their earliest landing time is then pushed down to the scan
        as a filter, so the contents of older files are not read.
        """
        load_id = self._next_load()
        new_files = files.join(
            self._ledger_before(load_id).select("file_path"), "file_path", "left_anti"
        )
        file_count, min_landed_at = new_files.agg(
            count("*"), unix_micros(F.min("landed_at"))
        ).first()
        if file_count == 0:
            return report("file load", load_id=load_id, files=0, staged=0)

        parsed_files = split_files(
            new_files.filter(col("landed_at") >= timestamp_micros(lit(min_landed_at)))
        ).persist()
        try:
            posts = stage_posts(
                extract_posts(parsed_files, self.rules.raw_fields()),
                self.rules,
                keep=["file_path"],
            )
            staged_count = self.zone().overwrite_partitions(
                posts.withColumn("load_id", lit(load_id)), as_they_come
            )
            entries = parsed_files.select(
                "file_path",
                "landed_at",
                size("payloads").alias("posts_read"),
                "damaged",
            )
            entries.write.mode("overwrite").parquet(
                f"{self.ledger_path}/load_id={load_id}"
            )
            storage.write_note(
                self.spark, f"{self.ledger_path}/load_id={load_id}/_FINISHED"
            )
        finally:
            parsed_files.unpersist()
        return report(
            "file load", load_id=load_id, files=file_count, staged=staged_count
        )

    def weekly_summary(self) -> DataFrame:
        """Count files loaded, posts read and posts staged per UTC landing week."""
        staged_counts = (
            self.zone().read().groupBy("file_path").agg(count("*").alias("staged"))
        )
        return (
            self.ledger()
            .join(staged_counts, "file_path", "left")
            .groupBy(week_start(utc_date("landed_at")).alias("week_start"))
            .agg(
                count("*").alias("files"),
                F.sum("posts_read").alias("posts_read"),
                coalesce(F.sum("staged"), lit(0)).alias("posts_staged"),
            )
        )

    def _next_load(self) -> int:
        for path in (self.ledger_path, self.staging_path):
            storage.make_folder(self.spark, path)
        names = storage.children(self.spark, self.ledger_path)
        last_id = max(
            (
                int(name.removeprefix("load_id="))
                for name in names
                if name.startswith("load_id=")
            ),
            default=0,
        )
        return last_id + storage.exists(
            self.spark, f"{self.ledger_path}/load_id={last_id}/_FINISHED"
        )

    def _ledger_before(self, load_id: int) -> DataFrame:
        return (
            self.spark.read.schema(LEDGER_SCHEMA)
            .parquet(self.ledger_path)
            .filter(col("load_id") < load_id)
        )
