"""Compact the small files that frequent loads leave in a zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, length, pmod, zeroifnull
from pyspark.sql.types import StructType

from postlake import storage
from postlake.operators.joins import join_null_safe
from postlake.plans.reporting import Report, report
from postlake.sources.zones import Zone

TARGET_FILE_BYTES = 128 << 20

# Schema of Spark's binaryFile source. An explicit schema preserves the declared types of the partition columns.
_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length long, content binary"
)


def get_file_inventory(zone: Zone) -> DataFrame:
    """Return each partition's data file count (``files``) and total size (``bytes``) without opening any files."""
    schema = StructType(
        [
            *StructType.fromDDL(_FILE_SCHEMA),
            *(zone.schema[name] for name in zone.partition_by),
        ]
    )
    files = zone.spark.read.format("binaryFile").schema(schema).load(zone.path)
    if not any("=" in name for name in storage.children(zone.spark, zone.path)):
        # Without partition directories, a scan would look for the partition columns inside the files.
        files = files.limit(0)
    return files.groupBy(*zone.partition_by).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact_zone(zone: Zone, target_file_bytes: int = TARGET_FILE_BYTES) -> Report:
    """Rewrite partitions that have more files than their size requires, leaving the data unchanged.

    Each output file is written by its own task, so large partitions are rewritten in parallel. An interrupted
    compaction is completed by the next write to the zone; until then, readers still see each row exactly once.
    """
    zone.recover()
    fragmented = (
        get_file_inventory(zone)
        .select(
            zone.partition_key().alias("key"),
            "files",
            ceil(col("bytes") / target_file_bytes).alias("wanted"),
        )
        .filter(col("files") > col("wanted"))
        .collect()
    )
    task_ranges, num_tasks = [], 0
    for partition in fragmented:
        task_ranges.append((partition.key, num_tasks, partition.wanted))
        num_tasks += partition.wanted

    if task_ranges:
        with storage.ScratchDir(zone.spark, "compaction") as scratch:
            task_ranges_df = scratch.save(
                zone.spark.createDataFrame(
                    task_ranges, "_key string, _first_task int, _tasks int"
                )
            )

            def repartition_by_output_file(df: DataFrame) -> DataFrame:
                task_id = col("_first_task") + pmod(F.hash("post_id"), col("_tasks"))
                joined = df.join(
                    task_ranges_df, zone.partition_key() == col("_key"), "left"
                )
                return joined.repartitionById(num_tasks, task_id).select(df.columns)

            keys = [partition.key for partition in fragmented]
            zone.swap_partitions(
                keys, zone.read().filter(zone.is_in(keys)), repartition_by_output_file
            )
    return report(
        "compaction",
        partitions_rewritten=len(task_ranges),
        files_replaced=sum(p.files for p in fragmented),
    )


def build_compaction_audit(zone: Zone, inventory_before: DataFrame) -> DataFrame:
    """Return per-partition control totals for a curated zone, with file counts before and after compaction."""
    audit = (
        zone.read()
        .groupBy(*zone.partition_by)
        .agg(
            count("*").alias("posts"),
            F.sum(length("content")).alias("content_chars"),
            F.sum(zeroifnull("likes")).alias("total_likes"),
        )
    )
    for name, inventory in {
        "files_before": inventory_before,
        "files_after": get_file_inventory(zone),
    }.items():
        file_counts = inventory.select(*zone.partition_by, col("files").alias(name))
        audit = join_null_safe(audit, file_counts, zone.partition_by, "left")
    return audit
