"""Utilities for marker files and scratch directories on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from postlake.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Subdirectory of the shared directory reserved for this process's scratch data.
_PROCESS_FOLDER = f"postlake-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or ``None`` for a directory or missing path."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file. An empty file is a safe marker because it cannot be partially written."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory used for intermediate data. Only local sessions default to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postlake-"))
    return spark.sparkContext.getCheckpointDir()


class ScratchDir:
    """A scratch directory unique to this run, located under the shared directory by default.

    Saved data survives executor loss. When used as a context manager, the directory is deleted on
    exit; otherwise it remains until :func:`clear_scratch`, so lazy DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession, purpose: str, parent: str | None = None):
        self._spark = spark
        self._saved = 0
        self.root = (
            f"{parent or _get_process_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
        )

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def path(self, name: str) -> str:
        """Return the path of ``name`` within this directory."""
        return f"{self.root}/{name}"

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back to truncate its lineage and give the planner accurate size statistics."""
        self._saved += 1
        path = self.path(f"table-{self._saved}")
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def save_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like :meth:`save`, but also return an aggregate ``metric`` observed during the same write."""
        observation = Observation()
        saved_df = self.save(df.observe(observation, metric.alias("value")))
        return saved_df, observation.get["value"]

    def read_all(self, schema: StructType) -> DataFrame:
        """Read all saved tables as a single DataFrame."""
        return (
            self._spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.root)
        )

    def remove(self) -> None:
        """Delete the directory recursively. Its random name ensures that it contains only this run's files."""
        fs, hadoop_path = _resolve_filesystem(self._spark, self.root)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, save it under the shared directory and return the saved data."""
    return ScratchDir(df.sparkSession, "table").save(df)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's intermediate tables. Call only after all results have been consumed or saved."""
    fs, hadoop_path = _resolve_filesystem(spark, _get_process_folder(spark))
    fs.delete(hadoop_path, True)


def _get_process_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/{_PROCESS_FOLDER}"


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
