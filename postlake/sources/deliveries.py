"""Read and write files from a buffered delivery service, which hold many JSON objects in no fixed layout.

Spark's JSON reader parses one value per line or per file, and silently drops any objects that follow
it. A small pandas UDF therefore finds the object boundaries, and decoding stays in the JVM.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    make_valid_utf8,
    pandas_udf,
    posexplode,
    regexp_extract,
    when,
)

from postlake import storage
from postlake.operators.columns import with_columns_evaluated_once
from postlake.operators.decoding import decode_payloads
from postlake.schemas import RAW


def read_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row of ``file_path``, ``landed_at`` and ``file_text``."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(
        col("path").alias("file_path"),
        col("modificationTime").alias("landed_at"),
        make_valid_utf8(col("content").cast("string")).alias("file_text"),
    )


def write_delivery_files(files: DataFrame, path: str) -> None:
    """Write each ``file_text`` to its own file under a new directory, in subdirectories based on its ``file_path``."""
    folder, file_name = (
        regexp_extract("file_path", r"(?s)\A(.*/)?(.*)\z", group) for group in (1, 2)
    )
    output_files = files.select(
        folder.alias("folder"), file_name.alias("file"), "file_text"
    )
    scheme, _, root = storage.qualify_path(files.sparkSession, path).partition(":")
    if scheme == "file":
        _write_to_mounted_folder(output_files, root)
    else:
        output_files.write.partitionBy("folder", "file").text(path)


def split_files(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with its JSON ``payloads``, up to the first parse error, and a ``damaged`` flag."""

    # A nested UDF is serialized by value, so executors do not need this package installed.
    @pandas_udf("payloads array<string>, damaged boolean")
    def split_payloads(texts: pd.Series) -> pd.DataFrame:
        def reject_constant(constant: str) -> None:
            raise ValueError(f"{constant} is not JSON")

        decoder = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=reject_constant
        )
        prefix_pattern = re.compile(r"\ufeff?\s*(\[\s*)?")
        whitespace_pattern = re.compile(r"\s*")
        comma_pattern = re.compile(r"\s*,\s*(?=\{)")

        def extract_json_objects(text: str) -> tuple[list[str], bool]:
            prefix = prefix_pattern.match(text)
            offset = prefix.end()
            in_array = prefix.group(1) is not None
            payloads = []
            while text.startswith("{", offset):
                try:
                    end = decoder.raw_decode(text, offset)[1]
                except (ValueError, RecursionError):
                    break
                payloads.append(text[offset:end])
                separator = (comma_pattern if in_array else whitespace_pattern).match(
                    text, end
                )
                if separator is None:
                    offset = end
                    break
                offset = separator.end()
            return payloads, text[offset:].strip() != ("]" if in_array else "")

        return pd.DataFrame(
            map(extract_json_objects, texts), columns=["payloads", "damaged"]
        )

    other_columns = [name for name in files.columns if name != "file_text"]
    return with_columns_evaluated_once(
        files, _parts=split_payloads("file_text")
    ).select(*other_columns, "_parts.*")


def with_corruption_marker(file_payloads: DataFrame) -> DataFrame:
    """Append an empty, unparseable payload to each corrupt file's ``payloads`` to mark where parsing stopped."""
    marker = when(col("damaged"), array(lit(""))).otherwise(array())
    return file_payloads.withColumn("payloads", concat("payloads", marker))


def extract_posts(
    file_payloads: DataFrame, fields: Sequence[str] = tuple(RAW.names)
) -> DataFrame:
    """Decode split files into raw posts, each with its ``file_path`` and 1-based ``position`` in the file."""
    payloads = file_payloads.select(
        "file_path", posexplode("payloads").alias("position", "payload")
    )
    return (
        decode_payloads(payloads, fields)
        .withColumn("position", col("position") + 1)
        .drop("payload")
    )


def _write_to_mounted_folder(files: DataFrame, root: str) -> None:
    """Write files directly from the tasks, because Hadoop without its native library spawns subprocesses per file.

    Names are escaped to prevent hidden files and path traversal, and numbered to avoid collisions.
    A retried task generates the same names, and each file is renamed into place only once it is fully written.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        task, name_counts = TaskContext.get(), Counter()
        for folder, name, text in rows:
            folder, name = (quote(part, safe="")[-200:] for part in (folder, name))
            name_counts[folder, name] += 1
            temp_path = Path(
                root, f"folder={folder}", f".attempt-{task.taskAttemptId()}"
            )
            temp_path.parent.mkdir(exist_ok=True)
            temp_path.write_bytes(text + b"\n")
            temp_path.replace(
                temp_path.with_name(
                    f"part-{task.partitionId()}-{name_counts[folder, name]}-{name}.txt"
                )
            )

    Path(root).mkdir(parents=True)
    files.fillna("").withColumn(
        "file_text", col("file_text").cast("binary")
    ).foreachPartition(write_partition)
