"""Readers and writers for the file formats used in the raw zone."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    ltrim,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from postlake.functions.listed import is_in_list
from postlake.functions.payloads import extract_json_fields, cast_json_value
from postlake.operators.columns import with_columns_evaluated_once
from postlake.operators.decoding import decode_payloads
from postlake.schemas import (
    LONG,
    RAW_WITH_FLAGS,
    STREAM_RECORDS,
    STRING,
    with_field_types,
)
from postlake.session import overridden
from postlake.sources.deliveries import (
    read_delivery_files,
    split_files,
    with_corruption_marker,
)
from postlake.storage import materialize

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")
ALL_FIELDS = tuple(RAW_WITH_FLAGS.names)

# Columns that identify a line's input split: the source file and the split's start offset.
_SPLIT_COLUMNS = ("file_path", "file_block_start")

# Files up to this size are not worth splitting across tasks, so they are read whole regardless of layout.
SMALL_FILE_BYTES = 1 << 20

# Line predicates whose match counts are used to detect a file's layout.
_LINE_PREDICATES: dict[str, Callable[[Column], Column]] = {
    "odd": lambda line: ~_is_json_object(line),
    "fragments": lambda line: ~ltrim(line).startswith("{") | ~rtrim(line).endswith("}"),
    "arrays": lambda line: line.rlike(r"\A\s*+\["),
}


def tuned_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune raw zone listing and scans. By default, Spark uses a task per directory and per 32 files."""
    return overridden(
        spark,
        {
            "spark.sql.files.openCostInBytes": "32k",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                max(spark.sparkContext.defaultParallelism, 8)
            ),
        },
    )


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType = RAW_WITH_FLAGS
) -> DataFrame:
    """Recursively read JSON Lines files under ``path``. Counters may be quoted numbers."""
    counter_columns = [field.name for field in schema if field.dataType == LONG]
    reader = spark.read.schema(
        with_field_types(schema, **dict.fromkeys(counter_columns, STRING))
    )
    df = reader.option("recursiveFileLookup", True).json(path)
    return df.withColumns(
        {name: cast_json_value(col(name), LONG) for name in counter_columns}
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines to a new directory, for example to replay a table through the jobs."""
    df.write.json(path)


def read_inferred_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines with an inferred schema, for single-network loads. Inference costs an extra pass."""
    return spark.read.option("recursiveFileLookup", True).json(path)


def read_any_files(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] = ALL_FIELDS,
    salvage: bool = False,
) -> DataFrame:
    """Read posts from JSON files of any layout, stopping at each file's first corrupt record.

    A corrupt record produces a row of nulls with the file's path in ``damaged_file``.

    Small files are read whole in a single pass. Large files are pre-scanned, without decoding any fields, to find
    those that may contain multiline objects. These are also read whole; the rest are read by line to stay splittable.
    With ``salvage``, only the corrupt line is lost, regardless of file size, unless the file may be multiline.
    """

    def read_text(whole_file: bool) -> DataFrame:
        texts = spark.read.text(path, wholetext=whole_file, recursiveFileLookup=True)
        metadata_columns = [
            f"_metadata.{name}" for name in (*_SPLIT_COLUMNS, "file_size")
        ]
        return texts.select(
            *metadata_columns, make_valid_utf8("value").alias("file_text")
        )

    def filter_by_paths(df: DataFrame, paths: list[str]) -> DataFrame:
        return df.filter(is_in_list(col("file_path"), paths))

    files = read_text(whole_file=True)
    is_small = col("file_size") <= SMALL_FILE_BYTES
    small_files = (
        _split_into_lines(files.filter(is_small)) if salvage else files.filter(is_small)
    )
    lines = read_text(whole_file=False).filter(~is_small & (trim("file_text") != ""))
    multiline_paths, malformed_paths = _find_irregular_files(lines)
    regular_lines = (
        lines.filter(~is_in_list(col("file_path"), multiline_paths + malformed_paths))
        if multiline_paths or malformed_paths
        else lines
    )
    payloads = regular_lines.select("file_path", "file_text").union(
        _extract_payloads(small_files)
    )
    if multiline_paths:
        payloads = payloads.union(
            _extract_payloads(filter_by_paths(files, multiline_paths))
        )
    if malformed_paths:
        payloads = payloads.union(
            (_extract_payloads if salvage else _extract_payloads_before_corruption)(
                filter_by_paths(lines, malformed_paths)
            )
        )
    return _decode_posts(payloads, fields)


def read_deliveries(
    spark: SparkSession, path: str, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Read posts like :func:`read_any_files`, but skip the pre-scan. Every file must be small enough to read whole."""
    return _decode_posts(_extract_payloads(read_delivery_files(spark, path)), fields)


def read_landed_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ingested stream records, including their hourly partition columns."""
    return spark.read.schema(
        with_field_types(
            STREAM_RECORDS, **dict.fromkeys(HOUR_PARTITION_COLUMNS, STRING)
        )
    ).parquet(path)


def read_landed_posts(
    spark: SparkSession, path: str, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Decode posts from the ingested stream records; a malformed record produces a row of nulls."""
    return decode_payloads(read_landed_records(spark, path), fields).select(*fields)


def _find_irregular_files(lines: DataFrame) -> tuple[list[str], list[str]]:
    """Return the paths of files that are not valid JSON Lines: those that may be multiline, and those that are not.

    The lists are embedded in the query plan sent to every task, so only pass lines from large files.
    """
    counts = [
        count_if(predicate(col("file_text"))).alias(name)
        for name, predicate in _LINE_PREDICATES.items()
    ]
    file_stats = lines.groupBy("file_path").agg(count("*").alias("lines"), *counts)
    irregular_files = (
        file_stats.filter(col("odd") > 0)
        .select("file_path", _may_span_lines())
        .collect()
    )
    return [path for path, multiline in irregular_files if multiline], [
        path for path, multiline in irregular_files if not multiline
    ]


def _split_into_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per non-blank line. Files that may contain multiline objects stay as one row."""
    raw_lines = split(regexp_replace("file_text", r"\A\uFEFF", ""), r"[\r\n]")
    files_with_lines = files.withColumn(
        "texts", F.filter(raw_lines, lambda line: trim(line) != "")
    )
    counts = {
        name: size(F.filter("texts", predicate))
        for name, predicate in _LINE_PREDICATES.items()
    }
    texts = when(_may_span_lines(), array("file_text")).otherwise(col("texts"))
    return with_columns_evaluated_once(
        files_with_lines, lines=size("texts"), **counts
    ).select("file_path", explode(texts).alias("file_text"))


def _may_span_lines() -> Column:
    """Return a predicate on a file's line counts that is true if it may contain multiline objects.

    A multiline object produces at least two invalid lines, one of which starts or ends mid-object.
    """
    invalid_count = col("odd")
    return (
        (2 * invalid_count >= col("lines"))
        | (col("arrays") > 0)
        | (invalid_count > 1) & (col("fragments") > 0)
    )


def _is_json_object(text: Column) -> Column:
    return extract_json_fields(text, []).isNotNull()


def _extract_payloads_before_corruption(lines: DataFrame) -> DataFrame:
    """Return each file's payloads up to and including the first corrupt one.

    The positions are nondeterministic, so they are materialized to give both sides of the join the same values.
    """
    line_payloads = with_corruption_marker(
        split_files(lines.withColumn("line", monotonically_increasing_id()))
    )
    exploded = line_payloads.select(
        *_SPLIT_COLUMNS, "line", posexplode("payloads").alias("position", "payload")
    )
    position = struct("file_block_start", "line", "position").alias("place")
    payloads = materialize(
        exploded.select(
            "file_path",
            position,
            "payload",
            _is_json_object(col("payload")).alias("is_whole"),
        )
    )
    first_corruption = (
        payloads.filter(~col("is_whole"))
        .groupBy("file_path")
        .agg(F.min("place").alias("end"))
    )
    is_within_cutoff = isnull("end") | (col("place") <= col("end"))
    return (
        payloads.join(first_corruption, "file_path", "left")
        .filter(is_within_cutoff)
        .select("file_path", "payload")
    )


def _extract_payloads(files: DataFrame) -> DataFrame:
    return with_corruption_marker(split_files(files)).select(
        "file_path", explode("payloads")
    )


def _decode_posts(payloads: DataFrame, fields: Sequence[str]) -> DataFrame:
    posts = decode_payloads(payloads.toDF("file_path", "payload"), fields)
    return posts.select(
        *fields, when(~col("readable"), col("file_path")).alias("damaged_file")
    )


# Each reader takes a session, a path and optionally the fields to read. Spark's JSON reader prunes columns itself.
RAW_READERS: dict[str, Callable[..., DataFrame]] = {
    "any": read_any_files,
    "salvage": partial(read_any_files, salvage=True),
    "lines": lambda spark, path, fields=(): read_json_lines(spark, path),
    "inferred": lambda spark, path, fields=(): read_inferred_json(spark, path),
    "deliveries": read_deliveries,
    "records": read_landed_posts,
}
