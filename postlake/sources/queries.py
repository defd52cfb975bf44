"""Queries that decode the delivery files and stream records in a data directory and quarantine corrupt ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from postlake.functions.text import post_text
from postlake.operators.staging import TEXT_FIELDS
from postlake.schemas import COMMON_FIELDS
from postlake.sources.tables import Tables
from postlake.sources.unpacking import unpack_files, unpack_records
from postlake.storage import ScratchDir


def read_landed_files(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the readable posts from delivery files of any layout, recording corrupt files separately."""
    files = Tables(spark, data_dir).read("landed_files")
    output_path = output_path or ScratchDir(spark, "files").root
    posts = unpack_files(
        files, output_path, [*COMMON_FIELDS, *TEXT_FIELDS, "hashtags"]
    ).filter("readable")
    content = post_text(*map(col, TEXT_FIELDS))
    return posts.select(
        "file_path",
        "position",
        *COMMON_FIELDS,
        content.alias("content_raw"),
        "hashtags",
    )


def decode_stream_records(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Decode each distinct stream record into a typed raw post, quarantining malformed records."""
    records = Tables(spark, data_dir).read("stream_records")
    output_path = output_path or ScratchDir(spark, "records").root
    flat_fields = [*COMMON_FIELDS, "hashtags", "likes", "upvotes"]
    return unpack_records(
        records, output_path, [*flat_fields, "coordenadas", "musica", "comentarios_top"]
    ).select(
        "seq_no",
        "readable",
        *flat_fields,
        "coordenadas.lat",
        "musica.artista",
        array_size("comentarios_top").alias("top_comments"),
    )
