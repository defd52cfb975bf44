"""Readers for manually maintained word lists stored as Parquet, CSV or text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlake.operators.lexicon import (
    Lexicon,
    build_marker_lexicon,
    build_offensive_lexicon,
)
from postlake.schemas import LANGUAGE_MARKERS, OFFENSIVE_TERMS


def read_markers(spark: SparkSession, path: str) -> Lexicon:
    """Load the common words that identify each language. A .csv or .txt file has one ``word,lang`` per line."""
    return build_marker_lexicon(_read(spark, path, LANGUAGE_MARKERS))


def read_terms(spark: SparkSession, path: str) -> Lexicon:
    """Load the lexicon of offensive terms. A .csv or .txt file has one term per line."""
    return build_offensive_lexicon(_read(spark, path, OFFENSIVE_TERMS))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if path.endswith((".csv", ".txt")):
        return spark.read.csv(
            path, schema, ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True
        )
    return spark.read.parquet(path)
