"""The Parquet input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postlake import schemas, storage
from postlake.operators.lexicon import (
    Lexicon,
    build_marker_lexicon,
    build_offensive_lexicon,
)

TABLE_SCHEMAS = {
    "raw_posts": schemas.RAW,
    "stream_records": schemas.STREAM_RECORDS,
    "landed_files": schemas.LANDED_FILES,
    "canonical_posts": schemas.CANONICAL,
    "staged_posts": schemas.STAGING,
    "curated_posts": schemas.CURATED,
    "labeled_texts": schemas.LABELED_TEXTS,
    "language_markers": schemas.LANGUAGE_MARKERS,
    "offensive_terms": schemas.OFFENSIVE_TERMS,
}

# A single file in this size range benefits from parallelism but has too few row groups for a parallel scan.
_REPARTITION_BYTES_RANGE = range(200 << 10, 512 << 20)


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return a table's path, which may be a single file or a directory."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for text-heavy work, repartitioning a single medium-sized file to use all cores, not just one."""
        df = self.read(name)
        return (
            df.repartition(self.spark.sparkContext.defaultParallelism)
            if self.is_lone_file(name)
            else df
        )

    def is_lone_file(self, name: str) -> bool:
        """Return whether a table is a single file in the size range that benefits from repartitioning."""
        return (
            storage.file_size(self.spark, self.path(name)) or 0
        ) in _REPARTITION_BYTES_RANGE

    def markers(self) -> Lexicon:
        """Load the lexicon of common words for each language."""
        return build_marker_lexicon(self.read("language_markers"))

    def terms(self) -> Lexicon:
        """Load the lexicon of offensive terms."""
        return build_offensive_lexicon(self.read("offensive_terms"))
