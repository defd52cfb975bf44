"""CSV exports of reports, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting, with whitespace preserved. Null is written as an empty field and the empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(report: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a single CSV file, preserving row order. Intended for sorted aggregates."""
    report.coalesce(1).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. The read fails if the header does not match the columns of ``schema``."""
    # Spark's default nullValue is the empty string, which would also turn a quoted "" into null.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": "\0",
    }
    return spark.read.schema(schema).options(**options).csv(path)
