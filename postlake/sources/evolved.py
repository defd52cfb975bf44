"""Read zones whose schema and partition layout have evolved over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructType

from postlake.functions.names import null_if_empty
from postlake.functions.times import utc_date
from postlake.storage import children

# The directory name that Spark and Hive use for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def has_legacy_layout(spark: SparkSession, path: str) -> bool:
    """Whether some of a zone's folders go by platform alone, without a date above them."""
    return any(name.startswith("platform=") for name in children(spark, path))


def read_mixed_layouts(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read all Parquet files under ``path`` as one table, even if partition discovery would reject the layout.

    ``schema`` declares the union of the files' columns; if omitted, it is merged from all file footers.
    ``platform`` and ``event_date`` come from the partition path, falling back to the file contents. If neither has
    a date, it is derived from ``event_timestamp``. ``date_source`` records the source: 'path', 'file' or 'timestamp'.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    df = (
        reader.schema(schema) if schema else reader.option("mergeSchema", True)
    ).parquet(path)

    def column_or_null(name: str, data_type: str) -> Column:
        return (col(name) if name in df.columns else lit(None)).cast(data_type)

    dates_by_source = {
        "path": _extract_partition_value("event_date").try_cast("date"),
        "file": column_or_null("event_date", "date"),
        "timestamp": utc_date(column_or_null("event_timestamp", "timestamp_ltz")),
    }
    return df.withColumns(
        {
            "platform": null_if_empty(
                coalesce(
                    _extract_partition_value("platform"),
                    column_or_null("platform", "string"),
                )
            ),
            "event_date": coalesce(*dates_by_source.values()),
            "date_source": coalesce(
                *[
                    when(date.isNotNull(), source)
                    for source, date in dates_by_source.items()
                ]
            ),
        }
    )


def _extract_partition_value(name: str) -> Column:
    """Extract a partition value from the trailing ``name=value`` directories of a file's path."""
    value = regexp_extract(
        "_metadata.file_path", rf"/{name}=([^/]*)/(?:[^/=]+=[^/]*/)*[^/]+\z", 1
    )
    # The value is percent-encoded twice: once as a directory name, and again as part of a URI.
    for _ in range(2):
        value = try_url_decode(replace(value, lit("+"), lit("%2B")))
    return when(~value.isin("", _NULL_PARTITION), value)
