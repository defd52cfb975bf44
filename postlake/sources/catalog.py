"""Register zones in the catalog so that they can be queried by name in SQL."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession

from postlake import storage
from postlake.sources.zones import Zone


def register_zone_table(zone: Zone, table: str) -> None:
    """Register an existing zone as an external partitioned table, or discover new partitions if already registered.

    If a table of that name has a different location, raise ValueError and leave it unchanged, as it holds other data.
    """
    spark = zone.spark
    quoted_name = quote_table_name(table)
    if not storage.exists(spark, zone.path):
        raise FileNotFoundError(f"no zone at {zone.path}")
    location = storage.qualify_path(spark, zone.path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted_name} ({zone.schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({', '.join(zone.partition_by)}) LOCATION :location",
        args={"location": location},
    )
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {quoted_name}").collect()
    }
    registered_location = metadata.get("Location", "")
    if location not in (registered_location, unquote(registered_location)):
        raise ValueError(
            f"{table} already names {registered_location or 'a view'}, not {location}"
        )
    discover_partitions(spark, table)


def discover_partitions(spark: SparkSession, table: str) -> None:
    """Add newly written partition directories to the table's catalog metadata."""
    spark.catalog.recoverPartitions(quote_table_name(table))


def quote_table_name(table: str) -> str:
    """Quote a table name, optionally database-qualified, for safe use in SQL statements."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in table.split("."))
