"""Helpers for selecting, casting and generating DataFrame columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.select(
        [
            (col(f.name) if f.name in existing_columns else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns so that they are evaluated once per row, regardless of downstream use.

    Catalyst's predicate pushdown inlines the expressions a filter depends on, so filtering on parsed
    or cleaned text would repeat that work. A generator acts as a barrier to the pushdown.
    """
    return df.select(
        *[name for name in df.columns if name not in columns], explode_rows(columns)
    )


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Return a generator expression that explodes each input row into one output row per column mapping."""
    return inline(
        array(
            *[
                struct(*[value.alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )
