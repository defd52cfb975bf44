"""Decode JSON payloads into typed raw posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, when

from postlake.functions.payloads import extract_json_fields, cast_json_value
from postlake.operators.columns import with_columns_evaluated_once
from postlake.schemas import OPTIONAL_FLAGS, RAW, RAW_WITH_FLAGS, record


def decode_payloads(
    records_df: DataFrame, fields: Sequence[str] = tuple(RAW.names)
) -> DataFrame:
    """Parse the raw ``fields`` from each ``payload`` and add a ``readable`` flag. Supports streaming DataFrames.

    Missing fields and type mismatches become null, as do all fields of a payload that is not a single
    well-formed JSON object. The parser skips anything not in ``fields``, so request only what is needed.
    """
    field_strings = col("_texts")

    def decode_field(name: str) -> Column:
        data_type = RAW_WITH_FLAGS[name].dataType
        value = cast_json_value(field_strings[name], data_type)
        if name not in OPTIONAL_FLAGS:
            return value
        # JSON true and "true" extract to the same string. Reparse the few payloads with this flag to distinguish them.
        return when(
            value.isNotNull(), from_json("payload", record(**{name: data_type}))[name]
        )

    return with_columns_evaluated_once(
        records_df, _texts=extract_json_fields(col("payload"), fields)
    ).select(
        *records_df.columns,
        field_strings.isNotNull().alias("readable"),
        *[decode_field(name).alias(name) for name in fields],
    )
