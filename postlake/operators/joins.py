"""Joins that handle null and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

# Maximum number of lookup keys treated as hot. Any key beyond this limit has under 1/4096 of the rows.
MAX_HOT_KEYS = 4096
# A key with fewer rows than this cannot cause a straggler task.
MIN_HOT_KEY_ROWS = 1000
# Limits for broadcasting an entire materialized lookup. Bytes are measured on the rows serialized as JSON.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 100 << 20


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    weight: str,
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Left-join ``rows`` to a lookup table with one row per key. The join is null-safe and handles key skew.

    ``weight`` names the lookup column holding each key's row count; keys with no rows are excluded.
    A bounded number of hot keys are resolved by a broadcast join, and their rows are salted by
    ``spread_by`` to distribute them across shuffle partitions. All other rows are resolved by a
    regular shuffle join.
    """
    value_cols = [name for name in lookup.columns if name not in keys]
    lookup = lookup.filter(col(weight) > 0)
    hot_df = (
        lookup.filter(col(weight) >= MIN_HOT_KEY_ROWS)
        .orderBy(desc(weight))
        .limit(MAX_HOT_KEYS)
        .select(*keys, struct(*value_cols).alias("_hot"))
    )
    cold_df = lookup.select(
        *keys, xxhash64(*keys).alias("_salt"), struct(*value_cols).alias("_cold")
    )
    salt = when(col("_hot").isNull(), xxhash64(*keys)).otherwise(xxhash64(*spread_by))
    salted_df = join_null_safe(rows, broadcast(hot_df), keys, "left").withColumn(
        "_salt", salt
    )
    matched_values = coalesce("_hot", "_cold")
    # With the hash as the first join key, a sort-merge join rarely has to compare the original keys.
    return join_null_safe(salted_df, cold_df, ["_salt", *keys], "left").select(
        *rows.columns, *[matched_values[name].alias(name) for name in value_cols]
    )


def fits_broadcast(
    materialized_df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES
) -> bool:
    """Return whether a materialized table is within both the row and byte limits for broadcasting."""
    row_count, size_bytes = materialized_df.agg(
        count("*"), zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    ).first()
    return row_count <= max_rows and size_bytes <= max_bytes


def join_saved_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    weight: str,
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Left-join ``rows`` to a materialized lookup table, whose size is cheap to check.

    A small lookup is broadcast to avoid a shuffle; a large one falls back to :func:`join_lookup`.
    """
    if fits_broadcast(lookup, MAX_BROADCAST_ROWS):
        return join_null_safe(rows, broadcast(lookup), keys, "left")
    return join_lookup(rows, lookup, keys, weight=weight, spread_by=spread_by)


def semi_join_saved(
    rows: DataFrame,
    keys_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Semi-join ``rows`` to a materialized table of distinct keys, broadcasting it if it is small enough."""
    if fits_broadcast(keys_df, max_broadcast_rows):
        return rows.join(broadcast(keys_df), key, "left_semi")
    key_counts_df = rows.groupBy(key).agg(count("*").alias("_uses"))
    lookup_df = key_counts_df.join(
        keys_df.select(key, lit(True).alias("_listed")), key, "left"
    )
    return (
        join_lookup(rows, lookup_df, [key], weight="_uses", spread_by=spread_by)
        .filter("_listed")
        .select(rows.columns)
    )
