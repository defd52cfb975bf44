"""Deterministic aggregates that do not depend on summation order.

Floating-point sums differ in their least significant bits between runs, which is enough to change a
published metric on a rounding boundary. Decimal sums are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    sha2,
    struct,
    to_json,
    try_divide,
    try_mod,
    unhex,
    when,
)
from pyspark.sql.types import DecimalType

SUM_DECIMAL_TYPE = DecimalType(38, 18)


def stable_sum(value: Column) -> Column:
    """Sum ``value`` as a decimal with scale 18, so partial sums can later be subtracted without rounding error."""
    return F.sum(value.cast(SUM_DECIMAL_TYPE))


def mean_from_total(total: Column, count: Column) -> Column:
    """Divide a decimal total by its count and return a double, or null if the count is zero."""
    return try_divide(total, count).cast("double")


def stable_mean(value: Column) -> Column:
    """Compute a deterministic mean of the non-null values."""
    return mean_from_total(stable_sum(value), F.count(value))


def rounded_mean(col_name: str, scale: int, factor: int = 1) -> Column:
    """Multiply the mean by ``factor`` and round half up to ``scale`` places. Exact for up to six input decimals.

    Uses integer division, because decimal division would round the quotient before the final rounding.
    """
    total = F.sum(col(col_name).cast("decimal(26, 6)"))
    count = F.count(col_name)
    numerator = F.abs(total) * (2 * factor * 10**scale) + count
    quotient = try_divide(numerator - try_mod(numerator, 2 * count), 2 * count)
    return (when(total < 0, -quotient).otherwise(quotient) / 10**scale).cast("double")


def round_half_up(col_name: str, scale: int, factor: int = 1) -> Column:
    """Cast a column to decimal via its string form, multiply by ``factor`` and round half up to ``scale`` places."""
    return F.round(
        col(col_name).cast("string").cast("decimal(30, 8)") * factor, scale
    ).cast("double")


def digest(*cols: Column | str) -> Column:
    """Hash the columns with SHA-256 to avoid shuffling long texts or entire rows."""
    return unhex(sha2(to_json(struct(*cols)), 256))
