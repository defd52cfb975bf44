"""Per-key time series operations that use time buckets to spread hot keys across tasks.

A window over a whole key only sees one summary row per bucket, so the time range bounds its size, not the event count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, unix_micros, when

from postlake.functions.times import HOUR, floor_to


def compute_prior_aggregates(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    slot: int = HOUR,
) -> DataFrame:
    """Aggregate each column by key and timestamp, and add ``prior_<column>`` over all earlier timestamps.

    ``time_col`` and the bucket width ``slot`` are in microseconds. ``agg_funcs`` maps columns to ``F.sum``,
    ``F.min`` or ``F.max``. Events with the same timestamp are pre-aggregated before the first shuffle.
    Each bucket is then seeded with an extra leading row holding the aggregate of all earlier buckets.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    per_timestamp = (
        events.groupBy(*keys, time_col)
        .agg(*agg_exprs)
        .withColumn("_slot", floor_to(col(time_col), slot))
    )
    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        per_timestamp.groupBy(*keys, "_slot")
        .agg(*agg_exprs)
        .select(
            *keys,
            "_slot",
            (col("_slot") - 1).alias(time_col),
            count("*").over(prior_buckets_window).alias("_slots_before"),
            *[
                agg_func(name).over(prior_buckets_window).alias(name)
                for name, agg_func in agg_funcs.items()
            ],
        )
        .filter(col("_slots_before") > 0)
    )
    prior_rows_window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_timestamp.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                f"prior_{name}": agg_func(name).over(prior_rows_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .filter(col("_slots_before").isNull())
        .drop("_slot", "_slots_before")
    )


def time_bucket(time_col: str, gap_micros: int) -> Column:
    """Return an event's time bucket as the ``slot`` column used by :func:`sessionize_buckets`."""
    return floor_to(unix_micros(time_col), gap_micros).alias("slot")


def sessionize_buckets(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_micros: int,
    *agg_exprs: Column,
) -> DataFrame:
    """Group each key's events into sessions in which consecutive events are at most ``gap_micros`` apart.

    The bucket width equals the gap, so events in a bucket always share a session and are pre-aggregated
    before the shuffle. Returns one row per key and ``slot``, with ``agg_exprs``, ``first_at``, ``last_at``
    and a ``session_start`` to group by for session-level results.
    """
    buckets = events.groupBy(*keys, time_bucket(time_col, gap_micros)).agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), *agg_exprs
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    idle_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
    with_starts = buckets.withColumn(
        "session_start",
        when(idle_micros.isNull() | (idle_micros > gap_micros), col("first_at")),
    )
    return with_starts.withColumn("session_start", F.max("session_start").over(window))
