"""Tests that skew-aware operators match standard joins and windows when one key has a third of the rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    left,
    lit,
    pmod,
    spark_partition_id,
    sqrt,
    when,
)

from postlake.functions.times import MINUTE
from postlake.operators import joins, pairs
from postlake.operators.quantiles import exact_quantiles
from postlake.operators.ranking import top_k_per_group, with_row_number, with_rank
from postlake.operators.timelines import compute_prior_aggregates, sessionize_buckets
from postlake.session import overridden
from tests.samples import at, get_physical_plan, collect_sorted_tuples, values

NUM_ROWS = 30_000

# Disable auto-broadcast and AQE partition coalescing and splitting, which Spark could not apply to large tables.
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def events(spark):
    """Yield skewed events: a third have the key 'hot', a sixth have a null key, and the rest span many keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 997).cast("string")
    )
    with overridden(spark, SHUFFLE_JOIN_SETTINGS):
        yield spark.range(NUM_ROWS).select(
            "id", key.alias("key"), pmod(F.hash(row_id), lit(5000)).alias("value")
        )


@pytest.mark.parametrize("max_hot_keys", [1, joins.MAX_HOT_KEYS])
def test_lookup_join_matches_window(events, monkeypatch, max_hot_keys):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    joined_df = joins.join_lookup(
        events, events.groupBy("key").count(), ["key"], weight="count", spread_by=["id"]
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        events.withColumn("count", F.count("*").over(Window.partitionBy("key")))
    )


def test_lookup_join_balances_partitions(events):
    joined_df = joins.join_lookup(
        events, events.groupBy("key").count(), ["key"], weight="count", spread_by=["id"]
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_sorted_tuples(
            joined_df, spark_partition_id(), "count"
        )
    )
    assert max(partition_sizes.values()) < 1.25 * NUM_ROWS / 8


@pytest.mark.parametrize(("max_rows", "is_shuffled"), [(2, False), (1, True)])
def test_saved_lookup_is_fully_broadcast_only_within_row_limit(
    events, table, monkeypatch, max_rows, is_shuffled
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
    lookup_df = table("key string, uses int", ("hot", 10_000), (None, 5000))
    joined_df = joins.join_saved_lookup(
        events, lookup_df, ["key"], weight="uses", spread_by=["id"]
    )
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == is_shuffled
    assert collect_sorted_tuples(joined_df.groupBy("uses").count()) == [
        (None, 15_000),
        (5000, 5000),
        (10_000, 10_000),
    ]


def test_histogram_rank_matches_window(events):
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("value")))
    assert collect_sorted_tuples(
        with_rank(events, ["key"], "value", "rank"), "id", "rank"
    ) == collect_sorted_tuples(events, "id", rank)


def test_range_sort_row_number_matches_window(events):
    order_by = [desc("value"), "id"]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    assert collect_sorted_tuples(
        with_row_number(events, ["key"], order_by), "id", "position"
    ) == collect_sorted_tuples(events, "id", row_number)


def test_top_k_applies_partial_limit_before_shuffle(events):
    assert "3, Partial" in get_physical_plan(
        top_k_per_group(events, ["key"], ["value"], 3)
    )


@pytest.mark.parametrize(
    ("accuracy", "max_sorted"), [(100, 20_000), (20_000, 20_000), (20_000, 64)]
)
def test_quantiles_are_exact_regardless_of_sketch_accuracy(
    events, accuracy, max_sorted
):
    df = events.select(
        "id",
        coalesce(left("key", lit(2)), lit("")).alias("key"),
        sqrt("value").alias("x"),
    )
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    groups = df.toPandas().groupby("key")["x"]
    actual = collect_sorted_tuples(
        exact_quantiles(
            df,
            ["key"],
            "x",
            probabilities,
            row_id="id",
            accuracy=accuracy,
            max_sorted=max_sorted,
        )
    )
    assert {key: quantiles for key, *quantiles in actual} == {
        key: pytest.approx(
            np.quantile(group, list(probabilities.values())).tolist(), rel=1e-12
        )
        for key, group in groups
    }


def test_bucketed_prior_aggregates_match_window(events):
    timeline_df = events.select(
        "id",
        "key",
        (col("id") % 700 - 350).alias("clock"),
        "value",
        col("value").alias("peak"),
    )
    prior_window = (
        Window.partitionBy("key")
        .orderBy("clock")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    expected_df = timeline_df.select(
        "key",
        "clock",
        F.sum("value").over(prior_window),
        F.max("peak").over(prior_window),
    ).distinct()
    actual_df = compute_prior_aggregates(
        timeline_df, ["key"], "clock", {"value": F.sum, "peak": F.max}, slot=25
    )
    assert collect_sorted_tuples(
        actual_df, "key", "clock", "prior_value", "prior_peak"
    ) == collect_sorted_tuples(expected_df)


def test_session_continues_at_exact_gap_threshold(table):
    minutes = [0, 0, 30, 60, 90.001, 119, 149, 500]
    events_df = table(
        "key string, at timestamp", *[("a", at(minutes=minute)) for minute in minutes]
    )
    buckets_df = sessionize_buckets(
        events_df, ["key"], "at", 30 * MINUTE, F.count("*").alias("events")
    )
    assert collect_sorted_tuples(buckets_df.groupBy("session_start").sum("events")) == [
        (at(), 4),
        (at(minutes=90.001), 3),
        (at(minutes=500), 1),
    ]


def test_frequent_pairs_do_not_truncate_large_baskets(table):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(200), size)
        for size in (1, 2, 3, 3, pairs.BLOCK_SIZE, pairs.BLOCK_SIZE + 1, 150, 200)
    ]
    baskets += [baskets[2]] * 5
    basket_items_df = table(
        "basket int, item int",
        *[
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
    )
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    assert collect_sorted_tuples(
        pairs.find_frequent_pairs(basket_items_df, "basket", "item"),
        "item_a",
        "item_b",
        "both",
    ) == sorted((*pair, count) for pair, count in pair_counts.items() if count >= 2)


def test_null_safe_join_matches_null_keys(table):
    left_df = table("key string", (None,), ("a",))
    right_df = table("key string, found int", (None, 1))
    assert values(joins.join_null_safe(left_df, right_df, ["key"]), "found") == [1]


def test_fits_broadcast_checks_row_and_byte_limits(table):
    df = table("key int, value string", (1, "x" * 600), (2, "y" * 600))
    assert joins.fits_broadcast(df, max_rows=2, max_bytes=2000)
    assert not joins.fits_broadcast(df, max_rows=2, max_bytes=1000)
    assert not joins.fits_broadcast(df, max_rows=1, max_bytes=2000)
