from __future__ import annotations

from pyspark.sql.functions import col

from postlake.functions import exact
from tests.samples import collect_sorted_tuples, values


def test_rounded_mean_rounds_ties_away_from_zero(table):
    groups = {
        "tie": [0.01, 0.0101, None],
        "below": [0.01, 0.010099],
        "negative": [-0.01, -0.0101],
        "none": [None],
    }
    rates = table(
        "name string, rate double",
        *[(name, rate) for name, rates in groups.items() for rate in rates],
    )
    means = dict(
        collect_sorted_tuples(
            rates.groupBy("name").agg(exact.rounded_mean("rate", 2, factor=100))
        )
    )
    assert means == {"tie": 1.01, "below": 1.0, "negative": -1.01, "none": None}


def test_round_half_up_uses_printed_decimal_value(table):
    assert values(
        table("value float", (1.005,), (None,)), exact.round_half_up("value", 2)
    ) == [1.01, None]


def test_stable_sum_avoids_floating_point_error(table):
    df = table("part double", (0.1,), (0.2,), (1e12,), (-0.3,), (-1e12,))
    assert values(df, exact.stable_sum(col("part"))) == [0]


def test_digest_distinguishes_nulls_and_column_boundaries(table):
    df = table(
        "a string, b string",
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("x", None),
    )
    assert len(set(values(df, exact.digest("a", "b")))) == 4
