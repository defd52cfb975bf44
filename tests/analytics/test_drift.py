from __future__ import annotations

from itertools import accumulate

from postlake.analytics.drift import weekly_drift
from postlake.operators.ranking import with_running_sums
from postlake.session import overridden
from tests.samples import day, collect_sorted_tuples


def test_weekly_drift_matches_hand_computed_distances(table):
    likes_by_week = {
        0: [1, 2],
        1: [1, 1, 2, 2, None],
        2: [1, 2, 2, 2],
        3: [5],
        4: [None],
        5: [5],
        7: [5],
    }
    rows = [
        (None, day(7 * week + offset), value)
        for week, likes in likes_by_week.items()
        for offset, value in enumerate(likes)
    ]
    drift = weekly_drift(
        table("platform string, event_date date, likes int", *rows, ("x", day(7), 9)),
        ["likes"],
    )
    assert collect_sorted_tuples(drift.drop("feature")) == [
        (None, day(0), 2, 0, 0, None),
        (None, day(7), 4, 1, 2, 0.0),
        (None, day(14), 4, 0, 4, 0.25),
        (None, day(21), 1, 0, 4, 1.0),
        (None, day(28), 0, 1, 1, None),
        (None, day(35), 1, 0, 0, None),
        (None, day(49), 1, 0, 0, None),
        ("x", day(7), 1, 0, 0, None),
    ]


def test_running_sums_accumulate_across_partitions(spark, table):
    amounts = [i * 7 % 11 for i in range(100)]
    df = table(
        "kind string, place int, amount int",
        *[(None, *pair) for pair in enumerate(amounts)],
        ("b", 0, 3),
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = collect_sorted_tuples(
            with_running_sums(df, ["kind"], "place", ["amount"]).drop("amount")
        )
    assert actual == [
        *[(None, *pair, sum(amounts)) for pair in enumerate(accumulate(amounts))],
        ("b", 0, 3, 3),
    ]
