from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from postlake.functions import times
from tests.samples import at, day, collect_sorted_tuples, values


def test_parse_time_defaults_to_utc_without_explicit_offset(table):
    expected = {
        "2024-03-04": at(),
        " 2024-03-04 10:30:00 ": at(hours=10.5),
        "2024-03-04T00:00:00.1234567Z": at(microseconds=123456),
        "2024-03-04T00:00:00+05:30": at(hours=-5.5),
    }
    df = table("text string", *[(text,) for text in expected])
    assert values(df, times.parse_time(col("text"))) == list(expected.values())


def test_parse_time_returns_null_for_invalid_input(table):
    invalid_inputs = [
        None,
        "",
        "now",
        "1709510400",
        "04/03/2024",
        "2024-02-30",
        "2024-03-04T25:00:00",
        "10:30:00",
    ]
    df = table("text string", *[(text,) for text in invalid_inputs])
    assert set(values(df, times.parse_time(col("text")))) == {None}


def test_date_parts_use_utc_including_before_epoch(table):
    df = table(
        "at timestamp",
        (at(days=7, microseconds=-1),),
        (datetime(1969, 12, 31, 23, 30, tzinfo=UTC),),
    )
    assert collect_sorted_tuples(
        df,
        times.utc_date("at"),
        times.utc_hour("at"),
        times.week_start(times.utc_date("at")),
    ) == [
        (date(1969, 12, 31), 23, date(1969, 12, 29)),
        (day(6), 23, day(0)),
    ]
