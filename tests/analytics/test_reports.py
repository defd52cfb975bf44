"""Tests for the sort order and row limits of the standard reports. Their values are checked against SQL elsewhere."""

from __future__ import annotations

import pytest

from postlake.analytics import reports
from postlake.schemas import FEATURES
from tests.samples import day, values


@pytest.fixture(scope="module")
def features(table):
    columns = (
        "user_id",
        "platform",
        "detected_language",
        "event_date",
        "engagement_rate",
        "total_posts_by_user",
    )
    rows = [
        ("ana", None, "es", day(0), None, 3),
        ("ana", "x", "es", day(0), 0.1, 3),
        ("ana", "x", "es", day(1), 0.1, 3),
        ("bo", "reddit", "en", day(1), 0.2, 1),
        ("", "reddit", "fr", day(1), 0.2, 1),
    ]
    return table(FEATURES, *[dict(zip(columns, row)) for row in rows])


def test_platform_trends_are_sorted_by_engagement_with_nulls_last(features):
    assert values(reports.platform_trends(features), "platform") == [
        "reddit",
        "x",
        None,
    ]


def test_daily_evolution_is_sorted_by_date_with_null_platform_last(features):
    assert values(reports.daily_evolution(features), "platform") == [
        "x",
        None,
        "reddit",
        "x",
    ]


def test_languages_are_sorted_by_post_count(features):
    assert values(reports.languages(features), "detected_language") == [
        "es",
        "en",
        "fr",
    ]


def test_active_users_returns_one_row_per_author_profile(features):
    profiles = (
        reports.active_users(features, top=3).select("user_id", "platform").collect()
    )
    assert profiles == [("ana", "x"), ("ana", None), ("", "reddit")]
