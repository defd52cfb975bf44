from __future__ import annotations

from pyspark.sql.functions import col

from postlake.functions import metrics
from postlake.schemas import CURATED
from tests.samples import values


def test_engagement_rate_uses_first_available_denominator_for_platform(table):
    posts = table(
        CURATED,
        {"platform": "x", "likes": 5, "saves": 1, "followers": 100, "impressions": 10},
        {"platform": "twitter", "likes": 5, "followers": 0, "impressions": 10},
        {"platform": "reddit", "likes": 3, "comments": 1},
        {"platform": "reddit", "likes": 0},
        {"platform": "instagram", "likes": 5, "impressions": 10},
        {"platform": None, "likes": 2**63 - 1, "comments": 2**63 - 1, "followers": 2},
    )
    assert values(posts, metrics.engagement_rate()) == [
        0.06,
        0.5,
        0.25,
        None,
        None,
        2.0**63,
    ]


def test_virality_score_is_null_without_required_counters(table):
    posts = table(
        CURATED,
        {"platform": "instagram", "reach": 15, "impressions": 10},
        {"platform": "x", "impressions": 10},
        {"platform": "reddit", "likes": 4, "comments": 1},
        {"platform": "forum", "reach": 1, "impressions": 10},
    )
    assert values(posts, metrics.virality_score()) == [1.5, None, 0.25, None]


def test_canonical_rate_is_zero_without_followers_and_null_with_missing_counter(table):
    base_post = {"likes": 7, "comments": -1, "saves": 0, "followers": 10}
    posts = table(
        CURATED,
        base_post,
        {**base_post, "followers": None},
        {**base_post, "saves": None},
    )
    assert values(posts, metrics.canonical_engagement_rate()) == [0.6, 0.0, None]


def test_rate_equal_to_threshold_is_not_trending(table):
    rates = table(
        "platform string, rate double",
        ("x", 0.01),
        ("x", 0.02),
        ("reddit", 0.3),
        (None, 0.07),
        ("x", None),
    )
    assert values(rates, metrics.NETWORK_THRESHOLDS.exceeded_by(col("rate"))) == [
        False,
        True,
        False,
        True,
        None,
    ]
    assert values(rates, metrics.UNIFORM_THRESHOLD.exceeded_by(col("rate"))) == [
        False,
        False,
        True,
        True,
        None,
    ]
