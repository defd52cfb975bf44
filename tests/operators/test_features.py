from __future__ import annotations

import pytest

from postlake.operators.features import build_canonical_features, build_features
from postlake.schemas import CANONICAL_CURATED, CURATED, FEATURES
from tests.samples import TERMS, at, make_curated_post, collect_sorted_tuples


@pytest.fixture(scope="module")
def features(spark, table):
    posts_df = table(
        CURATED,
        make_curated_post(
            "a",
            at(hours=23),
            likes=1,
            followers=3,
            hashtags=["sol", "sol", "mar", None],
        ),
        make_curated_post(
            "b",
            at(days=1),
            likes=0,
            followers=3,
            hashtags=["#sol", "río"],
            content="you zork",
        ),
        make_curated_post("c", at(days=1), hashtags=["río"]),
        make_curated_post("d", platform="", user_id="", hashtags=["sol"]),
        make_curated_post("e", platform="reddit", user_id="bo", hashtags=None),
    )
    return spark.createDataFrame(build_features(posts_df, TERMS).toArrow())


def test_features_match_declared_schema(features):
    assert features.schema.simpleString() == FEATURES.simpleString()


def test_hashtag_ranks_allow_ties_and_count_duplicates(features):
    assert collect_sorted_tuples(
        features,
        "post_id",
        "platform",
        "hashtag_count",
        "avg_hashtag_rank",
        "best_hashtag_rank",
    ) == [
        ("a", "x", 4, 1.67, 1),
        ("b", "x", 2, 2.0, 1),
        ("c", "x", 1, 1.0, 1),
        ("d", None, 1, None, None),
        ("e", "reddit", 0, None, None),
    ]


def test_author_metrics_ignore_null_engagement_rates(features):
    columns = (
        "user_id",
        "total_posts_by_user",
        "active_days",
        "posting_frequency",
        "avg_engagement_per_user",
    )
    assert set(collect_sorted_tuples(features, *columns)) == {
        ("", 1, 1, 1, None),
        ("ana", 3, 2, 1.5, 0.166667),
        ("bo", 1, 1, 1, None),
    }


def test_computes_per_post_metrics(features):
    assert collect_sorted_tuples(
        features, "post_id", "hour_of_day", "engagement_rate", "is_trending", "is_toxic"
    )[:3] == [
        ("a", 23, 0.333333, True, False),
        ("b", 0, 0.0, False, True),
        ("c", 0, None, None, False),
    ]


def test_canonical_features_flag_trending_at_five_percent_and_handle_null_author(table):
    post = make_curated_post(
        "a", user_id=None, content_clean="", likes=1, comments=0, saves=0, followers=20
    )
    features_df = build_canonical_features(table(CANONICAL_CURATED, post), TERMS)
    columns = (
        "is_trending",
        "virality_score",
        "total_posts_by_user",
        "posting_frequency",
    )
    assert collect_sorted_tuples(features_df, *columns) == [(True, 0.0, None, 0.0)]
