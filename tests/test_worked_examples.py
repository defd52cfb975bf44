"""Test queries on small inputs against hand-computed results. All posts, accounts and offensive terms are synthetic."""

from __future__ import annotations

import pytest

from postlake.queries import all_queries
from tests.samples import (
    LANGUAGE_MARKER_ROWS,
    at,
    make_curated_post,
    day,
    make_raw_post,
    collect_sorted_tuples,
    write_tables,
)

PHOTO_FIELDS = {
    "platform": "instagram",
    "tipo_contenido": "foto",
    "followers": 100,
    "comments": 0,
    "saves": 0,
}
COMMENTS = [*[{"usuario": "Cy", "texto": "zork off", "karma": -1}] * 2, None]
REPOST_FIELDS = {"es_retweet": True, "usuario_original": "@Star"}

# The engagement rates of the curated posts are 0.1, 0.06, null, 0.2, 0.05 and 0.5.
INPUT_TABLES = {
    "curated_posts": [
        make_curated_post(
            "a",
            at(hours=23),
            likes=10,
            followers=100,
            hashtags=["#Sun", "sun", ""],
            mentions=["@Bo", "bo"],
        ),
        make_curated_post(
            "b",
            at(days=1),
            likes=6,
            followers=100,
            hashtags=["sun", "sea"],
            mentions=["ana", "bo"],
        ),
        make_curated_post(
            "c", at(days=1), user_id="", hashtags=["sea"], content="#tag Été, été go"
        ),
        make_curated_post(
            "d",
            at(days=2),
            **PHOTO_FIELDS,
            likes=20,
            hashtags=["sun"],
            reach=1,
            impressions=4,
        ),
        make_curated_post("e", at(days=14), **PHOTO_FIELDS, likes=5),
        make_curated_post(
            "f",
            at(days=7),
            user_id="bo",
            likes=1,
            impressions=2,
            hashtags=["sea"],
            mentions=["ana", "cy"],
        ),
    ],
    "raw_posts": [
        *[
            make_raw_post(
                "1",
                **REPOST_FIELDS,
                idioma=" EN",
                likes=0,
                coordenadas={"lat": -0.5, "lon": 180},
                hashtags=["#B"],
            )
        ]
        * 2,
        make_raw_post(
            "2",
            **REPOST_FIELDS,
            usuario="@Ana",
            verificado=True,
            idioma="en",
            texto="el gato de la casa",
            likes=-3,
        ),
        make_raw_post(
            "2",
            usuario="@Ana",
            coordenadas={"lat": -1, "lon": 180},
            hashtags=[" a", None],
            likes=7,
        ),
        make_raw_post(
            "3",
            usuario="u/ana",
            red_social=" Reddit",
            subreddit=" Cats",
            comentarios_top=COMMENTS,
        ),
        make_raw_post(
            "3",
            usuario=None,
            red_social="",
            subreddit="cats",
            comentarios_top=[{"usuario": "cy", "karma": 4}],
        ),
        make_raw_post(
            "4",
            **REPOST_FIELDS,
            usuario="star",
            subreddit="dogs",
            coordenadas={"lat": 91, "lon": 0},
        ),
    ],
    "canonical_posts": [
        *[{"post_id": "a", "content": "ZORK z0rk *z*rk* zorks z1rk"}] * 2,
        {"post_id": "b", "content": "zork"},
        {"post_id": None, "content": "z0rk"},
    ],
    "labeled_texts": [
        (1, "zork a b c d", None, True),
        (2, "zork a", None, False),
        (3, None, None, True),
        (4, "fine", None, False),
        (5, "zork", None, None),
    ],
    "language_markers": LANGUAGE_MARKER_ROWS,
    "offensive_terms": [("Zork",), ("drök",)],
}

# Query name -> (filter applied to the result, expected rows).
EXAMPLES = {
    "report_hashtag_ranks": ("true", [("instagram", 1, 1, 1.0), ("x", 1, 2, 2.0)]),
    "top_hashtags": (
        "true",
        [
            ("instagram", "sun", 1, 1, 0.5, 1),
            ("x", "sea", 3, 2, 0.75, 1),
            ("x", "sun", 2, 1, 0.5, 2),
        ],
    ),
    "top_authors": (
        "true",
        [("ana", 1, 4, 4, "instagram", "en", 0.1025), ("bo", 2, 1, 1, "x", "en", 0.5)],
    ),
    "dashboard_totals": (
        "level IN (3, 7)",
        [
            (3, "instagram", None, None, 2, 1, 1, 0, 0.125, 0.25),
            (3, "x", None, None, 4, 2, 2, 0, 0.22, None),
            (7, None, None, None, 6, 2, 3, 0, 0.182, 0.25),
        ],
    ),
    "hashtag_weekly_movers": (
        "platform = 'x'",
        [
            ("x", day(0), "sea", 2, 1, 0, None, None),
            ("x", day(0), "sun", 2, 1, 0, None, None),
            ("x", day(7), "sea", 1, 1, 2, 1, 0),
        ],
    ),
    "hashtag_lifecycle": (
        "true",
        [
            ("sea", 3, at(days=1), at(days=7), "x", None, day(1), 1),
            ("sun", 3, at(hours=23), at(days=2), "x", at(days=2), day(0), 3),
        ],
    ),
    "geo_activity_grid": ("true", [(-1, 180, 2, "a", 1)]),
    "author_retention": (
        "weeks_later > 0",
        [(day(0), 1, 1, 0, 0.0), (day(0), 2, 1, 1, 1.0), (day(7), 1, 1, 0, 0.0)],
    ),
    "platform_author_overlap": (
        "true",
        [("instagram", "x", 1, 2, 1, 0.5, 0.125, 0.08)],
    ),
    "compare_metric_versions": (
        "true",
        [
            ("instagram", 2, 2, 2, 0.125, 0.125, 1, 1, 0),
            ("x", 4, 2, 3, 0, 0.22, 0, 0, 2),
        ],
    ),
    "posting_hour_profile": (
        "platform = 'x'",
        [
            ("x", 1, 0, 1, 0.25, 0.5, 1),
            ("x", 1, 23, 1, 0.25, 0.1, 1),
            ("x", 2, 0, 2, 0.5, 0.06, 0),
        ],
    ),
    "rolling_platform_trends": (
        "platform = 'x' AND day(event_date) IN (10, 11, 18)",
        [
            ("x", day(6), 0, 3, 0.08, None),
            ("x", day(7), 1, 3, 0.28, 2.0),
            ("x", day(14), 0, 0, None, -1.0),
        ],
    ),
    "top_posts_per_day": (
        "day(event_date) IN (5, 6)",
        [
            (day(1), "x", 1, "b", "ana", 0.06, None),
            (day(2), "instagram", 1, "d", "ana", 0.2, 0.25),
        ],
    ),
    "weekly_top_words": (
        "day(week_start) = 4",
        [
            (day(0), "en", "cat", 3, 1),
            (day(0), "en", "hat", 3, 2),
            (day(0), "en", "été", 1, 3),
        ],
    ),
    "language_agreement": ("true", [("en", "en", 1, 0.5), ("en", "es", 1, 0.5)]),
    "toxicity_threshold_review": (
        "threshold_pct IN (20, 30)",
        [(20, 1, 1, 1, 1, 0.5, 0.5), (30, 0, 1, 2, 1, 0.0, 0.0)],
    ),
    "disguised_insults": ("true", [("drök", 0, 0, 0), ("zork", 2, 2, 1)]),
    "forum_comment_summary": (
        "true",
        [("cats", 1, 2, 1, 1.5, 1), ("dogs", 1, 0, 0, None, 0)],
    ),
    "account_aliases": (
        "user_id <> 'star'",
        [("", [], [], 1, 1), ("ana", ["@Ana", "ana", "u/ana"], ["reddit", "x"], 5, 3)],
    ),
    "duplicate_id_audit": (
        "true",
        [
            ("1", 2, 1, 1, "retry"),
            ("2", 2, 2, 1, "revision"),
            ("3", 2, 2, 2, "collision"),
        ],
    ),
    "raw_counter_profile": (
        "field = 'likes' AND NOT platform <=> 'reddit'",
        [(None, "likes", 1, 0, 0, 0, None, None), ("x", "likes", 1, 1, 2, 1, -3, 7)],
    ),
    "repost_leaders": ("true", [("star", 2, 1, 1, 1)]),
    "mention_graph": (
        "true",
        [
            ("ana", "bo", 2, at(hours=23), at(days=1), True),
            ("bo", "ana", 1, at(days=7), at(days=7), True),
            ("bo", "cy", 1, at(days=7), at(days=7), False),
        ],
    ),
    "content_format_performance": (
        "true",
        [("foto", None, None, 2, 2, 0.125, 0.185, 0.25)],
    ),
    "curated_quality_checks": (
        "posts > 0",
        [
            ("blank_hashtag", 1, 1 / 6, "a"),
            ("no_author", 1, 1 / 6, "c"),
            ("no_engagement_rate", 1, 1 / 6, "c"),
        ],
    ),
    "load_delay_profile": ("true", [("instagram", 1, 2, 1.0), ("x", 1, 4, 1.0)]),
    "calibrate_trending_thresholds": (
        "platform = 'x'",
        [("x", 3, 0.01, 1.0, 0.34, 0.42, 0.46)],
    ),
}


def approx_rows(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("examples"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(spark, data_dir, name):
    condition, expected = EXAMPLES[name]
    assert collect_sorted_tuples(
        all_queries()[name](spark, data_dir).filter(condition)
    ) == approx_rows(expected)


def test_hashtag_lift_requires_five_rated_posts_and_compares_with_rest_of_platform(
    spark, tmp_path
):
    likes_and_tags = [
        (2, ["a", "b"]),
        (6, ["a", "b"]),
        (10, ["a", "b"]),
        (12, ["#A", "a", "b"]),
        (20, ["a"]),
        (4, None),
    ]
    posts = [
        make_curated_post(str(likes), likes=likes, followers=100, hashtags=tags)
        for likes, tags in likes_and_tags
    ]
    data_dir = write_tables(
        tmp_path,
        {"curated_posts": [*posts, make_curated_post("unrated", hashtags=["b"])]},
    )
    lift_df = all_queries()["hashtag_engagement_lift"](spark, data_dir)
    assert collect_sorted_tuples(lift_df) == approx_rows(
        [("x", "a", 5, 0.1, 0.04, 2.5, 0.6)]
    )
