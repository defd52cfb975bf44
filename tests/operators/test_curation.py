from __future__ import annotations

from postlake.operators.curation import curate_canonical_posts, curate_posts
from postlake.operators.quality import find_discarded_rows
from postlake.schemas import CANONICAL, RAW, STAGING
from tests.samples import (
    MARKERS,
    at,
    day,
    make_raw_post,
    make_staged_post,
    collect_sorted_tuples,
)


def test_keeps_latest_valid_record_without_merging_fields(table):
    staged_df = table(
        STAGING,
        make_staged_post("a", at(), likes=1),
        make_staged_post("a", at(days=1), platform=""),
        make_staged_post("a", at(days=2), content_clean=None),
        make_staged_post("untimed", None),
    )
    curated_df = curate_posts(staged_df, MARKERS, loaded_at=at(days=9))
    columns = (
        "post_id",
        "platform",
        "likes",
        "event_date",
        "detected_language",
        "ingestion_timestamp",
    )
    assert collect_sorted_tuples(curated_df, *columns) == [
        ("a", None, None, day(1), "en", at(days=9))
    ]


def test_tie_breaking_is_independent_of_row_order(table):
    duplicates = [
        make_staged_post("a", content_clean="b"),
        make_staged_post("a", content_clean="B", likes=1),
        make_staged_post("a", content_clean="B", hashtags=["x", "a"]),
        make_staged_post("a", content_clean="B", hashtags=["x", None]),
    ]
    for rows in (duplicates, duplicates[::-1] * 3):
        curated_df = curate_posts(table(STAGING, *rows), MARKERS)
        assert collect_sorted_tuples(curated_df, "content", "likes", "hashtags") == [
            ("B", None, ["x", None])
        ]


def test_drops_canonical_post_when_latest_record_is_invalid(table):
    canonical_df = table(
        CANONICAL,
        {"post_id": "broken", "content": "fine", "timestamp": "2024-03-04"},
        {"post_id": "broken", "content": None, "timestamp": "2024-03-05"},
        {
            "post_id": "blank",
            "content": " \n",
            "timestamp": "2024-03-04",
            "platform": " X ",
            "likes": -1,
        },
        {"post_id": "blank", "content": "untimed", "timestamp": None},
    )
    curated_df = curate_canonical_posts(canonical_df, MARKERS)
    assert collect_sorted_tuples(
        curated_df, "post_id", "content_clean", "platform", "likes"
    ) == [("blank", "", "x", -1)]


def test_discarded_rows_include_duplicates_and_invalid_rows_across_splits(table):
    duplicates = [
        make_raw_post("hot", at(hours=hour % 5), likes=hour % 5) for hour in range(40)
    ]
    invalid_rows = [
        make_raw_post(None),
        make_raw_post("hot", texto="🙂"),
        make_raw_post("b", texto="ab"),
        make_raw_post("c", timestamp=None),
    ]
    discarded_df = find_discarded_rows(
        table(RAW, *duplicates, *invalid_rows, make_raw_post("single"))
    )
    assert collect_sorted_tuples(discarded_df.groupBy("reason", "likes").count()) == [
        *[("duplicate", likes, 8) for likes in range(4)],
        ("duplicate", 4, 7),
        *[
            (reason, None, 1)
            for reason in ("no_id", "no_text", "no_time", "short_text")
        ],
    ]
