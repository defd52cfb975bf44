"""Tests for account erasure. All accounts and posts are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postlake.operators.features import build_features
from postlake.plans import erasure
from postlake.plans.erasure import erase_accounts
from postlake.plans.merge import merge_posts
from postlake.plans.refresh import Lake
from postlake.schemas import CURATED
from postlake.sources.zones import Zone
from tests.failures import stopped_at
from tests.samples import (
    TERMS,
    at,
    make_curated_post,
    list_data_files,
    collect_sorted_tuples,
)

POSTS = [
    make_curated_post(
        "gone 1", user_id="troll", hashtags=["#a", "#a"], mentions=["@troll"]
    ),
    make_curated_post("gone 2", at(days=1), user_id="troll", platform=None),
    make_curated_post(
        "mixed",
        hashtags=["#b"],
        mentions=["@@Troll", None, "@bo", "troll", "@bo", "@troll2"],
    ),
    make_curated_post("emptied", at(days=2), mentions=["@troll", "@lurker"]),
    make_curated_post("namesake", at(days=3), user_id="Troll"),
    make_curated_post("nameless", at(days=3), user_id="", mentions=["@"]),
]
EXPECTED_REMAINING = [
    ("emptied", [], None),
    ("mixed", [None, "@bo", "@bo", "@troll2"], 1),
    ("nameless", ["@"], None),
    ("namesake", None, None),
]


@pytest.fixture
def lake(spark, table, tmp_path):
    lake = Lake.at(spark, str(tmp_path))
    posts_df = table(CURATED, *POSTS)
    lake.curated.overwrite(posts_df)
    lake.features.overwrite(build_features(posts_df, TERMS))
    return lake


@pytest.fixture
def erase(table, tmp_path):
    accounts_df = table(
        "user_id string", ("troll",), ("troll",), ("lurker",), ("",), (None,)
    )
    return lambda **options: erase_accounts(
        str(tmp_path), accounts_df, TERMS, **options
    )


def read_remaining_posts(lake: Lake) -> list[tuple]:
    posts_df = lake.curated.read().join(lake.features.read(), "post_id", "full")
    return collect_sorted_tuples(posts_df, "post_id", "mentions", "best_hashtag_rank")


def read_authors_from_files(directory: Path) -> set[str]:
    return {
        user_id
        for file in directory.rglob("*.parquet")
        for user_id in pq.ParquetFile(file).read()["user_id"].to_pylist()
    }


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_removes_posts_and_mentions_and_recomputes_ranks(
    lake, erase, tmp_path, max_broadcast_rows
):
    files_before = list_data_files(lake.curated.path)
    counts = erase(max_broadcast_rows=max_broadcast_rows)
    assert counts == {
        "posts_removed": 2,
        "mentions_removed": 4,
        "partitions_rewritten": 3,
    }
    assert read_remaining_posts(lake) == EXPECTED_REMAINING
    assert read_authors_from_files(tmp_path) == {"ana", "Troll", ""}
    assert len(files_before & list_data_files(lake.curated.path)) == 1


def test_repeated_erasure_is_noop(lake, erase, tmp_path):
    erase()
    files_before = list_data_files(tmp_path)
    assert erase() == {
        "posts_removed": 0,
        "mentions_removed": 0,
        "partitions_rewritten": 0,
    }
    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize(
    "step",
    [(Zone, "_apply"), (Zone, "empty_partitions"), (erasure, "refresh_features")],
)
def test_interrupted_erasure_completes_on_retry(lake, erase, tmp_path, step):
    with stopped_at(*step):
        erase()
    assert "journals_to_delete" not in erase()
    assert read_remaining_posts(lake) == EXPECTED_REMAINING
    assert "troll" not in read_authors_from_files(tmp_path)


def test_reports_journal_left_by_interrupted_merge(table, lake, erase):
    with stopped_at(Zone, "_apply"):
        merge_posts(lake.curated, table(CURATED, {**POSTS[2], "likes": 1}))
    (journal_path,) = erase()["journals_to_delete"]
    assert "troll" in read_authors_from_files(Path(journal_path))
    assert read_remaining_posts(lake) == EXPECTED_REMAINING


def test_rejects_legacy_partition_layout(table, erase, tmp_path):
    table(CURATED, *POSTS).write.partitionBy("platform").parquet(f"{tmp_path}/curated")
    with pytest.raises(ValueError, match="platform alone"):
        erase()
