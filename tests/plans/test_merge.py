from __future__ import annotations

import pytest

from postlake.operators.features import build_features
from postlake.plans.merge import as_if_one_load, merge_posts, refresh_features
from postlake.schemas import CURATED
from postlake.sources.zones import Zone, curated_zone, features_zone
from tests.failures import stopped_at
from tests.samples import (
    TERMS,
    at,
    make_curated_post,
    list_data_files,
    day,
    collect_sorted_tuples,
)

STORED_POSTS = [
    make_curated_post("edited", likes=1),
    make_curated_post("neighbour"),
    make_curated_post("moved", at(days=1), platform=None),
    make_curated_post("newer", at(days=3), user_id="bo"),
    make_curated_post("untouched", at(days=4), user_id="cy"),
]
INCOMING_POSTS = [
    make_curated_post("edited", likes=2),
    make_curated_post("moved", at(days=2)),
    make_curated_post("newer", at(days=2), likes=9),
    make_curated_post("new", at(days=3)),
]
EXPECTED_MERGED = [
    ("edited", day(0), 2),
    ("moved", day(2), None),
    ("neighbour", day(0), None),
    ("new", day(3), None),
    ("newer", day(3), None),
    ("untouched", day(4), None),
]


@pytest.fixture
def zone(spark, table, tmp_path):
    zone = curated_zone(spark, f"{tmp_path}/curated")
    zone.overwrite(table(CURATED, *STORED_POSTS))
    return zone


def test_merge_rewrites_only_changed_partitions(zone, table):
    files_before = list_data_files(zone.path)
    counts = merge_posts(zone, table(CURATED, *INCOMING_POSTS))
    assert counts == {
        "inserted": 1,
        "updated": 2,
        "ignored": 1,
        "partitions_rewritten": 3,
        "partitions_appended": 1,
    }
    assert (
        collect_sorted_tuples(
            zone.spark.read.parquet(zone.path), "post_id", "event_date", "likes"
        )
        == EXPECTED_MERGED
    )
    assert len(files_before & list_data_files(zone.path)) == 2

    files_after_merge = list_data_files(zone.path)
    merge_posts(zone, table(CURATED, *INCOMING_POSTS))
    assert list_data_files(zone.path) == files_after_merge


@pytest.mark.parametrize("step", ["_write", "empty_partitions", "append"])
def test_interrupted_merge_completes_on_retry(zone, table, step):
    with stopped_at(Zone, step):
        merge_posts(zone, table(CURATED, *INCOMING_POSTS))
    assert zone.read().count() == len(STORED_POSTS)
    merge_posts(zone, table(CURATED, *INCOMING_POSTS))
    assert (
        collect_sorted_tuples(
            zone.spark.read.parquet(zone.path), "post_id", "event_date", "likes"
        )
        == EXPECTED_MERGED
    )


def test_streaming_merge_does_not_break_ties_by_load_order(zone, table):
    assert (
        merge_posts(zone, table(CURATED, INCOMING_POSTS[0]), as_if_one_load)["ignored"]
        == 1
    )


def test_refresh_updates_features_after_merge(spark, zone, table, tmp_path):
    features = features_zone(spark, f"{tmp_path}/features")
    features.overwrite(build_features(zone.read(), TERMS))
    merge_posts(zone, table(CURATED, *INCOMING_POSTS))

    assert refresh_features(zone, features, TERMS) == {
        "partitions_rewritten": 3,
        "partitions_emptied": 1,
    }
    assert ("neighbour", 4) in collect_sorted_tuples(
        features.read(), "post_id", "total_posts_by_user"
    )
    assert refresh_features(zone, features, TERMS) == {
        "partitions_rewritten": 0,
        "partitions_emptied": 0,
    }


def test_updates_post_when_only_language_changes(spark, zone, table, tmp_path):
    features = features_zone(spark, f"{tmp_path}/features")
    features.overwrite(build_features(zone.read(), TERMS))
    merge_posts(
        zone, table(CURATED, make_curated_post("neighbour", detected_language="fr"))
    )
    refresh_features(zone, features, TERMS)
    for df in (zone.read(), features.read()):
        assert ("neighbour", "fr") in collect_sorted_tuples(
            df, "post_id", "detected_language"
        )
