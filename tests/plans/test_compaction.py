from __future__ import annotations

import pytest

from postlake.plans.compaction import compact_zone, get_file_inventory
from postlake.schemas import CURATED
from postlake.sources.zones import Zone, curated_zone
from tests.failures import stopped_at
from tests.samples import make_curated_post, list_data_files, collect_sorted_tuples


@pytest.fixture
def zone(spark, table, tmp_path):
    """Create a zone with six files each in the X and null-platform partitions, and one in the Reddit partition."""
    posts = [
        make_curated_post(str(i), platform="x" if i < 60 else None, likes=i)
        for i in range(120)
    ]
    zone = curated_zone(spark, str(tmp_path))
    posts_df = table(CURATED, *posts, make_curated_post("alone", platform="reddit"))
    zone.overwrite(posts_df, lambda df: df.repartitionById(6, df.likes.cast("int")))
    return zone


def test_compacts_small_partitions_to_one_file_and_preserves_rows(zone):
    rows_before = collect_sorted_tuples(zone.read())
    files_before = list_data_files(zone.path)
    assert compact_zone(zone) == {"partitions_rewritten": 2, "files_replaced": 12}
    assert collect_sorted_tuples(get_file_inventory(zone), "files") == [(1,)] * 3
    assert collect_sorted_tuples(zone.read()) == rows_before
    assert len(files_before & list_data_files(zone.path)) == 1
    assert compact_zone(zone)["partitions_rewritten"] == 0


def test_splits_large_partition_by_target_file_size(zone):
    partition_bytes = dict(
        collect_sorted_tuples(get_file_inventory(zone), "platform", "bytes")
    )["x"]
    compact_zone(zone, target_file_bytes=partition_bytes // 3 + 1)
    assert (
        dict(collect_sorted_tuples(get_file_inventory(zone), "platform", "files"))["x"]
        == 3
    )


@pytest.mark.parametrize("step", ["_write", "empty_partitions"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(zone, step):
    rows_before = collect_sorted_tuples(zone.read())
    with stopped_at(Zone, step):
        compact_zone(zone)
    assert collect_sorted_tuples(zone.read()) == rows_before
    compact_zone(zone)
    assert collect_sorted_tuples(zone.read()) == rows_before
    assert len(list_data_files(zone.path)) == 3


def test_compacting_empty_zone_is_noop(spark, tmp_path):
    assert compact_zone(curated_zone(spark, str(tmp_path))) == {
        "partitions_rewritten": 0,
        "files_replaced": 0,
    }
