from __future__ import annotations

import re

import pytest

from postlake.schemas import CURATED
from postlake.sources.evolved import read_mixed_layouts
from postlake.sources.zones import Zone, curated_zone
from tests.failures import stopped_at
from tests.samples import (
    at,
    make_curated_post,
    list_data_files,
    day,
    get_physical_plan,
    collect_sorted_tuples,
)

PLATFORM_BY_POST_ID = {"a": "x", "b": None, "c": "007", "d": "a/b=c %41+"}


@pytest.fixture
def zone(spark, table, tmp_path):
    zone = curated_zone(spark, str(tmp_path / "curated"))
    zone.overwrite(
        table(
            CURATED,
            *[
                make_curated_post(post_id, platform=platform)
                for post_id, platform in PLATFORM_BY_POST_ID.items()
            ],
        )
    )
    return zone


def test_special_partition_values_round_trip(zone):
    assert zone.is_complete()
    assert zone.read().schema == CURATED
    assert (
        dict(collect_sorted_tuples(zone.read(), "post_id", "platform"))
        == PLATFORM_BY_POST_ID
    )


def test_overwrite_rejects_type_mismatch_before_replacing_data(zone, table):
    df = table(CURATED, make_curated_post("e"))
    with pytest.raises(TypeError, match="likes"):
        zone.overwrite(df.withColumn("likes", df.likes / 2))
    assert zone.read().count() == len(PLATFORM_BY_POST_ID)


def test_partition_overwrite_preserves_files_in_other_partitions(zone, table):
    files_before = list_data_files(zone.path)
    zone.overwrite_partitions(table(CURATED, make_curated_post("e")))
    assert collect_sorted_tuples(zone.read(), "post_id") == [
        ("b",),
        ("c",),
        ("d",),
        ("e",),
    ]
    assert len(files_before & list_data_files(zone.path)) == 3


def test_partition_key_filter_prunes_partitions(zone):
    filtered_df = zone.read().filter(
        zone.is_in(["2024-03-04/", "2024-03-04/a/b=c %41+"])
    )
    assert re.search(r"PartitionFilters: \[exists", get_physical_plan(filtered_df))
    assert collect_sorted_tuples(filtered_df, "post_id") == [("b",), ("d",)]


def test_interrupted_swap_reads_consistently_and_completes_on_next_write(zone, table):
    with stopped_at(Zone, "empty_partitions"):
        zone.swap_partitions(
            ["2024-03-04/", "2024-03-05/x"],
            table(CURATED, make_curated_post("b", at(days=1))),
        )
    expected = [("a", day(0)), ("b", day(1)), ("c", day(0)), ("d", day(0))]
    assert collect_sorted_tuples(zone.read(), "post_id", "event_date") == expected

    zone.append(table(CURATED, make_curated_post("e", at(days=1))))
    direct_read_df = zone.spark.read.parquet(zone.path)
    assert collect_sorted_tuples(direct_read_df, "post_id", "event_date") == [
        *expected,
        ("e", day(1)),
    ]
    assert zone.read().count() == 5


def test_mixed_partition_layouts_are_read_as_one_table(zone, table):
    legacy_df = table(
        CURATED, make_curated_post("old", at(days=-1, hours=23), platform="", saves=1)
    ).drop("event_date", "saves")
    legacy_df.write.partitionBy("platform").parquet(zone.path, "append")
    result_df = read_mixed_layouts(zone.spark, zone.path)
    assert collect_sorted_tuples(
        result_df, "post_id", "platform", "event_date", "date_source"
    ) == [
        *[
            (post_id, platform, day(0), "path")
            for post_id, platform in PLATFORM_BY_POST_ID.items()
        ],
        ("old", None, day(-1), "timestamp"),
    ]
