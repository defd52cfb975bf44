from __future__ import annotations

import pytest

from postlake.plans.publishing import summarize_recent_days, publish
from postlake.schemas import FEATURES
from postlake.sources.catalog import discover_partitions, register_zone_table
from postlake.sources.zones import features_zone
from tests.samples import day, collect_sorted_tuples


@pytest.fixture
def zone(spark, table, tmp_path):
    zone = features_zone(spark, f"{tmp_path}/it's a zone")
    engagement_rates = {"x": 0.01, "reddit": 0.25, None: None}
    posts = [
        {"event_date": day(0), "platform": platform, "engagement_rate": rate}
        for platform, rate in engagement_rates.items()
    ]
    zone.overwrite(table(FEATURES, *posts))
    return zone


def test_new_partitions_are_queryable_after_discovery(spark, table, zone):
    register_zone_table(zone, "growing")
    assert summarize_recent_days(spark, "growing").count() == 3

    zone.append(
        table(
            FEATURES,
            {"event_date": day(7), "platform": None, "user_id": "", "is_toxic": True},
        )
    )
    discover_partitions(spark, "growing")
    assert collect_sorted_tuples(summarize_recent_days(spark, "growing")) == [
        (day(7), None, 1, 0, 0, 1)
    ]


def test_rejects_table_name_registered_to_another_zone(spark, zone, tmp_path):
    register_zone_table(zone, "taken")
    with pytest.raises(ValueError, match="already names"):
        register_zone_table(features_zone(spark, str(tmp_path)), "taken")


def test_missing_zone_is_not_registered(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        register_zone_table(features_zone(spark, f"{tmp_path}/missing"), "missing")
    assert not spark.catalog.tableExists("missing")


def test_exports_single_csv_with_header_in_report_order(zone, tmp_path):
    publish(zone, "published", f"{tmp_path}/exports")
    (csv_path,) = (tmp_path / "exports/report_platform_trends").glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "platform,total_posts,avg_engagement_pct,avg_virality,trending_posts,avg_toxicity",
        "reddit,1,25.0,,0,",
        "x,1,1.0,,0,",
        ",1,,,0,",
    ]
