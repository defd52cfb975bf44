"""Tests that compare sketch estimates with exact results at cardinalities beyond the sketches' capacity."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    floor,
    format_string,
    lit,
    pmod,
    when,
    xxhash64,
)

from postlake.analytics import sketches
from postlake.operators.columns import conform_to_schema
from postlake.schemas import CURATED
from tests.samples import day, get_physical_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def posts(spark):
    def hash_to_bucket(salt: int, num_buckets: int):
        return pmod(xxhash64("id", lit(salt)), lit(num_buckets))

    common_tag_id = floor(10_000 / (hash_to_bucket(1, 10_000) + 1))
    rare_tag_id = hash_to_bucket(2, 10**9)
    tags = array(
        format_string("#T%d", common_tag_id),
        format_string("t%d", common_tag_id),
        F.hex(rare_tag_id),
        lit(None),
    )
    df = spark.range(150_000).select(
        when(hash_to_bucket(3, 5) > 0, "x").alias("platform"),
        when(hash_to_bucket(4, 3) == 0, "hot")
        .when(hash_to_bucket(5, 50) == 0, "")
        .otherwise(F.hex(hash_to_bucket(6, 90_000)))
        .alias("user_id"),
        date_add(lit(day(0)), hash_to_bucket(7, 12).cast("int") * 3).alias(
            "event_date"
        ),
        tags.alias("hashtags"),
        hash_to_bucket(8, 100_000).alias("likes"),
        when(hash_to_bucket(9, 10) > 0, 1000).alias("followers"),
    )
    return conform_to_schema(df, CURATED)


@pytest.fixture(scope="module")
def frame(posts) -> pd.DataFrame:
    df = posts.select(
        "platform",
        "user_id",
        "event_date",
        col("hashtags")[1].alias("tag"),
        "likes",
        "followers",
    )
    return df.toArrow().to_pandas().fillna({"platform": ""})


def test_active_author_estimates_are_within_five_percent(posts, frame):
    estimates = collect_sorted_tuples(
        sketches.active_authors(sketches.daily_author_sketches(posts))
    )
    assert len(estimates) == 24
    for platform, date, count, *author_counts in estimates:
        platform_posts = frame[
            (frame.platform == (platform or "")) & (frame.user_id != "")
        ]
        age_days = (
            pd.Timestamp(date) - pd.to_datetime(platform_posts.event_date)
        ).dt.days
        assert count == (age_days == 0).sum()
        assert author_counts == [
            pytest.approx(
                platform_posts.user_id[age_days.between(0, n - 1)].nunique(), rel=0.05
            )
            for n in (1, 7, 28)
        ]


def test_quantiles_are_observed_values_within_rank_error(posts, frame):
    estimates = collect_sorted_tuples(sketches.engagement_quantiles(posts))
    assert len(estimates) == 2 * len(sketches.PERCENTILES)
    for platform, metric, pct, count, estimate in estimates:
        platform_posts = frame[frame.platform == (platform or "")]
        rates = np.sort((platform_posts.likes / platform_posts.followers).dropna())
        assert (metric, count) == ("engagement_rate", len(rates))
        assert (
            abs(np.flatnonzero(rates == estimate) + 1 - count * pct / 100).min()
            <= count / 1000
        )


def test_frequent_hashtags_finds_all_heavy_hitters(posts, frame):
    frequent_tags = (
        sketches.frequent_hashtags(posts).toPandas().fillna({"platform": ""})
    )
    for platform, platform_posts in frame.groupby("platform"):
        estimates = frequent_tags[frequent_tags.platform == platform].set_index("tag")
        counts = platform_posts.tag.value_counts()
        total_uses = 2 * len(platform_posts)
        assert set(estimates.total_uses) == {total_uses}
        assert (
            set(counts.index[counts >= total_uses / 100])
            <= set(estimates.index)
            <= set(counts.index[counts >= total_uses / 200])
        )
        assert (
            estimates.estimated_posts - counts[estimates.index]
        ).abs().max() <= total_uses / 1000


def test_author_overlap_error_is_within_five_percent_of_union_size(posts, frame):
    authored_posts = frame[frame.user_id != ""]
    authors_by_tag = {
        tag: set(authored_posts.user_id[authored_posts.tag == tag])
        for tag in authored_posts.tag.value_counts().index[:6]
    }
    estimates = collect_sorted_tuples(sketches.hashtag_author_overlap(posts, top=6))
    assert [row[:2] for row in estimates] == list(
        combinations(sorted(authors_by_tag), 2)
    )
    for tag_a, tag_b, union_size, intersection_size in estimates:
        exact = len(authors_by_tag[tag_a] | authors_by_tag[tag_b]), len(
            authors_by_tag[tag_a] & authors_by_tag[tag_b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.05 * exact[0]
        )


def test_author_overlap_does_not_broadcast_sketches(posts):
    overlap = sketches.hashtag_author_overlap(posts)
    assert len(overlap.collect()) == 50 * 49 // 2
    assert "Broadcast" not in get_physical_plan(overlap)
