from __future__ import annotations

from postlake.operators.staging import (
    ALL_NETWORK_RULES,
    normalize_loads,
    normalize_posts,
    stage_posts,
)
from postlake.schemas import RAW, STAGING
from postlake.sources.tables import Tables
from tests.samples import (
    get_physical_plan,
    make_raw_post,
    collect_sorted_tuples,
    values,
)


def test_staging_requires_id_and_min_text_length_but_not_timestamp(table):
    raw_df = table(
        RAW,
        make_raw_post("kept", texto="abc", timestamp="soon"),
        make_raw_post("kept", texto="abc", timestamp="soon"),
        make_raw_post("short", texto="ab🙂"),
        make_raw_post("blank", texto=None),
        make_raw_post(None),
    )
    assert collect_sorted_tuples(stage_posts(raw_df), "post_id", "timestamp") == [
        ("kept", None),
        ("kept", None),
    ]


def test_uses_first_available_counter_column_per_load(table):
    loads = {
        "mixed": table("id string, likes long, upvotes long", ("a", None, 9)),
        "reddit": table("id string, upvotes long", ("b", 9), ("c", -1)),
        "canonical": table("post_id string, likes string", ("d", "4"), ("e", "many")),
    }
    assert collect_sorted_tuples(
        normalize_loads(loads), "post_id", "load_name", "likes"
    ) == [
        ("a", "mixed", None),
        ("b", "reddit", 9),
        ("c", "reddit", None),
        ("d", "canonical", 4),
        ("e", "canonical", None),
    ]


def test_all_network_rules_coalesce_per_row_and_normalize_hashtags(table):
    raw_df = table(
        RAW,
        make_raw_post(
            "a",
            likes=-1,
            upvotes=9,
            comentarios=0,
            replies=2,
            hashtags=["#B", "a", "b", "", None],
        ),
    )
    assert collect_sorted_tuples(
        normalize_posts(raw_df, ALL_NETWORK_RULES), "likes", "comments", "hashtags"
    ) == [(9, 0, ["a", "b"])]


def test_missing_fields_become_typed_nulls_and_optional_flags_pass_through(table):
    posts_df = normalize_posts(table("id string, is_verified boolean", ("a", True)))
    assert posts_df.schema.simpleString() == STAGING.simpleString()
    assert values(posts_df, "is_verified") == [True]


def test_staging_cleans_each_text_once_and_does_not_shuffle(spark, small_tables):
    plan = get_physical_plan(
        stage_posts(Tables(spark, small_tables).read("raw_posts")).dropna(
            subset="content_clean"
        )
    )
    assert "Exchange" not in plan
    assert plan.count("([!?.])[!?.]+") == 1
