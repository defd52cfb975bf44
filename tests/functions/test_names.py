from __future__ import annotations

from pyspark.sql.functions import col

from postlake.functions import names
from postlake.functions.listed import filter_in_list
from tests.samples import values


def test_normalize_handle_strips_one_prefix_before_trimming(table):
    expected = {
        "@Ana ": "ana",
        "u/Ana": "ana",
        "U/Ana": "u/ana",
        " @ana": "@ana",
        "@@ana": "@ana",
        None: "",
    }
    handles = table("handle string", *[(handle,) for handle in expected])
    assert values(handles, names.normalize_handle("handle")) == list(expected.values())


def test_supplied_list_takes_precedence_over_text_even_when_empty(table):
    posts = table(
        "supplied array<string>, text string",
        ([" #B", "#b", None, ""], "#a"),
        ([], "#a"),
        (None, "#Zeta in#side #zeta #año_2.x #cafe\u0301s #"),
    )
    assert values(
        posts, names.supplied_or_extracted(col("supplied"), col("text"), "#")
    ) == [
        ["#b", "#b", None, ""],
        [],
        ["año_2", "cafe", "side", "zeta"],
    ]


def test_mention_targets_are_normalized_deduplicated_and_exclude_author(table):
    posts = table(
        "user_id string, mentions array<string>",
        ("ana", ["@Ana", "@@Bo", "bo", "@", "", None]),
    )
    assert values(posts, names.mention_targets()) == [["bo"]]


def test_filter_in_list_is_safe_from_sql_injection(table):
    special_values = [
        "it's",
        "') OR true OR ('",
        "back\\slash",
        "${env:HOME}",
        "",
        "año",
    ]
    df = table("items array<string>", ([*special_values, "other"],))
    assert values(df, filter_in_list(col("items"), special_values)) == [special_values]
    assert values(df, filter_in_list(col("items"), [])) == [[]]
