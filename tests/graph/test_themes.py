from __future__ import annotations

from itertools import combinations

from postlake.graph import themes
from postlake.schemas import CURATED
from tests.samples import make_curated_post, day, collect_sorted_tuples

THEMES = {
    "gol": ["gol", "liga", "copa"],
    "pan": ["pan", "sal", "horno"],
    "sol": ["sol", "mar", "playa"],
}


def test_detects_themes_when_all_tagged_posts_share_a_hashtag(table):
    tag_lists = [
        [*pair, "#viral"] for tags in THEMES.values() for pair in combinations(tags, 2)
    ] * 6
    tag_lists += (
        [[theme, "viral"] for theme in THEMES]
        + [["alone", "viral", None]] * 22
        + [None]
    )
    posts = table(
        CURATED,
        *[make_curated_post(str(i), hashtags=tags) for i, tags in enumerate(tag_lists)],
    )

    themes_df = themes.hashtag_themes(posts)
    expected = {tag: theme for theme, tags in THEMES.items() for tag in tags} | {
        "viral": "viral",
        "alone": "alone",
    }
    assert dict(collect_sorted_tuples(themes_df, "tag", "theme")) == expected
    assert collect_sorted_tuples(themes.weekly_trends(posts, themes_df)) == [
        ("x", day(0), theme, 19, 19 / 80) for theme in THEMES
    ]
