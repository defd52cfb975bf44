"""Tests for boundary conditions in the time-windowed analyses."""

from __future__ import annotations

from postlake.analytics import authors, hashtags, moderation
from postlake.graph import mentions
from postlake.schemas import CURATED
from tests.samples import TERMS, at, make_curated_post, day, collect_sorted_tuples


def test_author_history_includes_24h_boundary_and_excludes_same_timestamp(table):
    timestamps = {
        "a": at(),
        "b": at(),
        "c": at(days=1),
        "d": at(days=1, microseconds=1),
    }
    history = authors.add_author_history(
        table(
            CURATED,
            *[
                make_curated_post(post_id, timestamp)
                for post_id, timestamp in timestamps.items()
            ],
        )
    )
    assert collect_sorted_tuples(
        history,
        "post_id",
        "prior_posts",
        "prior_active_days",
        "posts_last_24h",
        "previous_timestamp",
    ) == [
        ("a", 0, 0, 0, None),
        ("b", 0, 0, 0, None),
        ("c", 2, 1, 2, at()),
        ("d", 3, 2, 1, at(days=1)),
    ]


def test_reply_must_be_strictly_later_and_within_24h(table):
    posts = table(
        CURATED,
        make_curated_post("question", mentions=["@Bo"]),
        make_curated_post("same time", user_id="bo", mentions=["ana"]),
        make_curated_post("answer 2", at(days=1), user_id="bo", mentions=["ana"]),
        make_curated_post("answer 1", at(days=1), user_id="bo", mentions=["ana"]),
        make_curated_post("too late", at(days=2, microseconds=1), mentions=["bo"]),
    )
    assert collect_sorted_tuples(mentions.reply_delays(posts).dropna()) == [
        ("question", "bo", "answer 1", 86_400)
    ]


def test_coordinated_posting_requires_three_authors_within_max_gap(table):
    message = "Buy the same thing right now"
    events = [
        ("ana", 0),
        ("bo", 10),
        ("cy", 20),
        ("ana", 30.001),
        ("bo", 31),
        ("bo", 32),
    ]
    posts = [
        make_curated_post(
            str(minute), at(minutes=minute), user_id=user_id, content=message
        )
        for user_id, minute in events
    ]
    coordinated_df = moderation.detect_coordinated_posting(table(CURATED, *posts))
    assert collect_sorted_tuples(coordinated_df) == [
        (message.lower(), at(), at(minutes=20), 3, 3, 1)
    ]


def test_watchlist_peak_window_spans_seven_calendar_days(table):
    toxic_posts = [
        make_curated_post(
            str(days), at(days=days), content="zork", mentions=["cy", "bo"]
        )
        for days in (0, 6, 7, 14)
    ]
    watchlist = moderation.watchlist(
        table(CURATED, *toxic_posts, make_curated_post("kind", mentions=["cy"])), TERMS
    )
    assert collect_sorted_tuples(watchlist) == [("ana", 5, 4, 0.8, 2, "bo")]


def test_burst_requires_at_least_three_times_prior_week_average(table):
    daily_counts = {
        ("on", 0): 14,
        ("on", 7): 6,
        ("under", 0): 15,
        ("under", 7): 6,
        ("new", 8): 5,
    }
    posts = [
        make_curated_post(f"{tag} {days} {i}", at(days=days), hashtags=[tag])
        for (tag, days), count in daily_counts.items()
        for i in range(count)
    ]
    bursts = hashtags.detect_bursts(table(CURATED, *posts)).filter("is_burst")
    assert collect_sorted_tuples(bursts, "tag", "event_date", "lift") == [
        ("new", day(8), None),
        ("on", day(7), 3.0),
    ]
