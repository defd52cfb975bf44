"""Tests for the models trained on curated posts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, when

from postlake.analytics.hashtags import explode_hashtags
from postlake.graph.themes import hashtag_themes
from postlake.learning import forecast, recommendations, segments, topics, trending
from postlake.learning.evaluation import holdout_start
from postlake.schemas import CURATED
from postlake.sources.tables import Tables
from tests.samples import at, make_curated_post, day, collect_sorted_tuples


@pytest.fixture
def posts(spark, large_tables):
    return Tables(spark, large_tables).read("curated_posts")


def test_trending_model_does_not_leak_holdout_engagement(posts, tmp_path):
    baseline_run = trending.predict_trending(posts, f"{tmp_path}/honest")
    assert baseline_run.quality["roc_auc"] > 0.72

    multiplier = when(col("event_date") >= holdout_start(posts, 14), 50).otherwise(1)
    inflated_posts = posts.withColumns(
        {name: col(name) * multiplier for name in ("likes", "saves", "reach")}
    )
    inflated_run = trending.predict_trending(inflated_posts, f"{tmp_path}/boosted")
    before, after = (
        dict(collect_sorted_tuples(run.rows, "post_id", "trend_probability"))
        for run in (baseline_run, inflated_run)
    )
    assert after == pytest.approx(before)


def test_five_segments_explain_substantial_author_variance(posts):
    authors = (
        segments.segment_authors(posts).toPandas().set_index(["user_id", "segment"])
    )
    scaled_features = (authors - authors.mean()) / authors.std()
    centroids = scaled_features.groupby("segment").mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    labels = scaled_features.index.get_level_values("segment")
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.9
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        < 0.65 * (scaled_features**2).to_numpy().sum()
    )


def test_recommendation_hit_rate_beats_popularity_baseline(posts):
    metrics = recommendations.recommend_hashtags(posts).quality
    assert metrics["hit_rate"] > metrics["popular_hit_rate"]


def test_recommends_only_training_hashtags_the_author_has_not_used(table):
    tags = [f"tag{i}" for i in range(8)]
    train_tags_by_author = {
        "all": tags,
        "most": tags[:3] + tags[5:],
        "few": ["#Tag0"],
        "none": None,
        "": ["anonymous"],
    }
    posts = [
        make_curated_post(author, user_id=author, hashtags=used_tags)
        for author, used_tags in train_tags_by_author.items()
    ]
    holdout_post = make_curated_post(
        "held out", at(days=20), user_id="few", hashtags=["tag1", "future"]
    )

    result = recommendations.recommend_hashtags(table(CURATED, *posts, holdout_post))
    assert collect_sorted_tuples(result.rows) == [
        *[("few", rank, f"tag{i}") for rank, i in enumerate((1, 2, 5, 6, 7), start=1)],
        ("most", 1, "tag3"),
        ("most", 2, "tag4"),
    ]


def test_forecast_error_is_low_for_high_volume_platforms(posts):
    errors = (
        forecast.forecast_daily_posts(posts)
        .groupBy("platform")
        .agg(
            F.sum("actual_posts"),
            F.sum(F.abs(col("actual_posts") - col("forecast_posts"))),
        )
    )
    assert (
        max(
            error / actual
            for _, actual, error in collect_sorted_tuples(errors)
            if actual >= 500
        )
        < 0.15
    )


def test_forecast_follows_weekly_seasonality_regardless_of_holdout_actuals(table):
    volumes = {days: 0 if days % 7 == 5 else 2 for days in range(28)} | {28: 9, 34: 1}
    posts = [
        make_curated_post(f"{days} {n}", at(days=days))
        for days, count in volumes.items()
        for n in range(count)
    ]
    excluded_posts = [
        make_curated_post("new", at(days=30), platform="reddit"),
        make_curated_post("nowhere", platform=None),
    ]
    assert collect_sorted_tuples(
        forecast.forecast_daily_posts(table(CURATED, *posts, *excluded_posts))
    ) == [
        ("x", day(days), volumes.get(days, 0), pytest.approx(volumes[days - 7]))
        for days in range(28, 35)
    ]


def test_topics_span_languages_and_cover_untagged_posts(table):
    vocabulary = {
        "sport": {
            "en": ["goal", "league", "keeper"],
            "es": ["golazo", "liga", "portero"],
        },
        "food": {"en": ["bread", "oven", "salt"], "es": ["harina", "horno", "aceite"]},
        "beach": {"en": ["sand", "wave", "towel"], "es": ["arena", "olas", "toalla"]},
    }
    common_words = {"en": "the nice today", "es": "los bueno hoy"}
    rng = random.Random(1)
    rows = [
        make_curated_post(
            f"{topic} {language} {i}",
            content=" ".join([common_words[language], *rng.sample(words, 2)]),
            detected_language=language,
            hashtags=[topic] if i % 4 else None,
        )
        for topic, words_by_language in vocabulary.items()
        for language, words in words_by_language.items()
        for i in range(60)
    ]
    posts = table(
        CURATED, *rows, *[make_curated_post(str(i), content="") for i in range(40)]
    )

    model = topics.learn_topics(posts, table("word string", ("The",), ("los",)))
    shares = collect_sorted_tuples(
        topics.weekly_shares(posts, model), sort_array("top_words"), "posts", "share"
    )
    assert shares == sorted(
        (sorted(words["en"] + words["es"]), 120, 0.3) for words in vocabulary.values()
    )


def test_forecast_trains_on_full_history(table):
    def get_first_forecast(early_volume: int) -> float:
        volumes = [early_volume] * 100 + [2] * 107
        posts = [
            make_curated_post(f"{days} {n}", at(days=days))
            for days, count in enumerate(volumes)
            for n in range(count)
        ]
        return collect_sorted_tuples(
            forecast.forecast_daily_posts(table(CURATED, *posts))
        )[0][-1]

    assert get_first_forecast(2) == pytest.approx(2)
    assert get_first_forecast(1) > 2.05


def test_learns_topics_without_hashtags_and_merges_small_topic_into_neighbour(table):
    vocabularies = [
        [prefix + suffix for suffix in ("ab", "ec", "id", "of")]
        for prefix in ("spor", "foo", "beac", "film", "jaz")
    ]
    rng = random.Random(1)
    texts = [
        " ".join(["the", *rng.sample(words, 3)])
        for words in vocabularies
        for _ in range(60)
    ]
    texts += ["offside referee"] * 4 + ["offside referee sporab"]
    posts = table(
        CURATED,
        *[make_curated_post(str(i), content=text) for i, text in enumerate(texts)],
    )
    model = topics.learn_topics(posts, table("word string", ("the",)), min_share=0.05)
    words_by_topic = (
        model.dropna(subset="topic")
        .groupBy("topic")
        .agg(sort_array(collect_list("word")))
    )
    actual = collect_sorted_tuples(words_by_topic.drop("topic"))
    assert actual == sorted(
        (sorted(words),)
        for words in [vocabularies[0] + ["offside", "referee"], *vocabularies[1:]]
    )


def test_topics_learned_without_hashtags_align_with_hashtag_themes(
    spark, large_tables, posts
):
    untagged_posts = posts.withColumn("hashtags", lit(None).cast("array<string>"))
    model = topics.learn_topics(
        untagged_posts, Tables(spark, large_tables).read("language_markers")
    )
    post_themes = explode_hashtags(posts, "post_id").join(
        hashtag_themes(posts).where("theme_tags > 1"), "tag"
    )
    joined_df = (
        post_themes.join(topics.assign_topics(untagged_posts, model), "post_id")
        .select("post_id", "topic", "theme")
        .distinct()
    )
    counts = joined_df.groupBy("topic", "theme").count().toPandas()
    purity = counts.groupby("topic")["count"].max().sum() / counts["count"].sum()
    baseline_purity = (
        counts.groupby("theme")["count"].sum().max() / counts["count"].sum()
    )
    assert purity > 2 * baseline_purity and 10 <= counts.topic.nunique() <= 150


def test_unconverged_trending_model_raises_and_is_not_saved(posts, tmp_path):
    with pytest.raises(RuntimeError, match="did not converge"):
        trending.predict_trending(posts, f"{tmp_path}/model", max_steps=2)
    assert not (tmp_path / "model").exists()
