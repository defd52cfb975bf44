"""Tests for the language and toxicity models. All labelled texts and insults are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql.functions import avg, col

from postlake.learning import queries, text_labels
from postlake.schemas import LABELED_TEXTS
from postlake.sources.tables import Tables
from tests.samples import collect_sorted_tuples, values

FILLER_WORDS = ["".join(letters) for letters in product("bcdfg", "aeiou", "lmn")]


def test_language_model_accuracy_on_held_out_texts(spark, large_tables, tmp_path):
    texts_df = Tables(spark, large_tables).read_spread("labeled_texts")
    result = text_labels.learn_language(texts_df, f"{tmp_path}/model")
    predictions_df = result.rows.join(texts_df, "text_id").where(
        col("predicted_lang") != "unknown"
    )
    assert (
        values(predictions_df, avg((col("predicted_lang") == col("lang")).cast("int")))[
            0
        ]
        > 0.93
    )
    assert min(result.quality[language] for language in ("en", "es", "fr", "pt")) > 0.85
    assert result.rows.count() == texts_df.count()


def test_toxicity_model_roc_auc_on_held_out_texts(spark, large_tables, tmp_path):
    texts_df = Tables(spark, large_tables).read_spread("labeled_texts")
    assert (
        text_labels.learn_toxicity(texts_df, f"{tmp_path}/model").quality["roc_auc"]
        > 0.85
    )


def test_no_label_leakage_from_text_or_its_duplicates(table, tmp_path):
    def train_and_score(label: bool) -> dict[int, float]:
        training_samples = [
            (f"{filler} {word}", word == "zorkle")
            for filler in FILLER_WORDS
            for word in ("zorkle", "lovely")
        ]
        probe_samples = [
            ("so Z0RKLE!", None),
            (None, None),
            *[("quuxquux", label)] * 30,
        ]
        rows = [
            (text_id, text, None, toxic)
            for text_id, (text, toxic) in enumerate(probe_samples + training_samples)
        ]
        result = text_labels.learn_toxicity(
            table(LABELED_TEXTS, *rows), f"{tmp_path}/{label}"
        )
        return dict(collect_sorted_tuples(result.rows, "text_id", "toxic_probability"))

    scores_if_toxic = train_and_score(True)
    scores_if_non_toxic = train_and_score(False)
    assert scores_if_toxic[2] == pytest.approx(scores_if_non_toxic[2])
    assert scores_if_toxic[0] > 0.9
    assert all(0 <= probability <= 1 for probability in scores_if_toxic.values())


def test_saved_model_predicts_language_except_for_short_texts(table, tmp_path):
    phrases = {"en": "the weather was", "es": "cuando llueve mucho"}
    training_samples = [
        (f"{phrase} {filler}", language, None)
        for language, phrase in phrases.items()
        for filler in FILLER_WORDS
    ]
    texts_df = table(
        LABELED_TEXTS,
        *[(text_id, *row) for text_id, row in enumerate(training_samples)],
    )
    text_labels.learn_language(texts_df, f"{tmp_path}/model")

    posts_df = table(
        "post_id int, content string",
        (1, "WHAT WEATHER"),
        (2, "hoy no llueve"),
        (3, " weather "),
        (4, None),
    )
    predictions_df = text_labels.predict_language(posts_df, f"{tmp_path}/model")
    assert collect_sorted_tuples(predictions_df) == [
        (1, "en"),
        (2, "es"),
        (3, "unknown"),
        (4, "unknown"),
    ]


def test_relabelled_posts_mostly_match_stored_language(spark, medium_tables):
    relabelled = queries.relabel_curated_posts(spark, medium_tables).toPandas()
    assert len(relabelled) == Tables(spark, medium_tables).read("curated_posts").count()
    assert (relabelled.predicted_lang == relabelled.detected_language).mean() > 0.85
    assert relabelled.toxic_probability.between(0, 1).all()
