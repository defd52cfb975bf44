"""Tests for n-gram profiles and out-of-place distances, using a reference implementation and held-out documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from postlake.llm.language_profiles import (
    identify_languages,
    filter_by_language_score,
    learn_profiles,
)
from postlake.llm.queries import document_languages, read_table
from tests.llm.corpora import DOC_SCHEMA, random_text
from tests.samples import collect_sorted_tuples

LABELLED_SCHEMA = "lang string, text string"
TRAINING_SAMPLES = [
    ("en", "the cat and the hat sat there"),
    ("de", "der könig und die königin sind schön"),
]


def reference_profile(text: str, size: int) -> list[str]:
    padded = [f" {word} " for word in text.split()]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def test_profiles_and_scores_match_reference(table):
    training_df = table(
        LABELLED_SCHEMA,
        *TRAINING_SAMPLES,
        ("en", "THAT, 42!"),
        (None, "zzz"),
        ("fr", None),
        ("es", "123"),
    )
    profiles = learn_profiles(training_df, profile_size=30)
    assert profiles == {
        "en": reference_profile(TRAINING_SAMPLES[0][1] + " that", 30),
        "de": reference_profile(TRAINING_SAMPLES[1][1], 30),
    }

    for lang, text in [("en", "that hat"), ("de", "die schönen könige und der hund")]:
        doc_profile, lang_profile = reference_profile(text, 30), profiles[lang]
        distance = sum(
            abs(rank - lang_profile.index(ngram)) if ngram in lang_profile else 30
            for rank, ngram in enumerate(doc_profile)
        )
        predictions_df = identify_languages(table(DOC_SCHEMA, (1, text)), profiles)
        assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [
            (lang, pytest.approx(1 - distance / len(doc_profile) / 30))
        ]


def test_long_text_is_not_truncated(table):
    text = random_text(1, 30_000) + " zzz" * 9000
    assert learn_profiles(table(LABELLED_SCHEMA, ("xx", text)), profile_size=5000) == {
        "xx": reference_profile(text, 5000)
    }


def test_breaks_ties_by_language_name(table):
    predictions_df = identify_languages(
        table(DOC_SCHEMA, (1, "a")), {"y": ["a"], "x": ["a"]}
    )
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [("x", 1.0)]


def test_handles_edge_case_rows(table, odd_docs):
    profiles = learn_profiles(
        odd_docs.withColumn("lang", when(col("doc_id") > 5, "xx"))
    )
    predictions = collect_sorted_tuples(
        identify_languages(odd_docs, profiles), "text", "lang_pred", "score"
    )
    assert len(predictions) == odd_docs.count()
    for text, lang, score in predictions:
        assert (
            lang == "xx" and 0 <= score <= 1
            if (text or "").strip()
            else (lang, score) == ("und", 0)
        )
    assert collect_sorted_tuples(
        filter_by_language_score(odd_docs.filter("doc_id = 7"), profiles)
    ) == collect_sorted_tuples(odd_docs.filter("doc_id = 7"))

    docs_df = table(
        DOC_SCHEMA,
        (1, random_text(50, 8)),
        (2, "12 + 34"),
        (3, "совсем другие буквы"),
        (4, None),
    )
    assert collect_sorted_tuples(
        filter_by_language_score(docs_df, profiles), "doc_id"
    ) == [(1,)]
    assert collect_sorted_tuples(filter_by_language_score(docs_df, {}), "doc_id") == [
        (1,),
        (3,),
    ]


def test_handles_empty_input_and_empty_profiles(table):
    assert learn_profiles(table(LABELLED_SCHEMA)) == {}
    assert collect_sorted_tuples(
        identify_languages(table(DOC_SCHEMA, (1, "words")), {})
    ) == [(1, "words", "und", 0.0)]
    assert identify_languages(table(DOC_SCHEMA), {"x": ["a"]}).count() == 0


def test_held_out_accuracy(spark, medium_tables):
    predictions_df = document_languages(spark, medium_tables).join(
        read_table(spark, medium_tables, "documents"), "doc_id"
    )
    is_correct = collect_sorted_tuples(
        predictions_df.filter("held_out"), col("lang") == col("lang_pred")
    )
    assert len(is_correct) > 200 and is_correct.count((True,)) > 0.95 * len(is_correct)
