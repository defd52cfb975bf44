from __future__ import annotations

import pytest
from pyspark.sql.functions import col, length

from postlake.learning.text_labels import SavedModels, learn_models
from postlake.plans.agreement import compare_with_word_lists
from postlake.plans.queries import Sandbox, lake_refresh_with_models
from postlake.plans.refresh import Lake, refresh_lake
from postlake.schemas import CURATED, FEATURES
from postlake.sql_statements import load_statements
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    MARKERS,
    TERMS,
    make_curated_post,
    make_raw_post,
    collect_sorted_tuples,
    write_tables,
)

MODEL_COLUMNS = ["detected_language", "toxicity_score", "is_toxic"]


def test_models_only_affect_language_and_toxicity_columns(spark, odd_tables):
    result = lake_refresh_with_models(spark, odd_tables).toArrow()
    baseline = run_sql(load_statements()["lake_refresh"], odd_tables)
    assert_same_rows(
        result.drop_columns(MODEL_COLUMNS), baseline.drop_columns(MODEL_COLUMNS)
    )
    for post in result.to_pylist():
        assert post["detected_language"] in ("en", "es", "unknown")
        assert post["toxicity_score"] == pytest.approx(
            round(post["toxicity_score"], 4), abs=1e-7
        )
        assert post["is_toxic"] is (post["toxicity_score"] >= 0.5)


def test_defaults_to_unknown_language_and_non_toxic_without_labels(spark, tmp_path):
    result_df = lake_refresh_with_models(
        spark, write_tables(tmp_path, {"raw_posts": [make_raw_post("a")]})
    )
    assert collect_sorted_tuples(result_df, *MODEL_COLUMNS) == [("unknown", 0.0, False)]


def test_model_predictions_agree_with_lexicons(spark, large_tables):
    sandbox = Sandbox(spark, large_tables)
    markers = sandbox.tables.markers()
    terms = sandbox.tables.terms()
    models_path = f"{sandbox.root}/models"
    learn_models(sandbox.tables.read_spread("labeled_texts"), models_path)
    refresh_lake(
        spark,
        sandbox.land("raw_posts"),
        sandbox.root,
        markers,
        terms,
        models=SavedModels.at(models_path),
        retry_waits=(),
    )
    agreement = compare_with_word_lists(sandbox.lake, markers, terms)
    assert (
        agreement["language_agreement"] >= 0.9 and agreement["toxicity_roc_auc"] >= 0.9
    )
    is_unknown = col("detected_language") == "unknown"
    assert (
        sandbox.lake.curated.read()
        .filter(is_unknown != (length("content") <= 10))
        .isEmpty()
    )


def test_agreement_metrics_match_hand_computed_values(spark, table, tmp_path):
    # Synthetic data: post ID -> (text, stored language, stored toxicity score).
    posts = {
        "a": ("the zork and the hat", "en", 0.75),
        "b": ("the cat and the hat", "es", 0.5),
        "c": ("no marker words here", "en", 0.25),
        "d": ("hi", "unknown", 0.0),
    }
    lake = Lake.at(spark, str(tmp_path))
    curated_rows = [
        make_curated_post(post_id, content=text, detected_language=lang)
        for post_id, (text, lang, _) in posts.items()
    ]
    feature_rows = [
        {"post_id": post_id, "toxicity_score": score, "is_toxic": score >= 0.5}
        for post_id, (*_, score) in posts.items()
    ]
    lake.curated.overwrite(table(CURATED, *curated_rows))
    lake.features.overwrite(table(FEATURES, *feature_rows))
    assert compare_with_word_lists(lake, MARKERS, TERMS) == {
        "posts": 4,
        "language_agreement": 0.5,
        "toxicity_agreement": 0.75,
        "toxicity_roc_auc": 1.0,
        "toxicity_precision": 0.5,
        "toxicity_recall": 1.0,
    }
