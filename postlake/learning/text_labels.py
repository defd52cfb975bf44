"""Language and toxicity classifiers trained on human-labelled texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    exp,
    lit,
    map_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from postlake.functions.text import is_longer_than
from postlake.learning.evaluation import (
    EvaluationResult,
    binary_classification_metrics,
    evaluated,
)
from postlake.learning.naive_bayes import apply_model, cross_fit
from postlake.operators.language import MAX_UNTAGGED_LENGTH, UNKNOWN
from postlake.storage import children, materialize

TOXICITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class SavedModels:
    """Paths to the language and toxicity models. A path of ``None`` falls back to the word list."""

    language: str | None = None
    toxicity: str | None = None

    @classmethod
    def at(cls, path: str) -> SavedModels:
        """Return the paths of both models as saved by :func:`learn_models` under ``path``."""
        return cls(f"{path}/language", f"{path}/toxicity")

    def files(self, spark: SparkSession) -> list[str]:
        """List the model files. Spark generates new file names on each write, so they identify the model version."""
        return [
            f"{path}/{name}"
            for path in (self.language, self.toxicity)
            if path
            for name in children(spark, path)
        ]


def learn_models(texts: DataFrame, path: str) -> dict[str, dict[str, float | None]]:
    """Train both models, save them under ``path``, and return the holdout metrics for each."""
    models = SavedModels.at(path)
    return {
        "language": learn_language(texts, models.language).quality,
        "toxicity": learn_toxicity(texts, models.toxicity).quality,
    }


def learn_language(texts: DataFrame, model_path: str) -> EvaluationResult:
    """Train and save the language detector, returning out-of-fold ``predicted_lang`` and per-language accuracy."""
    scored = cross_fit(
        _with_length_check(texts, "content"),
        col("lang"),
        model_path,
        ["text_id", "is_telling"],
    )
    predictions = materialize(scored.select("text_id", "label", _language_prediction()))
    eval_df = predictions.filter(
        col("label").isNotNull() & (col("predicted_lang") != UNKNOWN)
    )
    accuracy = eval_df.groupBy("label").agg(
        avg((col("predicted_lang") == col("label")).cast("int"))
    )
    return evaluated(
        "language accuracy", predictions.drop("label"), dict(sorted(accuracy.collect()))
    )


def predict_language(
    df: DataFrame,
    model_path: str,
    key_col: str = "post_id",
    text_col: str = "content",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply a saved language detector, returning the unique ``key_col``, ``keep`` columns and ``predicted_lang``."""
    scored = apply_model(
        _with_length_check(df, text_col),
        model_path,
        [key_col, *keep, "is_telling"],
        text_col,
    )
    return scored.select(key_col, *keep, _language_prediction())


def learn_toxicity(texts: DataFrame, model_path: str) -> EvaluationResult:
    """Train and save the toxicity model, returning out-of-fold ``toxic_probability`` and classification metrics."""
    scored = cross_fit(texts, col("toxic").cast("string"), model_path, ["text_id"])
    predictions = materialize(
        scored.select(
            "text_id", (col("label") == "true").alias("toxic"), *_toxicity_predictions()
        )
    )
    return evaluated(
        "toxicity",
        predictions.drop("toxic"),
        binary_classification_metrics(predictions, "toxic_probability", "toxic"),
    )


def predict_toxicity(
    df: DataFrame,
    model_path: str,
    key_col: str = "post_id",
    text_col: str = "content",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply a saved toxicity model, returning the unique ``key_col``, ``keep`` columns and toxicity predictions."""
    return apply_model(df, model_path, [key_col, *keep], text_col).select(
        key_col, *keep, *_toxicity_predictions()
    )


def _with_length_check(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn(
        "is_telling", is_longer_than(col(text_col), MAX_UNTAGGED_LENGTH)
    )


def _language_prediction() -> Column:
    candidates = transform(
        map_entries("scores"),
        lambda entry: struct(-entry["value"], entry["key"].alias("lang")),
    )
    top_language = when(col("is_telling"), array_min(candidates)["lang"])
    return coalesce(top_language, lit(UNKNOWN)).alias("predicted_lang")


def _toxicity_predictions() -> list[Column]:
    toxic_score, non_toxic_score = (
        try_element_at("scores", lit(label)) for label in ("true", "false")
    )
    probability = coalesce(
        1 / (1 + exp(non_toxic_score - toxic_score)),
        toxic_score.isNotNull().cast("double"),
    )
    return [
        probability.alias("toxic_probability"),
        (probability >= TOXICITY_THRESHOLD).alias("predicted_toxic"),
    ]
