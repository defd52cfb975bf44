"""Holdout splits and model evaluation metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

log = logging.getLogger("postlake")


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and holdout metrics. Undefined metrics are ``None``."""

    rows: DataFrame
    quality: dict[str, float | None]


def evaluated(
    model_name: str, predictions: DataFrame, metrics: dict[str, float | None]
) -> EvaluationResult:
    """Log a model's holdout metrics and return them with its predictions."""
    log.info("%s, held out: %s", model_name, metrics)
    return EvaluationResult(predictions, metrics)


def holdout_start(posts: DataFrame, days: int) -> date:
    """Return the start of the ``days``-day window ending on the latest ``event_date``, or today if there are no posts."""
    (latest,) = posts.agg(F.max("event_date")).first()
    return latest - timedelta(days - 1) if latest else date.today()


def binary_classification_metrics(
    predictions: DataFrame, probability_col: str, label_col: str
) -> dict[str, float | None]:
    """Compute ROC AUC, plus precision and recall at a 0.5 threshold, over the labelled rows."""
    labelled = predictions.filter(col(label_col).isNotNull()).withColumn(
        probability_col, col(probability_col).cast("double")
    )
    predicted = col(probability_col) >= 0.5
    actual = col(label_col)
    num_examples, actual_positives, predicted_positives, true_positives = labelled.agg(
        count("*"), count_if(actual), count_if(predicted), count_if(predicted & actual)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, labelCol=label_col
    )
    has_both_classes = 0 < actual_positives < num_examples
    return {
        "examples": num_examples,
        "roc_auc": (
            evaluator.evaluate(labelled.withColumn(label_col, actual.cast("int")))
            if has_both_classes
            else None
        ),
        "precision": (
            true_positives / predicted_positives if predicted_positives else None
        ),
        "recall": true_positives / actual_positives if actual_positives else None,
    }
