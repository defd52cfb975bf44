"""Predict at posting time whether a post will trend."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    greatest,
    lit,
    log,
    log1p,
    tanh,
    when,
)

from postlake.functions.metrics import UNIFORM_THRESHOLD
from postlake.functions.times import utc_hour
from postlake.learning.evaluation import (
    EvaluationResult,
    binary_classification_metrics,
    evaluated,
    holdout_start,
)
from postlake.operators.features import with_engagement
from postlake.operators.joins import join_lookup
from postlake.storage import materialize

# Smooth each author's history with this many pseudo-observations, all exactly at the threshold.
_PRIOR_POSTS = 2


def predict_trending(
    posts: DataFrame, model_path: str, test_days: int = 14, max_steps: int = 1000
) -> EvaluationResult:
    """Train on earlier posts and predict a ``trend_probability`` for each labelled post of the last ``test_days``.

    The logistic regression uses only features known at posting time: platform, format, audience, hour, hashtags
    and the author's history on earlier days. Engagement on test posts never leaks into a feature.
    If training does not converge within ``max_steps``, ``RuntimeError`` is raised and no model is saved.
    """
    labelled = with_engagement(posts).filter(col("is_trending").isNotNull())
    is_test = col("event_date") >= holdout_start(posts, test_days)
    features = _features()
    examples = materialize(
        _with_author_history(labelled, is_test).select(
            "post_id",
            "is_trending",
            is_test.alias("is_test"),
            *[expr.alias(name) for name, expr in features.items()],
        )
    )
    vectors = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=1 << 12
    ).transform(examples)
    train = vectors.filter(~col("is_test")).withColumn(
        "label", col("is_trending").cast("double")
    )
    test = vectors.filter("is_test")
    probability = lit(0.5)
    if train.select("label").distinct().count() == 2:
        fitted = LogisticRegression(maxIter=max_steps, regParam=0.005, tol=1e-4).fit(
            train
        )
        if fitted.summary.totalIterations >= max_steps:
            raise RuntimeError(
                f"the trending model did not converge in {max_steps} steps"
            )
        fitted.save(model_path)
        # Reload the model to drop its training summary, which Spark cannot always serialize for tasks.
        model = LogisticRegressionModel.load(model_path)
        test = model.transform(test)
        probability = vector_to_array("probability")[1]
    predictions = test.select(
        "post_id", "is_trending", probability.alias("trend_probability")
    )
    return evaluated(
        "trending",
        predictions,
        binary_classification_metrics(predictions, "trend_probability", "is_trending"),
    )


def _with_author_history(posts: DataFrame, is_test: Column) -> DataFrame:
    """Add ``record``: the smoothed mean margin over the trending threshold of the author's posts on earlier days."""
    margin = log(greatest("engagement_rate", lit(1e-4)) / UNIFORM_THRESHOLD.default)
    train_margin = when(~is_test, tanh(margin / 2))
    daily_stats = posts.groupBy("user_id", "event_date").agg(
        count("*").alias("day_posts"),
        F.sum(train_margin).alias("total"),
        count(train_margin).alias("known"),
    )
    previous_days = (
        Window.partitionBy("user_id")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mean_margin = F.sum("total").over(previous_days) / (
        F.sum("known").over(previous_days) + _PRIOR_POSTS
    )
    history = daily_stats.select(
        "user_id",
        "event_date",
        "day_posts",
        coalesce(mean_margin, lit(0.0)).alias("record"),
    )
    return join_lookup(
        posts,
        history,
        ["user_id", "event_date"],
        weight="day_posts",
        spread_by=["post_id"],
    )


def _features() -> dict[str, Column]:
    followers = greatest("followers", lit(0))
    return {
        "network": concat_ws("/", "platform", followers > 0),
        "format": col("tipo_contenido"),
        "sponsored": col("es_patrocinado"),
        "verified": col("cuenta_verificada"),
        "audience": log1p(followers),
        "audience_band": floor(log1p(followers)).cast("string"),
        "hour": utc_hour("event_timestamp").cast("string"),
        "tags": log1p(greatest(array_size("hashtags"), lit(0))),
        "record": col("record"),
        "record_by_followers": when(followers > 0, col("record")).otherwise(0.0),
    }
