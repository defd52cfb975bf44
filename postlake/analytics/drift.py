"""Week-over-week drift in feature distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    isnotnull,
    isnull,
    lit,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from postlake.functions.times import week_start
from postlake.operators.columns import explode_rows
from postlake.operators.joins import join_null_safe
from postlake.operators.ranking import with_running_sums
from postlake.storage import materialize

MONITORED_FEATURES = (
    "engagement_rate",
    "virality_score",
    "hashtag_count",
    "hour_of_day",
    "toxicity_score",
)

_GROUP_KEYS = ["feature", "platform", "week_start"]


def weekly_drift(
    features: DataFrame, feature_names: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Compute drift from the previous week for each feature, platform and week with posts.

    ``distance`` is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference between the two weeks'
    empirical CDFs. It is 0 for equal distributions, 1 for disjoint ranges, and null if either week has no values.
    Nulls are counted separately, since they are the first sign that a feed has stopped sending a metric.

    The input is scanned once to build a histogram. All later steps operate on its distinct values.
    """
    unpivot_expr = explode_rows(
        *[
            {"feature": lit(name), "value": col(name).cast("double")}
            for name in feature_names
        ]
    )
    samples = features.select(
        "platform", week_start("event_date").alias("week_start"), unpivot_expr
    )
    histogram = materialize(
        samples.groupBy(*_GROUP_KEYS, "value").agg(count("*").alias("posts"))
    )

    def count_posts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("posts")).otherwise(0))

    previous_week_window = (
        Window.partitionBy("feature", "platform")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly_counts = (
        histogram.groupBy(*_GROUP_KEYS)
        .agg(
            count_posts_if(isnotnull("value")).alias("value_count"),
            count_posts_if(isnull("value")).alias("null_count"),
        )
        .withColumn(
            "previous_value_count",
            zeroifnull(F.sum("value_count").over(previous_week_window)),
        )
    )
    return join_null_safe(
        weekly_counts, _distances(histogram.dropna(subset="value")), _GROUP_KEYS, "left"
    )


def _distances(histogram: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic between consecutive weeks.

    Each value is emitted for its own week and as the baseline for the next. CDFs are compared by
    cross-multiplying integer counts to avoid rounding errors.
    """
    week = col("week_start")
    post_count = col("posts")
    zero = lit(0)
    current_and_baseline = explode_rows(
        {"week_start": week, "now": post_count, "before": zero},
        {"week_start": date_add(week, 7), "now": zero, "before": post_count},
    )
    value_counts = (
        histogram.select("feature", "platform", "value", current_and_baseline)
        .groupBy(*_GROUP_KEYS, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )

    def multiply_exact(left: str, right: str) -> Column:
        return col(left).cast("decimal(18, 0)") * col(right).cast("decimal(18, 0)")

    max_diff = F.max(
        F.abs(
            multiply_exact("now_so_far", "before_total")
            - multiply_exact("before_so_far", "now_total")
        )
    )
    denominator = F.max(multiply_exact("now_total", "before_total"))
    distance = try_divide(max_diff.cast("double"), denominator.cast("double"))
    return (
        with_running_sums(value_counts, _GROUP_KEYS, "value", ["now", "before"])
        .groupBy(*_GROUP_KEYS)
        .agg(distance.alias("distance"))
    )
