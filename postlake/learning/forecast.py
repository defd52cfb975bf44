"""Daily post volume forecasts per platform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from postlake.learning.evaluation import holdout_start

# Variance of the day index over two weeks. Shrinks the slope by half for a two-week history, and less for longer ones.
_SLOPE_DAMPING = 14**2 / 12


def forecast_daily_posts(
    posts: DataFrame, horizon_days: int = 7, half_life_days: float = 56
) -> DataFrame:
    """Forecast the last ``horizon_days`` days from all earlier data, returning forecasts and actuals.

    Each platform's forecast is a linear trend times a day-of-week seasonal factor. Both are fitted to its
    daily counts, with weights that decay exponentially with a half-life of ``half_life_days``. A single
    aggregation reduces the data to one row per platform and day.
    """
    start = lit(holdout_start(posts, horizon_days))
    day = col("day")
    daily_counts = (
        posts.dropna(subset="platform")
        .groupBy("platform", datediff("event_date", start).alias("day"))
        .count()
    )
    calendar = (
        daily_counts.groupBy("platform")
        .agg(F.min("day").alias("first"))
        .filter(col("first") < 0)
        .select(
            "platform", explode(sequence("first", lit(horizon_days - 1))).alias("day")
        )
    )
    platform_window = Window.partitionBy("platform")
    weekday_window = Window.partitionBy("platform", pmod(day, lit(7)))

    def weighted_mean(value: Column, window: WindowSpec = platform_window) -> Column:
        weight = when(value.isNotNull(), F.pow(2, day / half_life_days))
        return try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    history = when(day < 0, col("count"))
    adjusted = col("adjusted")
    offset = col("offset")
    slope = weighted_mean(offset * adjusted) / (
        weighted_mean(when(adjusted.isNotNull(), offset * offset)) + _SLOPE_DAMPING
    )
    return (
        calendar.join(daily_counts, ["platform", "day"], "left")
        .fillna({"count": 0})
        .withColumn(
            "factor",
            coalesce(
                try_divide(
                    weighted_mean(history, weekday_window), weighted_mean(history)
                ),
                lit(1.0),
            ),
        )
        .withColumn("adjusted", try_divide(history, col("factor")))
        .withColumn("offset", day - weighted_mean(when(adjusted.isNotNull(), day)))
        .withColumn(
            "forecast_posts",
            greatest(
                (weighted_mean(adjusted) + slope * offset) * col("factor"), lit(0.0)
            ),
        )
        .filter(day >= 0)
        .withColumn("event_date", date_add(start, day))
        .select(
            "platform",
            "event_date",
            col("count").alias("actual_posts"),
            "forecast_posts",
        )
    )
