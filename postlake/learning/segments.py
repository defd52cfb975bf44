"""Behavioural segmentation of authors."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, count, count_if, lit, log

from postlake.functions.metrics import is_trending
from postlake.functions.names import has_author
from postlake.storage import materialize


def segment_authors(
    posts: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each author's features (log post count; hashtag, mention and trending rates) and k-means ``segment``."""
    features = {
        "log_posts": log(count("*")),
        "tagged_share": count_if(array_size("hashtags") > 0) / count("*"),
        "mention_share": count_if(array_size("mentions") > 0) / count("*"),
        "trending_share": count_if(is_trending()) / count("*"),
    }
    authors = materialize(
        posts.filter(has_author())
        .groupBy("user_id")
        .agg(*[c.alias(name) for name, c in features.items()])
    )
    if authors.isEmpty():
        return authors.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(authors)
        .transform(authors)
        .select(*authors.columns, "segment")
    )
