"""Word frequency and language statistics for posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lower,
    trim,
)

from postlake.functions.text import extract_prose_words
from postlake.functions.times import week_start
from postlake.operators.language import with_language
from postlake.operators.lexicon import Lexicon
from postlake.operators.ranking import top_k_per_group
from postlake.operators.staging import normalize_posts


def weekly_top_words(
    posts: DataFrame, stop_words: DataFrame, top: int = 20
) -> DataFrame:
    """Return the top words by post count for each week and language, excluding those in ``stop_words.word``."""
    group_cols = ["week_start", "detected_language"]
    counts = (
        posts.select(
            week_start("event_date").alias("week_start"),
            "detected_language",
            explode(array_distinct(extract_prose_words(col("content")))).alias("word"),
        )
        .groupBy(*group_cols, "word")
        .agg(count("*").alias("posts"))
        .join(stop_words.select(lower("word").alias("word")), "word", "left_anti")
    )
    return top_k_per_group(counts, group_cols, [desc("posts"), "word"], top).select(
        *group_cols, "word", "posts", "position"
    )


def language_agreement(raw_posts: DataFrame, markers: Lexicon) -> DataFrame:
    """Compute the distribution of detected languages for each declared language, counting distinct post IDs."""
    labeled_posts = normalize_posts(
        raw_posts.dropna(subset=["id", "idioma"]), keep=["idioma"]
    )
    return (
        with_language(labeled_posts, "content_clean", markers)
        .groupBy(lower(trim("idioma")).alias("declared_language"), "detected_language")
        .agg(count_distinct("post_id").alias("posts"))
        .withColumn(
            "share",
            col("posts") / F.sum("posts").over(Window.partitionBy("declared_language")),
        )
    )
