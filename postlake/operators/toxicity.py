"""Lexicon-based toxicity scoring: the fraction of a text's words that contain an offensive term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bround, coalesce, col, lit, size, when

from postlake.functions.text import words
from postlake.operators.columns import with_columns_evaluated_once
from postlake.operators.lexicon import Lexicon

TOXICITY_THRESHOLD = 0.1


def with_toxicity(
    df: DataFrame, text_col: str, terms: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``words``, ``offensive_words``, ``toxicity_score`` and ``is_toxic``. Null text counts as zero words.

    Most texts contain no offensive term and are ruled out in a single scan. Only texts with a match
    are tokenized, unless the caller selects the ``words`` column.
    """

    def contains_offensive_term(text: Column) -> Column:
        return array_size(terms.found_in(text)) > 0

    tokens = words(col(text_col))
    offensive_words = when(
        contains_offensive_term(col(text_col)),
        size(F.filter(tokens, contains_offensive_term)),
    ).otherwise(0)
    counted = with_columns_evaluated_once(
        terms.attach(df, text_col), offensive_words=offensive_words
    )
    match_count = col("offensive_words")
    scored = with_columns_evaluated_once(
        counted,
        _score=when(match_count > 0, bround(match_count / size(tokens), 4)).otherwise(
            0.0
        ),
    )
    return scored.select(
        *df.columns,
        coalesce(array_size(tokens), lit(0)).alias("words"),
        "offensive_words",
        col("_score").cast("float").alias("toxicity_score"),
        (col("_score") >= threshold).alias("is_toxic"),
    )
