"""Language detection by counting each language's common words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from postlake.functions.text import is_longer_than
from postlake.operators.columns import with_columns_evaluated_once
from postlake.operators.lexicon import Lexicon

UNKNOWN = "unknown"
# Texts of at most this many code points are too short for reliable language detection.
MAX_UNTAGGED_LENGTH = 10


def with_language(df: DataFrame, text_col: str, markers: Lexicon) -> DataFrame:
    """Add ``detected_language``, the language with the most marker words in the text, and its ``marker_hits``.

    Ties are broken alphabetically. Short texts and texts without markers are labeled 'unknown'.
    """
    is_long_enough = is_longer_than(col(text_col), MAX_UNTAGGED_LENGTH)
    matched_df = with_columns_evaluated_once(
        markers.attach(df, text_col),
        _markers=when(is_long_enough, markers.found_in(col(text_col))),
    )

    def score_language(language: str) -> Column:
        hits = array_size(markers.among(col("_markers"), language))
        return struct((-hits).alias("minus_hits"), lit(language).alias("language"))

    candidates = [score_language(language) for language in markers.labels or [UNKNOWN]]
    hits = coalesce(-col("_best.minus_hits"), lit(0))
    return with_columns_evaluated_once(
        matched_df, _best=array_min(array(*candidates))
    ).select(
        *df.columns,
        when(hits > 0, col("_best.language"))
        .otherwise(UNKNOWN)
        .alias("detected_language"),
        hits.alias("marker_hits"),
    )
