"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams of length one to three, in descending order of frequency.
N-grams are extracted from lowercased words padded with a space on each side. A document is assigned the language
whose profile has the smallest out-of-place distance to the document's profile.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    isnotnull,
    row_number,
    sort_array,
    struct,
)

from postlake.llm.corpus import limit_batch_size, map_partitions, sanitized_text

Profiles = Mapping[str, Sequence[str]]

UNDETERMINED = "und"
# Profiles are collected to the driver and broadcast, so a label column with more distinct values is rejected.
MAX_LANGUAGES = 2000

# Bits per character when packing an n-gram into one integer.
_CHARACTER_BITS = 21
_CHARACTER_BATCH_SIZE = 1 << 16
_SPACE = ord(" ")


def learn_profiles(docs: DataFrame, profile_size: int = 800) -> dict[str, list[str]]:
    """Build an n-gram profile for each ``lang`` from the full ``text`` of all its rows.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Frequency ties
    are broken by n-gram length, then by code point. Empty input returns no profiles.
    """
    folding_broadcast = docs.sparkSession.sparkContext.broadcast(_case_folding_table())

    def count_partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for lang in batch["lang"].unique():
                text = " ".join(
                    batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                )
                grams, counts = _count_ngrams(text, folding_broadcast.value)
                yield pa.repeat(lang, len(grams)), grams, counts

    labelled_df = docs.select(col("lang").cast("string"), sanitized_text()).filter(
        isnotnull("lang")
    )
    partial_counts_df = map_partitions(
        labelled_df, count_partition_ngrams, "lang string, gram long, n long"
    )
    counts_df = partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked_df = counts_df.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    )
    sorted_grams = sort_array(collect_list(struct("rank", "gram")))["gram"]
    profiles_df = (
        ranked_df.filter(col("rank") <= profile_size).groupBy("lang").agg(sorted_grams)
    )
    profile_rows = profiles_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return {lang: list(map(_decode_ngram, grams)) for lang, grams in profile_rows}


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, replacing any existing ones. Only ``text`` is read.

    The score ranges from 0 (the profile contains none of the document's n-grams) to 1 (all their ranks match).
    Ties go to the language whose name sorts first. Text that is null or has no letters is labelled ``und`` with
    a score of 0, as is all text when there are no profiles.
    """
    prediction = _nearest_language(docs.sparkSession, profiles)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, profiles: Profiles, min_score: float = 0.1
) -> DataFrame:
    """Keep rows whose :func:`identify_languages` score exceeds ``min_score``, leaving all columns unchanged.

    This drops text that has no letters or uses a script that no profile covers. With no profiles, scoring is not
    possible, so every row whose text contains a letter is kept.
    """
    if not profiles:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        _nearest_language(docs.sparkSession, profiles)["score"] > min_score
    )


def _nearest_language(spark: SparkSession, profiles: Profiles) -> Column:
    languages = sorted(profiles)
    profile_size = max(map(len, profiles.values()), default=0)
    # The last entry is a sentinel for out-of-vocabulary n-grams and appears in no profile.
    vocab = np.array(
        [
            *sorted(
                {_encode_ngram(gram) for grams in profiles.values() for gram in grams}
            ),
            2**63 - 1,
        ]
    )
    # N-grams missing from a profile default to a rank that always incurs the maximum out-of-place penalty.
    ranks = np.full(
        (len(languages), len(vocab)),
        2 * profile_size,
        np.min_scalar_type(2 * profile_size),
    )
    for lang_ranks, lang in zip(ranks, languages):
        lang_ranks[np.searchsorted(vocab, list(map(_encode_ngram, profiles[lang])))] = (
            np.arange(len(profiles[lang]))
        )
    tables_broadcast = spark.sparkContext.broadcast(
        (_case_folding_table(), vocab, ranks)
    )

    def classify_text(text: str) -> tuple[str, float]:
        if not profile_size or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        distances = _out_of_place_distance(text, profile_size, *tables_broadcast.value)
        return languages[distances.argmin()], 1 - distances.min() / profile_size

    @arrow_udf("lang string, score double")
    def classify_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(classify_text, texts.to_pylist()),
            pa.struct({"lang": pa.string(), "score": pa.float64()}),
        )

    limit_batch_size(spark)
    return classify_batch(sanitized_text())


def _out_of_place_distance(
    text: str,
    profile_size: int,
    folding_table: np.ndarray,
    vocab: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """Return the mean out-of-place rank distance between the text's profile and each language profile."""
    grams, counts = _count_ngrams(text, folding_table)
    vocab_indices = np.searchsorted(vocab, grams)
    vocab_indices = np.where(vocab[vocab_indices] == grams, vocab_indices, -1)[
        np.argsort(-counts, kind="stable")[:profile_size]
    ]
    return np.minimum(
        np.abs(ranks[:, vocab_indices] - np.arange(len(vocab_indices))), profile_size
    ).mean(axis=1)


def _count_ngrams(
    text: str, folding_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct encoded n-grams in ascending order, and their counts."""
    padded = f" {text}  "
    chunks = (
        padded[start : start + _CHARACTER_BATCH_SIZE + 2]
        for start in range(0, len(text) + 1, _CHARACTER_BATCH_SIZE)
    )
    chunk_counts = [
        np.unique(_extract_ngrams(chunk, folding_table), return_counts=True)
        for chunk in chunks
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    grams, counts = map(np.concatenate, zip(*chunk_counts))
    grams, inverse_indices = np.unique(grams, return_inverse=True)
    return grams, np.bincount(inverse_indices, counts).astype(np.int64)


def _extract_ngrams(text: str, folding_table: np.ndarray) -> np.ndarray:
    """Return the encoded n-grams that start before the last two characters of the text."""
    code_points = folding_table[np.frombuffer(text.encode("utf-32-le"), "<u4")].astype(
        np.int64
    )
    first = code_points[:-2]
    second = code_points[1:-1]
    third = code_points[2:]
    bigrams = first << _CHARACTER_BITS | second
    trigrams = bigrams << _CHARACTER_BITS | third
    first_in_word = first != _SPACE
    second_in_word = second != _SPACE
    return np.concatenate(
        [
            first[first_in_word],
            bigrams[first_in_word | second_in_word],
            trigrams[second_in_word],
        ]
    )


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
            for c in characters
        ],
        np.int32,
    )


def _encode_ngram(gram: str) -> int:
    return sum(
        ord(character) << _CHARACTER_BITS * position
        for position, character in enumerate(reversed(gram))
    )


def _decode_ngram(gram: int) -> str:
    prefix, last_code_point = divmod(gram, 1 << _CHARACTER_BITS)
    return _decode_ngram(prefix) + chr(last_code_point) if gram else ""
