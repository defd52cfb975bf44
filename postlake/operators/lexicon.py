"""Lexicons for matching text against labeled word lists."""

from __future__ import annotations

import hashlib
import json
from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_xor,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    lower,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from postlake.functions.exact import digest
from postlake.functions.listed import filter_in_list
from postlake.functions.text import extract_letter_runs, might_contain
from postlake.operators.joins import join_lookup

# Lexicons up to this size are inlined in the query plan; larger ones are joined.
MAX_INLINE_WORDS = 5000


class Lexicon(ABC):
    """A set of lowercase words, each with one or more ``labels``. An instance can be reused across loads."""

    labels: list[str]

    @abstractmethod
    def digest(self) -> str:
        """Return an order-independent hash of the entries."""

    @abstractmethod
    def attach(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add any helper columns that the other methods need to match against ``text_col``."""

    @abstractmethod
    def among(self, tokens: Column, label: str | None = None) -> Column:
        """Filter lowercase ``tokens`` to those in the lexicon, optionally restricted to ``label``."""

    @abstractmethod
    def found_in(self, text: Column) -> Column:
        """Tokenize ``text`` into lowercase letter runs and return those in the lexicon, including duplicates."""


class InlineLexicon(Lexicon):
    """A small lexicon of ``(word, label)`` pairs, inlined in the plan as a hash set so matching needs no shuffle."""

    def __init__(self, entries: Iterable[tuple[str, str]]):
        self._entries = set(entries)
        self.labels = sorted({label for _, label in self._entries})

    def digest(self) -> str:
        return hashlib.sha256(json.dumps(sorted(self._entries)).encode()).hexdigest()

    def attach(self, df: DataFrame, text_col: str) -> DataFrame:
        return df

    def among(self, tokens: Column, label: str | None = None) -> Column:
        return filter_in_list(
            tokens,
            sorted(
                {
                    word
                    for word, entry_label in self._entries
                    if label in (None, entry_label)
                }
            ),
        )

    def found_in(self, text: Column) -> Column:
        might_match = might_contain(text, [word for word, _ in self._entries])
        return when(might_match, self.among(extract_letter_runs(text))).otherwise(
            array()
        )


class JoinedLexicon(Lexicon):
    """A lexicon backed by a ``word``/``label`` table of any size. Each row is joined to the entries in its text."""

    def __init__(self, entries: DataFrame):
        self._entries = entries
        self.labels = sorted(
            label for (label,) in entries.select("label").distinct().collect()
        )

    def digest(self) -> str:
        return str(
            self._entries.distinct().agg(bit_xor(xxhash64("word", "label"))).first()[0]
        )

    def attach(self, df: DataFrame, text_col: str) -> DataFrame:
        keyed_df = df.withColumn("_text", digest(text_col))
        tokens_df = keyed_df.select(
            "_text",
            explode(array_distinct(extract_letter_runs(col(text_col)))).alias("word"),
        )
        entries_df = self._entries.groupBy("word").agg(
            collect_set(struct("word", "label")).alias("entries")
        )
        lookup_df = tokens_df.groupBy("word").count().join(entries_df, "word", "left")
        joined_df = join_lookup(
            tokens_df,
            lookup_df,
            ["word"],
            weight="count",
            spread_by=["_text", spark_partition_id()],
        )
        matches_df = joined_df.select("_text", explode("entries").alias("entry"))
        entries_by_text_df = (
            matches_df.unionByName(keyed_df.select("_text"), allowMissingColumns=True)
            .groupBy("_text")
            .agg(
                collect_set("entry").alias("_entries"),
                count_if(col("entry").isNull()).alias("_copies"),
            )
        )
        # Salt by input partition id, since nothing else distinguishes exact duplicate rows.
        return join_lookup(
            keyed_df,
            entries_by_text_df,
            ["_text"],
            weight="_copies",
            spread_by=[spark_partition_id()],
        )

    def among(self, tokens: Column, label: str | None = None) -> Column:
        def is_in_lexicon(token: Column) -> Column:
            if label is None:
                return array_contains("_entries.word", token)
            return array_contains(
                "_entries", struct(token.alias("word"), lit(label).alias("label"))
            )

        return F.filter(tokens, is_in_lexicon)

    def found_in(self, text: Column) -> Column:
        return self.among(extract_letter_runs(text))


# Placeholder for jobs that use a model instead of a lexicon.
EMPTY_LEXICON = InlineLexicon([])


def build_marker_lexicon(
    markers_df: DataFrame, max_inline: int = MAX_INLINE_WORDS
) -> Lexicon:
    """Build a lexicon of common words by language from the ``word`` and ``lang`` columns."""
    return _build_lexicon(
        markers_df.select("word", col("lang").alias("label")), max_inline
    )


def build_offensive_lexicon(
    terms_df: DataFrame, max_inline: int = MAX_INLINE_WORDS
) -> Lexicon:
    """Build a lexicon of offensive words from the ``term`` column."""
    return _build_lexicon(
        terms_df.select(col("term").alias("word"), lit("offensive").alias("label")),
        max_inline,
    )


def _build_lexicon(df: DataFrame, max_inline: int) -> Lexicon:
    entries_df = df.withColumn("word", lower("word")).dropna()
    head_rows = entries_df.take(max_inline + 1)
    return (
        InlineLexicon(head_rows)
        if len(head_rows) <= max_inline
        else JoinedLexicon(entries_df)
    )
