"""Detect benchmark contamination in documents with a prefix-filtered set similarity join in plain DataFrame code.

Each window of a benchmark item is a set of positional shingles. A document span that contains a given
fraction of that set must include one of the set's few rarest shingles, its prefix (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Only prefixes are therefore joined to the documents'
shingles, and only the resulting candidate spans are verified. No corpus text is shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from postlake.llm.corpus import (
    KEY,
    Workspace,
    wrap_with_key,
    document_key,
    persist_to_shared_dir,
    sanitized_text,
)
from postlake.operators.columns import with_columns_evaluated_once

# Approximate size limit for each broadcast of windows. A larger benchmark is joined in blocks.
MAX_BLOCK_BYTES = 256 << 20
# Long documents are split into overlapping segments, so a row holds at most this many words plus one window.
SEGMENT_WORDS = 1024

# Every non-alphanumeric ASCII character separates words.
_SEPARATORS = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class MatchRule:
    """Criteria for flagging a document as contaminated."""

    # Number of consecutive words per window. A shorter item forms a single window.
    window_words: int = 13
    shingle_words: int = 3
    # Fraction of a window's shingles that must match by position; 1 requires an exact word-for-word match.
    min_containment: float = 1.0
    # A document is contaminated if at least one in this many words is covered by a matching window.
    words_per_hit: int = 20

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(f"not a usable rule: {self}")

    def is_contaminated(self) -> Column:
        """Return the contamination predicate over the ``n_words`` and ``n_hit`` columns."""
        return (col("n_hit") > 0) & (
            col("n_hit") * self.words_per_hit >= col("n_words")
        )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Measure how much of each document matches windows of ``benchmark``, which has ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids`` as strings, the ``hits`` as ``start``
    and ``length`` in words, and ``contaminated``. Matching is case-insensitive for ASCII letters only.

    A null text in either table has no words. An item with a null id counts toward hits but is not listed, and
    a duplicate item counts once. Every row of ``docs`` produces one output row, even if its id is null or
    duplicated. Other columns are ignored. With an empty benchmark, all documents are clean.
    """
    word_counts = docs.select(
        *document_key(),
        "doc_id",
        size(_split(sanitized_text())).cast("long").alias("n_words"),
    )
    hits = _hits_by_document(docs, benchmark, rule, max_block_bytes).drop("n_words")
    report = word_counts.join(hits, KEY, "left").select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        *[coalesce(name, array()).alias(name) for name in ("item_ids", "hits")],
    )
    return report.withColumn("contaminated", rule.is_contaminated())


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows that :func:`measure_contamination` reports as clean, with all columns unchanged."""
    contaminated = _hits_by_document(docs, benchmark, rule, MAX_BLOCK_BYTES).filter(
        rule.is_contaminated()
    )
    return (
        wrap_with_key(docs)
        .join(persist_to_shared_dir(contaminated.select(*KEY)), KEY, "left_anti")
        .select("row.*")
    )


def _hits_by_document(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, max_block_bytes: int
) -> DataFrame:
    with Workspace(docs.sparkSession, "windows") as scratch:
        row_bytes = (
            octet_length(concat_ws("", "item_id", "window")) + 16 * size("window") + 96
        )
        width = least(size("window"), lit(rule.shingle_words))
        windows, (total_bytes, widths) = scratch.save_measured(
            _benchmark_windows(benchmark, rule),
            struct(F.sum(row_bytes * _prefix_length(rule)), collect_set(width)),
        )
        shingles = _document_shingles(
            docs, rule, sorted(widths) or [rule.shingle_words]
        )
        num_blocks = math.ceil((total_bytes or 1) / max_block_bytes)
        block_id = pmod(xxhash64("item_id", "window"), lit(num_blocks))
        block_matches = [
            persist_to_shared_dir(
                _find_window_matches(shingles, windows.filter(block_id == i), rule)
            )
            for i in range(num_blocks)
        ]

    by_document = reduce(DataFrame.union, block_matches).groupBy(*KEY, "n_words")
    doc_hits = by_document.agg(
        sort_array(collect_set(struct("start", "length"))).alias("hits"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    hit_positions = flatten(
        transform(
            "hits", lambda hit: sequence(hit["start"], hit["start"] + hit["length"] - 1)
        )
    )
    return doc_hits.withColumn(
        "n_hit", size(array_distinct(hit_positions)).cast("long")
    )


def _find_window_matches(
    shingles: DataFrame, windows: DataFrame, rule: MatchRule
) -> DataFrame:
    """Find all document matches for a block of windows small enough to broadcast."""
    start = col("place") - col("offset")
    length = size("window")
    # The window must lie entirely within the segment when aligned on the shingle.
    in_bounds = (
        (length <= size("words")) & (start >= 0) & (start + length <= size("words"))
    )
    candidates = shingles.join(
        broadcast(_prefix_shingles(shingles, windows, rule)), "shingle"
    ).filter(in_bounds)
    aligned = with_columns_evaluated_once(
        candidates,
        start=col("first") + start,
        words=F.slice("words", start + 1, length),
    )
    shingle_matches = zip_with(
        _shingles(col("words"), rule),
        _shingles(col("window"), rule),
        lambda a, b: a == b,
    )
    verified = aligned.filter(
        size(array_remove(shingle_matches, False)) >= _min_overlap(rule)
    )
    return verified.select(*KEY, "n_words", "start", length.alias("length"), "item_ids")


def _prefix_shingles(
    shingles: DataFrame, windows: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return each window's rarest shingles by corpus frequency, omitting absent ones since they cannot match."""
    hashes = transform(
        _shingles(col("window"), rule), lambda shingle: xxhash64(shingle)
    )
    items = windows.groupBy("window").agg(collect_set("item_id").alias("item_ids"))
    window_shingles = (
        windows.select("window")
        .distinct()
        .select("window", posexplode(hashes).alias("offset", "shingle"))
    )
    frequencies = (
        shingles.filter(col("place") < SEGMENT_WORDS)
        .join(
            broadcast(window_shingles.select("shingle").distinct()),
            "shingle",
            "left_semi",
        )
        .groupBy("shingle")
        .agg(count("*").alias("frequency"))
    )
    shingle_struct = struct(
        zeroifnull("frequency").alias("frequency"), "shingle", "offset"
    )
    by_window = window_shingles.join(
        broadcast(persist_to_shared_dir(frequencies)), "shingle", "left"
    ).groupBy("window")
    sorted_shingles = by_window.agg(
        sort_array(collect_list(shingle_struct)).alias("members")
    ).join(items, "window")
    prefixes = sorted_shingles.select(
        "window", "item_ids", inline(F.slice("members", 1, _prefix_length(rule)))
    )
    return prefixes.filter(col("frequency") > 0)


def _benchmark_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    items = with_columns_evaluated_once(
        benchmark.select(col("item_id").cast("string"), "text"), words=_words()
    )
    starts = sequence(lit(1), greatest(size("words") - rule.window_words + 1, lit(1)))
    positions = items.filter(size("words") > 0).select(
        "item_id", "words", explode(starts).alias("start")
    )
    return positions.select(
        "item_id", F.slice("words", "start", rule.window_words).alias("window")
    ).distinct()


def _document_shingles(
    docs: DataFrame, rule: MatchRule, widths: list[int]
) -> DataFrame:
    """Return each ``shingle`` hash with its index ``place`` in the ``words`` of a segment at word offset ``first``."""
    tokenized = with_columns_evaluated_once(
        docs.select(*document_key(), "text"), words=_words()
    )
    segment_starts = sequence(lit(0), size("words"), lit(SEGMENT_WORDS))
    exploded = tokenized.select(
        *KEY,
        "words",
        size("words").alias("n_words"),
        explode(segment_starts).alias("first"),
    )
    segments = exploded.withColumn(
        "words",
        F.slice("words", col("first") + 1, SEGMENT_WORDS + rule.window_words - 1),
    )
    positions = segments.withColumn("place", explode(sequence(lit(0), size("words"))))
    hashes = [xxhash64(F.slice("words", col("place") + 1, width)) for width in widths]
    return positions.withColumn("shingle", explode(array(*hashes)))


def _words() -> Column:
    text = sanitized_text()
    is_ascii = F.length(text) == octet_length(text)
    return _split(
        when(is_ascii, lower(text)).otherwise(
            translate(text, ascii_uppercase, ascii_lowercase)
        )
    )


def _split(text: Column) -> Column:
    return array_remove(split(text, _SEPARATORS), "")


def _shingles(words: Column, rule: MatchRule) -> Column:
    starts = sequence(lit(1), _shingle_count(words, rule))
    return transform(starts, lambda start: F.slice(words, start, rule.shingle_words))


def _shingle_count(words: Column, rule: MatchRule) -> Column:
    return greatest(size(words) - rule.shingle_words + 1, lit(1))


def _min_overlap(rule: MatchRule) -> Column:
    threshold = lit(rule.min_containment).cast("decimal(10, 9)")
    return ceil(_shingle_count(col("window"), rule) * threshold).cast("int")


def _prefix_length(rule: MatchRule) -> Column:
    return _shingle_count(col("window"), rule) - _min_overlap(rule) + 1
