"""Exact substring deduplication: remove long word sequences that occur earlier in the corpus, using suffix automata.

The corpus is matched against itself. Running every document through every automaton would be quadratic in the
corpus size, so hashing is used first to narrow down the candidates:

1. Identical windows share a minimizer, so only passages around duplicate minimizers can contain a duplicate.
2. Each duplicate window links to a passage with an earlier occurrence. These reference passages are grouped into
   shards of bounded size.
3. Each passage is matched against the automata of the shards it links to. Automata for hot shards are broadcast.
   The reference set grows with the corpus, so the remaining shards are shuffled only to the tasks that need them.

Hashes only select candidates. The automata decide what is removed by comparing the actual words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import accumulate, groupby, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from postlake.llm.arrays import (
    HashedWords,
    as_bytes,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    rolling_hashes,
    find_true_runs,
    word_offsets,
)
from postlake.llm.corpus import (
    KEY,
    Workspace,
    arrow_schema,
    wrap_with_key,
    document_key,
    persist_to_shared_dir,
    map_batches,
    map_partitions,
    rows_of,
    sanitized_text,
)
from postlake.llm.hash_matching import match_hashes
from postlake.llm.suffix_automaton import SuffixAutomaton
from postlake.operators.joins import join_lookup

MINIMIZER_WORDS = 8
# Maximum windows per passage and passages per shard, which caps a shard at about 70,000 words.
PASSAGE_WINDOWS = 256
SHARD_PASSAGES = 256
# Broadcast limits on shard count and text size. An automaton is about ten times the size of its text.
MAX_BROADCAST_SHARDS = 1024
MAX_BROADCAST_BYTES = 2 << 20
# Target passages per salt bucket (the "lane" column). A non-broadcast shard is replicated once per bucket.
LANE_PASSAGES = 1024

_PASSAGES_SCHEMA = "key_id long, key_text long, offset long, windows long, text binary"
_SPANS_SCHEMA = "key_id long, key_text long, start int, end int"
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def duplicate_substring_report(
    docs: DataFrame,
    min_words: int = 20,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    keep_spacing: bool = True,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed`` word spans.

    A word is removed if it is part of a sequence of ``min_words`` words that also starts earlier in the input,
    either in a document with a smaller id or earlier in the same document. Words are split on ASCII whitespace.
    The remaining text keeps its spacing, and texts without duplicates are unchanged, including null and empty
    ones. If ``keep_spacing`` is false, the remaining words are joined by single spaces and null becomes empty.

    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text
    are treated as one document, and each gets its result. Other columns are ignored. Empty input returns no rows.
    """
    return _deduplicate_texts(
        docs, min_words, max_broadcast_bytes, keep_spacing
    ).select("row.doc_id", "cut.*")


def remove_duplicate_substrings(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Deduplicate ``text`` as in :func:`duplicate_substring_report`, leaving the other columns unchanged.

    Documents that have all of their words removed are dropped.
    """
    deduplicated = _deduplicate_texts(
        docs, min_words, MAX_BROADCAST_BYTES, keep_spacing=True
    )
    retained = deduplicated.filter(
        (col("cut.n_removed") == 0) | (col("cut.n_removed") < col("cut.n_words"))
    )
    return retained.select(
        col("row").withField("text", col("cut.text")).alias("row")
    ).select("row.*")


def _deduplicate_texts(
    docs: DataFrame, min_words: int, max_broadcast_bytes: int, keep_spacing: bool
) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = docs.select(*document_key(), sanitized_text())
    with Workspace(docs.sparkSession, "repeats") as workspace:
        passages = _build_candidate_passages(texts, min_words, workspace)
        spans = _find_duplicate_spans(
            passages, min_words, max_broadcast_bytes, workspace
        )
        spans_by_doc = persist_to_shared_dir(
            spans.groupBy(*KEY).agg(collect_set(array("start", "end")).alias("spans"))
        )

    result_type = pa.struct(arrow_schema(_DEDUP_RESULT_SCHEMA))

    @arrow_udf(_DEDUP_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _remove_spans, as_bytes(texts), spans.to_pylist(), repeat(keep_spacing)
            ),
            result_type,
        )

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it a second time.
    result = remove_spans_udf.asNondeterministic()(make_valid_utf8("row.text"), "spans")
    return (
        wrap_with_key(docs)
        .join(spans_by_doc, KEY, "left")
        .select("row", result.alias("cut"))
    )


def _repeated_minimizers(
    texts: DataFrame, window_size: int, workspace: Workspace
) -> DataFrame:
    """Return the positions (``places``) of minimizers that occur more than once in the corpus, grouped by ``KEY``."""
    max_offset = _max_minimizer_offset(window_size)

    def compute_minimizers(batch: pa.RecordBatch) -> tuple:
        words = HashedWords.of(batch["text"])
        hashes = rolling_hashes(words.hashes, window_size - max_offset)
        indices = _sliding_argmin(hashes, max_offset)[words.window_starts(window_size)]
        indices = indices[np.diff(indices, prepend=-1) != 0]
        positions = (indices - words.bounds[words.texts_at(indices)]).astype(np.int32)
        bounds = np.searchsorted(indices, words.bounds)
        return (
            *batch.select(KEY).columns,
            to_binary_array(hashes[indices], bounds),
            to_binary_array(positions, bounds),
        )

    def explode_minimizers(batch: pa.RecordBatch) -> tuple:
        (hashes, bounds), (positions, _) = flatten_bytes(
            batch["hashes"]
        ), flatten_bytes(batch["places"])
        keys = [np.repeat(batch[name].to_numpy(), np.diff(bounds) // 8) for name in KEY]
        return hashes.view(np.int64), *keys, positions.view(np.int32)

    def select_matched_minimizers(
        entries: np.ndarray, matched: np.ndarray, partners: np.ndarray
    ) -> tuple:
        _, *keys, positions = entries[
            np.flatnonzero(np.bincount(np.append(matched, partners)))
        ].T
        return *keys, positions.astype(np.int32)

    with Workspace(texts.sparkSession, "minimizers") as temp_workspace:
        minimizers = map_batches(
            texts,
            compute_minimizers,
            "key_id long, key_text long, hashes binary, places binary",
        )
        minimizers, hash_bytes = temp_workspace.save_measured(
            minimizers, zeroifnull(F.sum(length("hashes")))
        )
        duplicates = match_hashes(
            minimizers,
            explode_minimizers,
            hash_bytes // 8,
            select_matched_minimizers,
            "key_id long, key_text long, place int",
        )
        return workspace.save(
            duplicates.groupBy(*KEY).agg(collect_set("place").alias("places"))
        )


def _build_candidate_passages(
    texts: DataFrame, window_size: int, workspace: Workspace
) -> DataFrame:
    """Return passages that may contain a duplicate window, with a word ``offset`` and an increasing ``passage`` id."""
    with Workspace(texts.sparkSession, "passages") as temp_workspace:
        candidates = texts.join(
            _repeated_minimizers(texts, window_size, temp_workspace), KEY
        )
        passages = map_batches(
            candidates,
            lambda batch: _extract_passages(batch, window_size),
            _PASSAGES_SCHEMA,
        )
        ordered = temp_workspace.save(passages.distinct()).orderBy(*KEY, "offset")
        return workspace.save(
            ordered.withColumn("passage", monotonically_increasing_id())
        )


def _extract_passages(batch: pa.RecordBatch, window_size: int) -> tuple:
    """Extract passages covering every window around the minimizer positions (``places``) in a batch of texts."""
    data, bounds = flatten_bytes(batch["text"])
    word_starts, word_ends = word_offsets(data, bounds)
    # Index words across the whole batch, leaving a gap after each text so that no run spans two texts.
    text_offsets = np.searchsorted(word_starts, bounds) + np.arange(len(bounds))
    row_indices = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
    positions = text_offsets[row_indices] + batch["places"].flatten().to_numpy()
    span_starts = np.maximum(
        positions - _max_minimizer_offset(window_size), text_offsets[row_indices]
    )
    span_ends = np.minimum(positions + 1, text_offsets[row_indices + 1] - window_size)
    run_starts, run_ends = find_true_runs(
        _build_span_mask(span_starts, span_ends, text_offsets[-1])
    ).T

    passage_counts = -((run_starts - run_ends) // PASSAGE_WINDOWS)
    starts = np.repeat(run_starts, passage_counts) + PASSAGE_WINDOWS * concat_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    window_counts = np.minimum(
        np.repeat(run_ends, passage_counts) - starts, PASSAGE_WINDOWS
    )
    row_indices = np.searchsorted(text_offsets, starts, "right") - 1
    first_words = starts - row_indices
    byte_ranges = zip(
        word_starts[first_words].tolist(),
        word_ends[first_words + window_counts + window_size - 2].tolist(),
    )
    texts = [data[start:end].tobytes() for start, end in byte_ranges]
    return (
        *batch.select(KEY).take(row_indices).columns,
        starts - text_offsets[row_indices],
        window_counts,
        texts,
    )


def _find_duplicate_spans(
    passages: DataFrame,
    window_size: int,
    max_broadcast_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Find the maximal passage spans that also occur earlier, as word positions within their documents."""

    def hash_windows(batch: pa.RecordBatch) -> tuple:
        words = HashedWords.of(batch["text"])
        starts = words.window_starts(window_size)
        hashes = rolling_hashes(words.hashes, window_size)[starts]
        return hashes.view(np.int64), np.repeat(
            batch["passage"].to_numpy(), batch["windows"]
        )

    def link_passages(
        windows: np.ndarray, matched: np.ndarray, partners: np.ndarray
    ) -> tuple:
        return windows[matched, 1], windows[partners, 1]

    (n_windows,) = passages.select(zeroifnull(F.sum("windows"))).first()
    texts = passages.select("passage", "windows", "text")
    links = workspace.save(
        match_hashes(
            texts, hash_windows, n_windows, link_passages, "passage long, source long"
        ).distinct()
    )
    links = links.withColumn("shard", expr(f"source div {SHARD_PASSAGES}"))

    sources = links.select(col("source").alias("passage"), "shard").distinct()
    reference = workspace.save(
        passages.join(sources, "passage").select("shard", "passage", "text")
    )
    assignments = links.select("passage", "shard").distinct()
    shard_sizes = reference.groupBy("shard").agg(F.sum(length("text")).alias("bytes"))
    shard_stats = (
        assignments.groupBy("shard")
        .agg(count("*").alias("visits"))
        .join(shard_sizes, "shard")
    )
    shard_stats, n_shards = workspace.save_measured(shard_stats, count("*"))

    hot_shards = _select_hot_shards(shard_stats, max_broadcast_bytes)
    is_hot = col("shard").isin(hot_shards)
    spans = _match_broadcast_shards(
        passages.join(assignments.filter(is_hot), "passage"),
        reference.filter(is_hot),
        window_size,
    )
    if len(hot_shards) == n_shards:
        return spans
    non_broadcast_dfs = [
        df.filter(~is_hot) for df in (assignments, reference, shard_stats.drop("bytes"))
    ]
    return spans.union(_match_salted_shards(passages, *non_broadcast_dfs, window_size))


def _select_hot_shards(shard_stats: DataFrame, max_bytes: int) -> list[int]:
    """Return the ids of the top shards by ``visits`` whose combined text fits within ``max_bytes``."""
    ranked = shard_stats.orderBy(desc("visits"), "shard").take(MAX_BROADCAST_SHARDS)
    return [
        row.shard
        for row, total in zip(ranked, accumulate(row.bytes for row in ranked))
        if total <= max_bytes
    ]


def _match_broadcast_shards(
    queries: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    """Match passages against automata that are built on executors and broadcast. A task unpickles each only once."""

    def build_pickled_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [cloudpickle.dumps(_build_automaton(shard))],
            }
        )

    automata_df = reference.groupBy("shard").applyInArrow(
        build_pickled_automaton, "shard long, automaton binary"
    )
    automata = reference.sparkSession.sparkContext.broadcast(
        dict(automata_df.collect())
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (query for batch in batches for query in batch.to_pylist())
        for shard, shard_queries in groupby(rows, lambda query: query["shard"]):
            automaton = pickle.loads(automata.value[shard])
            while chunk := list(islice(shard_queries, LANE_PASSAGES)):
                yield zip(*_find_matching_spans(automaton, chunk, min_words))

    return map_partitions(
        queries.sortWithinPartitions("shard"), match_partition, _SPANS_SCHEMA
    )


def _match_salted_shards(
    passages: DataFrame,
    assignments: DataFrame,
    reference: DataFrame,
    shard_stats: DataFrame,
    min_words: int,
) -> DataFrame:
    """Match passages by cogrouping them with their shards, salting heavily queried shards across several tasks."""
    schema = arrow_schema(_SPANS_SCHEMA)
    n_salts = ceil(col("visits") / LANE_PASSAGES)
    assignments = join_lookup(
        assignments, shard_stats, ["shard"], weight="visits", spread_by=["passage"]
    )
    queries = passages.join(
        assignments.withColumn("lane", pmod(xxhash64("passage"), n_salts)), "passage"
    )
    replicas = reference.join(shard_stats, "shard").withColumn(
        "lane", explode(sequence(lit(0), n_salts - 1))
    )

    def match_group(shard_queries: pa.Table, shard: pa.Table) -> pa.Table:
        spans = _find_matching_spans(
            _build_automaton(shard), shard_queries.to_pylist(), min_words
        )
        return pa.Table.from_struct_array(pa.array(spans, pa.struct(schema)))

    return (
        queries.groupBy("shard", "lane")
        .cogroup(replicas.groupBy("shard", "lane"))
        .applyInArrow(match_group, _SPANS_SCHEMA)
    )


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton(
        (passage_id, text.split())
        for passage_id, text in rows_of(shard.select(["passage", "text"]))
    )


def _find_matching_spans(
    automaton: SuffixAutomaton, queries: Iterator[dict], min_words: int
) -> list[tuple]:
    return [
        (
            query["key_id"],
            query["key_text"],
            query["offset"] + start,
            query["offset"] + end,
        )
        for query in queries
        for start, end in automaton.maximal_matches(
            query["passage"], query["text"].split(), min_words
        )
    ]


def _max_minimizer_offset(window_size: int) -> int:
    """Return the maximum offset of a minimizer from the start of its window, in words."""
    return max(window_size - MINIMIZER_WORDS, 0)


def _sliding_argmin(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``reach + 1`` hashes, taking the leftmost on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 0
    while covered < reach:
        step = min(covered + 1, reach - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _build_span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_spans(
    text: bytes | None, spans: list[list[int]] | None, keep_spacing: bool
) -> tuple:
    if not spans:
        words = (text or b"").split()
        return text if keep_spacing else b" ".join(words), len(words), 0, []
    starts = np.append(word_offsets(np.frombuffer(text, np.uint8), [0])[0], len(text))
    is_removed = _build_span_mask(*np.array(spans).T, len(starts) - 1)
    removed_spans = find_true_runs(is_removed)
    retained_ranges = np.concatenate(
        [[0], starts[removed_spans.ravel()], [len(text)]]
    ).reshape(-1, 2)
    remaining = b"".join(text[start:end] for start, end in retained_ranges.tolist())
    if not keep_spacing:
        remaining = b" ".join(remaining.split())
    return (
        remaining.rstrip() if is_removed[-1] else remaining,
        len(is_removed),
        int(is_removed.sum()),
        list(map(tuple, removed_spans.tolist())),
    )
