"""Find duplicate hashes at scale, using one shuffle of packed arrays instead of an aggregation and a join.

An entry is a row of 64-bit integers: a hash, a rank, and any fields that identify its source. Entries are
hash-partitioned into buckets, where each duplicate is matched to an entry with the same hash and equal or lower rank.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from postlake.llm.arrays import as_bytes, to_binary_array
from postlake.llm.corpus import map_partitions

# Target number of entries per bucket, and the chunk size in which a task reads them.
BUCKET_ENTRIES = 1 << 19
# A hash with more entries than this in one batch is a hot key and is salted in that batch.
HOT_ENTRIES = 8


def match_hashes(
    table: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    count: int,
    build_output: Callable[[np.ndarray, np.ndarray, np.ndarray], Sequence],
    columns: str,
) -> DataFrame:
    """Match each duplicate entry to another entry with the same hash and an equal or lower rank.

    One minimum-rank entry per hash is left unmatched. ``extract_entries`` returns a batch's entries as column arrays,
    and ``count`` estimates their total for ``table``. The table must be materialized so that a retried task sees the
    same batches. ``build_output`` receives an array of entries, the indices of its duplicates and the indices of
    their matches, and returns the output ``columns``.
    """
    num_buckets = max(math.ceil(count / BUCKET_ENTRIES), 1)

    def partition_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch_index, batch in enumerate(batches):
            salt = (
                xxhash.xxh3_64_intdigest(
                    batch_index.to_bytes(8), TaskContext.get().partitionId()
                )
                >> 1
            )
            yield _pack_buckets(
                _salt_hot_hashes(np.column_stack(extract_entries(batch)), salt),
                num_buckets,
            )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for _, bucket_rows in groupby(_unpack_buckets(batches), itemgetter(0)):
            for matches in _match_bucket(entries for _, entries in bucket_rows):
                yield build_output(*matches)

    bucketed_df = map_partitions(
        table, partition_entries, "bucket long, width int, entries binary"
    ).repartition("bucket")
    # Matches depend on payload order within a bucket, so sort to make them independent of shuffle arrival order.
    return map_partitions(
        bucketed_df.sortWithinPartitions("bucket", "entries"), match_partition, columns
    )


def _salt_hot_hashes(entries: np.ndarray, salt: int) -> np.ndarray:
    """Salt this batch's hot hashes, keeping an unsalted copy of each representative for cross-batch matching."""
    representatives = _representative_indices(entries)
    is_hot = np.bincount(representatives, minlength=len(entries)) > HOT_ENTRIES
    salted = np.concatenate([entries, entries[is_hot]])
    salted[np.flatnonzero(is_hot[representatives]), 0] ^= salt
    return salted


def _pack_buckets(
    entries: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the id, entry width and packed binary payload of each non-empty bucket."""
    width = entries.shape[1]
    bucket_ids = (entries[:, 0] >> 16) % num_buckets
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    starts = _group_starts(bucket_ids[order])
    payloads = to_binary_array(
        entries.take(order, axis=0).ravel(), np.append(starts, len(order)) * width
    )
    return bucket_ids[order[starts]], np.full(len(starts), width, np.int32), payloads


def _unpack_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for bucket, width, payload in zip(
            batch["bucket"].tolist(),
            batch["width"].tolist(),
            as_bytes(batch["entries"]),
        ):
            yield bucket, np.frombuffer(payload, np.int64).reshape(-1, width)


def _match_bucket(
    entry_arrays: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Match a bucket in chunks. Only representatives carry over, so memory scales with its distinct hash count."""
    carryover = []
    for chunk in _parts(entry_arrays):
        entries = np.concatenate(carryover + chunk)
        representatives = _representative_indices(entries)
        is_representative = representatives == np.arange(len(entries))
        carryover = [entries[is_representative]]
        yield entries, np.flatnonzero(~is_representative), representatives[
            ~is_representative
        ]


def _parts(entry_arrays: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    chunk, chunk_size = [], 0
    for entries in entry_arrays:
        if chunk_size >= BUCKET_ENTRIES:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(entries)
        chunk_size += len(entries)
    yield chunk


def _representative_indices(entries: np.ndarray) -> np.ndarray:
    """Return the index of each entry's representative: one minimum-rank entry chosen per hash."""
    order = np.argsort(np.ascontiguousarray(entries[:, 0]))
    starts = _group_starts(entries[order, 0])
    ranks = entries[order, 1]
    group_sizes = np.diff(starts, append=len(order))
    min_rank_indices = np.flatnonzero(
        ranks == np.repeat(np.minimum.reduceat(ranks, starts), group_sizes)
    )
    representatives = np.empty_like(order)
    representatives[order] = np.repeat(
        order[min_rank_indices[np.searchsorted(min_rank_indices, starts)]], group_sizes
    )
    return representatives


def _group_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=~values[:1]))
