"""SimHash near-duplicate detection using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance ``d`` differ in at most ``d`` bytes, so they share at least ``8 - d`` bytes
in the same positions. The index maps each (position, byte) to a posting list of fingerprints. Pairs that co-occur
in at least ``8 - d`` lists become candidates and are verified by their exact Hamming distance.

A corpus-wide posting list would hold 1/256 of all fingerprints, so the index is partitioned into cells of
fingerprints that agree on several bytes. These blocking keys are chosen so that every matching pair shares a cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from postlake.graph.algorithms import connected_components
from postlake.llm.arrays import as_bytes, concat_ranges
from postlake.llm.corpus import (
    KEY,
    Workspace,
    limit_batch_size,
    wrap_with_key,
    document_key,
    persist_to_shared_dir,
    map_partitions,
    sanitized_text,
)
from postlake.operators.joins import join_lookup

SEED = 42
# Larger cells are split into blocks of about this size, and each pair of blocks is indexed together as a tile.
FINGERPRINTS_PER_BLOCK = 256

_SHINGLE_BATCH_SIZE = 65_535
_PAIR_BATCH_SIZE = 250_000


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, which must be below 8.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.

    Null or blank text has fingerprint zero, which is matched like any other. Each input row produces one output
    row, even if its id is null or duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    fingerprints = persist_to_shared_dir(_fingerprints(docs, shingle_words))
    grouped = join_lookup(
        fingerprints,
        _component_representatives(fingerprints, max_distance),
        ["fingerprint"],
        weight="rows",
        spread_by=KEY,
    )
    return grouped.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`, with all columns unchanged.

    Ties on id are broken by a hash of the text, then by the remaining columns.
    """
    with Workspace(docs.sparkSession, "fingerprints") as workspace:
        representatives = _component_representatives(
            workspace.save(_fingerprints(docs, shingle_words)), max_distance
        )
    retained_keys = representatives.filter(col("leader") == col("first")).select(
        "leader.*"
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    rows = wrap_with_key(docs).groupBy(*KEY).agg(min_by("row", tiebreaker).alias("row"))
    return rows.join(retained_keys, KEY, "left_semi").select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bitwise majority of its shingles' XXH64 hashes, after ASCII lowercasing."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = FINGERPRINTS_PER_BLOCK
) -> DataFrame:
    """Build ``source``/``target`` edges over distinct fingerprints, with the same connectivity as all matching pairs."""
    masks = array(*[lit(mask).cast("long") for mask in _blocking_masks(max_distance)])
    members = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    members = members.withColumn("cell", col("fingerprint").bitwiseAND(col("mask")))
    cell_sizes = persist_to_shared_dir(
        members.groupBy("mask", "cell")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    with_sizes = join_lookup(
        members, cell_sizes, ["mask", "cell"], weight="size", spread_by=["fingerprint"]
    )

    num_blocks = ceil(col("size") / block_size)
    block = pmod(xxhash64("fingerprint"), num_blocks)
    other_block = col("other")
    replicated = with_sizes.filter(isnotnull("size")).withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    )
    tiles = (
        replicated.filter((block != other_block) | (num_blocks == 1))
        .groupBy(
            "mask", "cell", least(block, other_block), greatest(block, other_block)
        )
        .agg(collect_list("fingerprint").alias("members"))
    )

    def build_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            cumulative_pairs = np.cumsum(
                batch["members"].value_lengths().to_numpy().astype(np.int64) ** 2 // 2
            )
            for tile_indices in np.split(
                np.arange(len(batch)),
                np.flatnonzero(np.diff(cumulative_pairs // _PAIR_BATCH_SIZE)) + 1,
            ):
                yield _spanning_edges(
                    *_near_pairs(batch.take(tile_indices), max_distance)
                )

    return map_partitions(
        tiles.select("mask", "members"), build_edges, "source long, target long"
    )


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    limit_batch_size(docs.sparkSession)
    return docs.select(
        *document_key(),
        "doc_id",
        fingerprint_udf(sanitized_text()).alias("fingerprint"),
    )


def _component_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the row count (``rows``), ``first`` document and component representative (``leader``) per fingerprint."""
    with Workspace(fingerprints.sparkSession, "simhash") as workspace:
        first_doc = F.min(struct(*KEY, "doc_id")).alias("first")
        distinct = workspace.save(
            fingerprints.groupBy("fingerprint").agg(first_doc, count("*").alias("rows"))
        )
        components = connected_components(fingerprint_edges(distinct, max_distance))
        members = workspace.save(
            distinct.join(
                components.withColumnRenamed("node", "fingerprint"), "fingerprint"
            )
        )
        representatives = members.groupBy("component").agg(
            F.min("first").alias("leader"), count("*").alias("size")
        )
        assignments = join_lookup(
            members,
            representatives,
            ["component"],
            weight="size",
            spread_by=["fingerprint"],
        )
        all_assignments = distinct.join(
            assignments.select("fingerprint", "leader"), "fingerprint", "left"
        )
        return persist_to_shared_dir(
            all_assignments.withColumn("leader", coalesce("leader", "first"))
        )


def _blocking_masks(max_distance: int) -> list[int]:
    """Return byte masks such that any two fingerprints within ``max_distance`` agree under at least one.

    This holds because one of the two 4-byte halves contains at most half of the differing bytes.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "fingerprints must share a byte, so max_distance lies between 0 and 7"
        )
    byte_subsets = [
        subset
        for half in (range(4), range(4, 8))
        for subset in combinations(half, 4 - max_distance // 2)
    ]
    return [
        int.from_bytes(
            bytes(255 * (position in subset) for position in range(8)), signed=True
        )
        for subset in byte_subsets
    ]


def _near_pairs(
    tiles: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint pairs within each tile that pass the count filter and the Hamming distance check."""
    fingerprints = tiles["members"].flatten().to_numpy()
    tile_ids = np.repeat(np.arange(len(tiles)), tiles["members"].value_lengths())
    # All pairs in a cell share its blocking bytes, so skip indexing those unless they alone satisfy the count filter.
    masks = tiles["mask"].to_numpy()[tile_ids] * (max_distance < 7)

    cooccurrences = []
    for shift in range(0, 64, 8):
        postings = np.flatnonzero(masks >> shift & 255 == 0)
        index_keys = tile_ids[postings] << 8 | fingerprints[postings] >> shift & 255
        order = np.argsort(index_keys, kind="stable")
        postings = postings[order]
        index_keys = index_keys[order]
        next_positions = np.arange(1, len(order) + 1)
        num_following = (
            np.searchsorted(index_keys, index_keys, "right") - next_positions
        )
        cooccurrences.append(
            np.repeat(postings, num_following) * len(fingerprints)
            + postings[concat_ranges(next_positions, num_following)]
        )

    pairs, match_counts = np.unique(np.concatenate(cooccurrences), return_counts=True)
    left, right = np.divmod(pairs, len(fingerprints))
    is_candidate = (
        match_counts + np.bitwise_count(masks.view(np.uint64)[left]) // 8
        >= 8 - max_distance
    )
    left = fingerprints[left[is_candidate]]
    right = fingerprints[right[is_candidate]]
    is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return left[is_match], right[is_match]


def _spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce pairs to a spanning forest, with an edge from each fingerprint to the smallest in its component."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]
