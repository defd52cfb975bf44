"""Tests that the SimHash byte index yields the same connected components as an all-pairs comparison."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from postlake.llm.simhash import (
    drop_near_duplicates,
    fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    DOC_SCHEMA,
    sort_rows,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.samples import collect_sorted_tuples


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[start : start + 3] for start in range(len(words) - 2)] or [
        words
    ] * bool(words)
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force_near_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("distance", "block_size"), [(1, 256), (3, 256), (3, 4), (7, 8)]
)
def test_connected_components_match_brute_force(table, distance, block_size):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(500):
        flipped_bits = rng.sample(
            range(64), rng.choice([1, distance, distance, distance + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(map(signed, fingerprints))
    edges = collect_sorted_tuples(
        fingerprint_edges(
            table("fingerprint long", *zip(fingerprints)), distance, block_size
        )
    )
    assert components(fingerprints, edges) == components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


def test_dense_component_does_not_emit_all_pairs(table):
    edges = collect_sorted_tuples(
        fingerprint_edges(table("fingerprint long", *zip(range(1024))), 3).distinct()
    )
    assert len(set(components(range(1024), edges).values())) == 1
    assert len(edges) < len(brute_force_near_pairs(range(1024), 3)) / 10


def test_groups_edge_case_rows_and_transitive_near_duplicates(table):
    words = random_text(7, 900).split()
    docs = edge_case_documents() + [
        (200 - step, " ".join(words[3 * step : 3 * step + 600]).upper())
        for step in range(60)
    ]
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    groups = components(fingerprints, brute_force_near_pairs(set(fingerprints), 3))
    min_doc_ids = {
        fp: min(
            doc_id
            for (doc_id, _), doc_fp in zip(docs, fingerprints)
            if doc_id is not None and doc_fp in groups[fp]
        )
        for fp in groups
    }
    groups_df = near_duplicate_groups(
        with_conflicting_columns(table(DOC_SCHEMA, *docs))
    )
    assert collect_sorted_tuples(groups_df) == sort_rows(
        (doc_id, doc_fp, min_doc_ids[doc_fp])
        for (doc_id, _), doc_fp in zip(docs, fingerprints)
    )
    assert max(map(len, groups.values())) > 5


def test_keeps_one_row_per_near_duplicate_group(table):
    text = random_text(1, 2000)
    schema = f"{DOC_SCHEMA}, row string"
    expected = [
        (None, "only without an id", "d"),
        (2, text + " more", "a"),
        (7, None, "e"),
    ]
    duplicates = [
        (2, text + " more", "b"),
        (2, text + " more", "a"),
        (3, text, "c"),
        (None, text, "d"),
        (8, "", "f"),
    ]
    assert (
        collect_sorted_tuples(
            drop_near_duplicates(table(schema, *duplicates, *expected))
        )
        == expected
    )


def test_handles_empty_input_and_rejects_hamming_distance_of_eight(table):
    assert near_duplicate_groups(table(DOC_SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        fingerprint_edges(table("fingerprint long"), 8)
