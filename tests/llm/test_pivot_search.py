"""Tests that pivot search matches brute-force search while scoring fewer pairs on clustered vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from postlake.llm.pivot_search import (
    PivotIndex,
    PivotTable,
    choose_pivots,
    pivot_distances,
    quantize,
    top_k,
)
from tests.llm.corpora import with_conflicting_columns
from tests.samples import collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force(vectors: np.ndarray, query_id: int, k: int) -> list[tuple[int, int]]:
    scores = [
        (vec_id, int(vector @ vectors[query_id]))
        for vec_id, vector in enumerate(vectors)
        if vec_id != query_id
    ]
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))[:k]


@pytest.mark.parametrize(
    ("size", "dimensions"), [(2, 2), (3, 1), (300, 16), (2500, 8), (10**9, 3)]
)
def test_search_is_exact_with_ties_and_large_norms(size, dimensions):
    vectors = np.random.default_rng(size).integers(-size, size, (400, dimensions))
    distances = pivot_distances(vectors, choose_pivots(vectors, 8))
    pivot_table = PivotTable(np.arange(400), vectors, distances)
    for query_id in range(60):
        assert list(
            zip(
                *pivot_table.search(vectors[query_id], distances[query_id], 5, query_id)
            )
        ) == brute_force(vectors, query_id, 5)


def test_search_prunes_most_candidates_in_clustered_block():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-99, 99, (40, 32)), 50, axis=0) + rng.integers(
        -3, 3, (2000, 32)
    )
    distances = pivot_distances(vectors, choose_pivots(vectors, 32))
    pivot_table = PivotTable(np.arange(2000), vectors, distances)
    for query_id in range(0, 2000, 100):
        assert list(
            zip(
                *pivot_table.search(vectors[query_id], distances[query_id], 5, query_id)
            )
        ) == brute_force(vectors, query_id, 5)
    assert pivot_table.evaluated < 0.1 * 20 * 2000


@pytest.mark.parametrize("pivots", [1, 32])
def test_top_k_merges_results_across_query_and_vector_blocks(table, pivots):
    vectors = np.random.default_rng(1).integers(-2, 3, (120, 3))
    vectors_df = table(VECTOR_SCHEMA, *enumerate(vectors.tolist()))
    expected = [
        (q, rank, *pair)
        for q in range(0, 120, 2)
        for rank, pair in enumerate(brute_force(vectors, q, 4), 1)
    ]
    assert (
        collect_sorted_tuples(
            top_k(
                vectors_df.filter("vec_id % 2 = 0"),
                vectors_df,
                4,
                pivots,
                block_rows=25,
            )
        )
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(table):
    valid_rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 1.0]),
        (3, [0.0, 1.0, 1.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf]),
        (8, [1e30]),
        (None, [1.0]),
    ]
    vectors_df = quantize(
        with_conflicting_columns(table(EMBEDDING_SCHEMA, *valid_rows, *invalid_rows))
    )
    neighbours_df = top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5)
    assert collect_sorted_tuples(neighbours_df) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
        (0, 4, 3, -256),
    ]
    assert (
        top_k(vectors_df, table(VECTOR_SCHEMA), 5).count()
        == top_k(table(VECTOR_SCHEMA), vectors_df, 5).count()
        == 0
    )


def test_search_prunes_blocks_in_distant_clusters(table):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-99, 99, (16, 32)), 60, axis=0) + rng.integers(
        -3, 3, (960, 32)
    )
    vectors_df = table(VECTOR_SCHEMA, *enumerate(vectors.tolist()))
    index = PivotIndex.build(vectors_df, pivots=16, block_rows=30)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = [
        (q, rank, *pair)
        for q in range(0, 960, 20)
        for rank, pair in enumerate(brute_force(vectors, q, 5), 1)
    ]
    assert collect_sorted_tuples(index.search(queries_df, 5)) == expected
    # Of the 31 blocks besides its own, each query probes only the one holding the other half of its cluster.
    assert index.plan_visits(queries_df, 5)[1].count() == queries_df.count()
