"""Tests that check the graph algorithms against simple reference implementations and known results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from postlake.graph import algorithms, links
from tests.samples import collect_sorted_tuples

EDGE_SCHEMA = "source int, target int, weight int"


@pytest.fixture(autouse=True)
def small_hubs(monkeypatch):
    """Lower the hub degree threshold so that small graphs exercise edge sharding."""
    monkeypatch.setattr(links, "HUB_LINKS", 5)
    monkeypatch.setattr(links, "HUB_SHARDS", 4)


def test_page_rank_matches_power_iteration(table):
    rng, num_nodes = random.Random(1), 30
    weights = {
        (rng.randrange(20), rng.randrange(num_nodes)): rng.randint(1, 9)
        for _ in range(60)
    }
    weights |= {(0, target): 1 for target in range(1, num_nodes)}
    adjacency = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(4):
        scores = 0.15 / num_nodes + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    ranks = algorithms.page_rank(
        table(EDGE_SCHEMA, *[(*edge, weight) for edge, weight in weights.items()]),
        iterations=4,
    )
    in_degrees = Counter(target for _, target in weights)
    assert collect_sorted_tuples(ranks) == [
        (node, pytest.approx(score), in_degrees[node])
        for node, score in enumerate(scores)
    ]


def test_connected_components_handles_long_chains_and_stars(table):
    chain = random.Random(2).sample(range(100, 164), 64)
    edges = [
        *pairwise(chain),
        *((9, leaf) for leaf in range(1, 9)),
        (20, 21),
        (21, 20),
        (30, 30),
    ]
    components = algorithms.connected_components(
        table("source int, target int", *edges)
    )
    expected_groups = (range(1, 10), (20, 21), range(100, 164))
    assert collect_sorted_tuples(components) == [
        (node, min(group)) for group in expected_groups for node in group
    ]


def test_bfs_picks_nearest_source_and_breaks_ties_by_lowest_id(table):
    edges = [
        (2, 3),
        (1, 3),
        (1, 2),
        (3, 4),
        (4, 3),
        (4, 5),
        (2, 5),
        (9, 1),
        *((5, leaf) for leaf in range(10, 16)),
    ]
    distances = algorithms.multi_source_bfs(
        table("source int, target int", *edges), table("node int", (1,), (2,), (7,))
    )
    leaves = [(leaf, 2, 2) for leaf in range(10, 16)]
    assert collect_sorted_tuples(distances) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 1),
        (4, 2, 1),
        (5, 1, 2),
        (7, 0, 7),
        *leaves,
    ]


def test_label_propagation_does_not_cross_low_weight_bridge(table):
    clique_edges = [
        (a, b, 10)
        for nodes in (range(6), range(10, 14), (20, 21))
        for a, b in combinations(nodes, 2)
    ]
    labels = algorithms.propagate_labels(table(EDGE_SCHEMA, *clique_edges, (5, 10, 1)))
    assert collect_sorted_tuples(labels) == [
        (node, node // 10 * 10) for node in (*range(6), *range(10, 14), 20, 21)
    ]


def test_label_propagation_converges_on_long_chain(table):
    labels = algorithms.propagate_labels(
        table(EDGE_SCHEMA, *[(a, b, 1) for a, b in pairwise(range(16))])
    )
    assert collect_sorted_tuples(labels) == [(node, 0) for node in range(16)]


def test_bfs_does_not_revisit_nodes_through_back_edges(table):
    edges = [
        *pairwise(range(8)),
        *[(high, low) for low, high in combinations(range(8), 2)],
    ]
    distances = algorithms.multi_source_bfs(
        table("source int, target int", *edges), table("node int", (0,))
    )
    assert collect_sorted_tuples(distances) == [(node, node, 0) for node in range(8)]
