"""PageRank, connected components, multi-source BFS and label propagation using DataFrame joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_xor,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from postlake.graph.links import PartitionedEdges
from postlake.operators.columns import explode_rows
from postlake.operators.joins import join_lookup
from postlake.storage import ScratchDir, materialize


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` and in-degree (``in_links``) of each ``node``.

    Scores start uniform. Each iteration sets a score to ``damping`` times the node's incoming contributions
    plus a shared teleport term. Scores sum to one, so that term is derived from the total contribution,
    which handles dangling nodes at no extra cost.
    """
    with ScratchDir(edges.sparkSession, "pagerank") as scratch:
        edges = scratch.save(edges)
        nodes, num_nodes = scratch.save_measured(
            _degrees(edges), greatest(count("*"), lit(1))
        )
        out_degrees = nodes.select(
            col("node").alias("source"), "out_links", "out_weight"
        )
        transitions = join_lookup(
            edges, out_degrees, ["source"], weight="out_links", spread_by=["target"]
        ).select("source", "target", (col("weight") / col("out_weight")).alias("share"))

        contributions, score = nodes.select("node", lit(0.0).alias("received")), lit(
            1 / num_nodes
        )
        with PartitionedEdges(scratch.save(transitions)) as graph:
            for _ in range(iterations):
                messages = graph.follow(contributions, "left").groupBy(
                    col("target").alias("node")
                )
                contributions, total = scratch.save_measured(
                    messages.agg(F.sum(score * col("share")).alias("received")),
                    zeroifnull(F.sum("received")),
                )
                score = (1 - damping * total) / num_nodes + damping * zeroifnull(
                    "received"
                )
        return materialize(
            nodes.join(contributions, "node", "left").select(
                "node", score.alias("score"), "in_links"
            )
        )


def _degrees(edges: DataFrame) -> DataFrame:
    endpoints = explode_rows(
        {"node": col("source"), "sent": col("weight")},
        {"node": col("target"), "sent": lit(None)},
    )
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(
            count("sent").alias("out_links"),
            F.sum("sent").alias("out_weight"),
            count_if(col("sent").isNull()).alias("in_links"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node ID of its ``component``, ignoring edge direction.

    Implements the alternating star contraction of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a long path contracts in a logarithmic number of
    iterations.
    """
    pairs = edges.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    with ScratchDir(edges.sparkSession, "components") as scratch:
        pairs = scratch.save(pairs.filter(col("high") != col("low")).distinct())
        while True:
            pairs, large_star_changes = scratch.save_measured(
                _large_star(pairs), count_if("moved")
            )
            pairs, small_star_changes = scratch.save_measured(
                _small_star(pairs), count_if("moved")
            )
            if large_star_changes == small_star_changes == 0:
                break
        roots = pairs.select(
            col("low").alias("node"), col("low").alias("component")
        ).distinct()
        return materialize(roots.union(pairs.select("high", "low")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with the minimum of that node and its neighbours."""
    neighbours = explode_rows(
        {"low": col("high"), "near": col("low")},
        {"low": col("low"), "near": col("low")},
    )
    min_neighbours = (
        edges.select(neighbours)
        .groupBy("low")
        .agg(
            F.min("near").alias("least"),
            count_if(col("near") == col("low")).alias("links"),
        )
    )
    joined = join_lookup(
        edges, min_neighbours, ["low"], weight="links", spread_by=["high"]
    )
    changed = col("least") != col("low")
    return joined.groupBy("high", col("least").alias("low")).agg(
        bool_or(changed).alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(
        F.min("low").alias("least"), count("*").alias("links")
    )
    joined = join_lookup(
        edges, min_neighbours, ["high"], weight="links", spread_by=["low"]
    )
    changed = col("least") != col("low")
    high = when(changed, col("low")).otherwise(col("high"))
    return joined.groupBy(high.alias("high"), col("least").alias("low")).agg(
        bool_or(changed).alias("moved")
    )


def multi_source_bfs(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``origins`` with its distance in ``hops`` and its nearest ``origin``.

    Runs a breadth-first search from all origins at once, expanding only the frontier. Ties go to the smallest
    origin ID. Whenever half of the remaining unvisited nodes have been reached, their incoming edges are
    pruned, so earlier levels no longer need to be included in the anti join.
    """
    levels = ScratchDir(edges.sparkSession, "levels")
    hops = 0
    seeds = origins.select(
        "node", lit(hops).alias("hops"), col("node").alias("origin")
    ).distinct()
    frontier, frontier_size = levels.save_measured(seeds, count("*"))
    active_edges = edges.select("source", "target").distinct()
    visited = frontier.select(col("node").alias("target"))
    with ScratchDir(edges.sparkSession, "search") as scratch:
        while frontier_size:
            remaining_edges = active_edges.join(visited, "target", "left_anti")
            active_edges, num_targets = scratch.save_measured(
                remaining_edges, approx_count_distinct("target")
            )
            visited, num_visited = visited.limit(0), 0
            with PartitionedEdges(active_edges) as graph:
                while frontier_size and 2 * num_visited <= num_targets:
                    hops += 1
                    messages = graph.follow(frontier).groupBy("target")
                    candidates = messages.agg(
                        lit(hops).alias("hops"), F.min("origin").alias("origin")
                    )
                    next_frontier = candidates.join(
                        visited, "target", "left_anti"
                    ).withColumnRenamed("target", "node")
                    frontier, frontier_size = levels.save_measured(
                        next_frontier, count("*")
                    )
                    visited, num_visited = (
                        visited.union(frontier.select("node")),
                        num_visited + frontier_size,
                    )
    return levels.read_all(frontier.schema)


def propagate_labels(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a community ``label`` by label propagation on an undirected graph with integer ``weight``.

    Each node adopts the label with the highest total weight among its neighbours, until convergence. A
    self-loop weighted like the node's heaviest edge prevents two nodes from swapping labels indefinitely.
    If the labels still oscillate, the first repeated assignment is returned.
    Ties go to the smallest label, so the result is deterministic.
    """
    endpoints = (col("source"), col("target"))
    symmetric_with_loops = explode_rows(
        *[
            {"source": a, "target": b, "weight": col("weight")}
            for a in endpoints
            for b in endpoints
        ]
    )
    top_label = F.min(struct(-col("weight"), "label"))["label"]
    with ScratchDir(edges.sparkSession, "labels") as scratch:
        adjacency = scratch.save(
            edges.select(symmetric_with_loops)
            .groupBy(*endpoints)
            .agg(F.max("weight").alias("weight"))
        )
        labels = adjacency.filter(endpoints[0] == endpoints[1]).select(
            endpoints[0].alias("node"), endpoints[0].alias("label")
        )
        seen_checksums = set()
        with PartitionedEdges(adjacency) as graph:
            while True:
                label_weights = (
                    graph.follow(labels)
                    .groupBy("target", "label")
                    .agg(F.sum("weight").alias("weight"))
                )
                labels, checksum = scratch.save_measured(
                    label_weights.groupBy(col("target").alias("node")).agg(
                        top_label.alias("label")
                    ),
                    bit_xor(xxhash64("node", "label")),
                )
                if checksum in seen_checksums:
                    break
                seen_checksums.add(checksum)
        return materialize(labels)
