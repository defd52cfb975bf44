"""Repost graph analysis: account rankings and distance from verified accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, when

from postlake.functions.names import normalize_handle
from postlake.graph.algorithms import multi_source_bfs
from postlake.operators.ranking import with_rank


def leaders(raw_posts: DataFrame) -> DataFrame:
    """Rank all reposted accounts by distinct repost count and count their distinct reposters."""
    counts = (
        _repost_edges(raw_posts)
        .groupBy(col("source").alias("original_user"))
        .agg(
            count_distinct("id").alias("reposts"),
            count_distinct("target").alias("reposters"),
            count_distinct(when(col("verificado"), col("target"))).alias(
                "verified_reposters"
            ),
        )
    )
    return with_rank(counts, [], "reposts", "leader_rank")


def hops_from_verified(raw_posts: DataFrame) -> DataFrame:
    """Compute the minimum number of repost hops from any verified account to each reachable account."""
    verified = (
        raw_posts.filter("verificado")
        .select(normalize_handle("usuario").alias("node"))
        .filter(col("node") != "")
    )
    return multi_source_bfs(_repost_edges(raw_posts), verified).toDF(
        "user_id", "hops", "nearest_source"
    )


def _repost_edges(raw_posts: DataFrame) -> DataFrame:
    """Build edges from original author (``source``) to reposter (``target``), skipping missing handles and self-reposts."""
    source = normalize_handle("usuario_original")
    target = normalize_handle("usuario")
    return (
        raw_posts.filter(col("es_retweet") & col("id").isNotNull())
        .filter((source != "") & (target != "") & (source != target))
        .select("id", source.alias("source"), target.alias("target"), "verificado")
    )
