"""Mention graph analysis: edges, reply delays, influence and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from postlake.functions.names import has_author, mention_targets
from postlake.functions.times import HOUR, SECOND, floor_div
from postlake.graph.algorithms import connected_components, page_rank
from postlake.operators.columns import explode_rows
from postlake.operators.joins import join_lookup
from postlake.operators.timelines import compute_prior_aggregates
from postlake.storage import materialize


def mention_graph(posts: DataFrame) -> DataFrame:
    """Build one edge per author and mentioned account, with its post count, time range and ``mutual`` flag.

    Both directions of an account pair are aggregated in one group, which detects mutual edges without a self-join.
    """

    def build_edge(
        source_col: str, target_col: str, is_forward: Column
    ) -> dict[str, Column]:
        timestamp = when(is_forward, col("event_timestamp"))
        return {
            "source": col(source_col),
            "target": col(target_col),
            "posts": count_if(is_forward),
            "first_at": F.min(timestamp),
            "last_at": F.max(timestamp),
            "mutual": bool_or(~is_forward),
        }

    low_to_high = col("upward")
    directed_edges = explode_rows(
        build_edge("low", "high", low_to_high), build_edge("high", "low", ~low_to_high)
    )
    edges = _explode_mentions(posts).groupBy("low", "high").agg(directed_edges)
    return edges.drop("low", "high").filter(col("posts") > 0)


def reply_delays(posts: DataFrame, max_hours: int = 24) -> DataFrame:
    """For each mention, find the first post within ``max_hours`` in which its target mentions the author back.

    This is an as-of join implemented as a running minimum over each account pair's mentions in reverse
    chronological order, so each mention matches at most one reply.
    """
    low_to_high = col("upward")
    event_micros = unix_micros("event_timestamp")
    post = struct(event_micros.alias("at"), "post_id")
    mentions = _explode_mentions(posts).withColumn("countdown", -event_micros)
    keys = ["low", "high"]
    events = mentions.withColumns(
        {
            "made": lit(1),
            "up": when(low_to_high, post),
            "down": when(~low_to_high, post),
        }
    )
    timeline = materialize(
        compute_prior_aggregates(
            events, keys, "countdown", {"made": F.sum, "up": F.min, "down": F.min}
        )
    )
    reply = when(low_to_high, col("prior_down")).otherwise(col("prior_up"))
    delay = reply["at"] - event_micros
    within_window = delay <= max_hours * HOUR
    return join_lookup(
        mentions, timeline, [*keys, "countdown"], weight="made", spread_by=["post_id"]
    ).select(
        "post_id",
        when(low_to_high, col("high")).otherwise(col("low")).alias("target"),
        when(within_window, reply["post_id"]).alias("answer_post_id"),
        when(within_window, floor_div(delay, SECOND)).alias("delay_seconds"),
    )


def influence(posts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank and in-degree in the mention graph."""
    edges = mention_graph(posts).select(
        "source", "target", col("posts").alias("weight")
    )
    return page_rank(edges, iterations).toDF("user_id", "influence", "mentioned_by")


def mutual_mention_components(posts: DataFrame) -> DataFrame:
    """Find the connected components of the mutual mention graph."""
    mutual_edges = materialize(
        mention_graph(posts).filter("mutual").select("source", "target")
    )
    members = connected_components(mutual_edges).toDF("user_id", "circle_id")
    sizes = members.groupBy("circle_id").agg(count("*").alias("circle_size"))
    degrees = mutual_edges.groupBy(col("source").alias("user_id")).agg(
        count("*").alias("partners")
    )
    members_with_size = join_lookup(
        members, sizes, ["circle_id"], weight="circle_size", spread_by=["user_id"]
    )
    return members_with_size.join(degrees, "user_id")


def _explode_mentions(posts: DataFrame) -> DataFrame:
    """Return one row per post and target, with the account pair sorted. ``upward`` means ``low`` is the author."""
    pairs = posts.filter(has_author()).withColumn("target", explode(mention_targets()))
    return pairs.select(
        "post_id",
        "event_timestamp",
        least("user_id", "target").alias("low"),
        greatest("user_id", "target").alias("high"),
        (col("user_id") < col("target")).alias("upward"),
    )
