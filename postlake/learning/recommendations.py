"""Hashtag recommendations based on popularity within an author's peer group.

Peers are authors with the same primary hashtag theme. Comparing authors pairwise, or scoring every tag
for every author, would be quadratic; grouping by theme keeps the cost linear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from postlake.analytics.hashtags import explode_hashtags
from postlake.functions.names import has_author
from postlake.graph.themes import hashtag_themes, with_theme
from postlake.learning.evaluation import EvaluationResult, evaluated, holdout_start
from postlake.operators.joins import join_lookup
from postlake.operators.ranking import top_k_per_group, with_row_number
from postlake.storage import materialize

# The peer group containing all authors. Tags are never empty, so this cannot collide with a theme name.
_GLOBAL_PEER_GROUP = ""
# Pseudocount added to each group's size, so very small peer groups do not outweigh global popularity.
_PEER_SMOOTHING = 5


def recommend_hashtags(
    posts: DataFrame, k: int = 5, test_days: int = 14
) -> EvaluationResult:
    """Recommend ``k`` unused tags to each author, training on posts before the last ``test_days`` days.

    Reports the hit rate (the share of authors who use a recommended tag in the test period), along with
    the hit rate of a baseline that recommends the most popular unused tags.
    """
    authored_posts = posts.filter(has_author())
    is_test = col("event_date") >= holdout_start(posts, test_days)
    candidates = materialize(_candidate_tags(authored_posts.filter(~is_test), k))
    max_scores = candidates.groupBy("user_id", "tag").agg(F.max("score").alias("score"))
    recommendations = top_k_per_group(
        max_scores, ["user_id"], [desc("score"), "tag"], k
    ).select("user_id", "position", "tag")

    predictions = recommendations.select(
        "user_id", "tag", lit(True).alias("ours")
    ).union(
        candidates.filter(col("peers") == _GLOBAL_PEER_GROUP).select(
            "user_id", "tag", lit(False)
        )
    )
    test_tags = explode_hashtags(
        authored_posts.filter(is_test), "user_id", lit(True).alias("taken_up")
    ).distinct()
    user_hits = (
        predictions.join(test_tags, ["user_id", "tag"], "left")
        .groupBy("user_id")
        .agg(
            _any_adopted(col("ours")).alias("hit_rate"),
            _any_adopted(~col("ours")).alias("popular_hit_rate"),
        )
    )
    hit_rates = [avg(name).alias(name) for name in ("hit_rate", "popular_hit_rate")]
    metrics = user_hits.agg(count("*").alias("authors"), *hit_rates).first()
    return evaluated("hashtag suggestions", recommendations, metrics.asDict())


def _any_adopted(condition: Column) -> Column:
    return (count_if(condition & col("taken_up")) > 0).cast("int")


def _candidate_tags(posts: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most popular tags each author has not used, for each of their peer groups (``peers``).

    A tag's ``score`` is the smoothed share of the group that uses it. In the group's ranking, the top unused
    tags all lie within ``k`` positions after the start or after a tag the author has used. Only those
    positions are considered, which gives exact results however many tags an author has used.
    """
    user_tags = materialize(_tags_by_peer_group(posts))
    ranking = materialize(
        with_row_number(
            user_tags.groupBy("peers", "tag").agg(count("*").alias("users")),
            ["peers"],
            [desc("users"), "tag"],
        )
    )
    members = user_tags.select("user_id", "peers").distinct()
    used_positions = join_lookup(
        user_tags, ranking, ["peers", "tag"], weight="users", spread_by=["user_id"]
    )
    unused_positions = (
        used_positions.select("user_id", "peers", "position")
        .union(members.withColumn("position", lit(0)))
        .withColumn("step", explode(sequence(lit(0), lit(k))))
        .groupBy("user_id", "peers", (col("position") + col("step")).alias("position"))
        .agg(F.min("step").alias("step"))
        .filter(col("step") > 0)
    )
    top_unused = top_k_per_group(
        unused_positions, ["user_id", "peers"], ["position"], k, name="choice"
    )
    group_sizes = members.groupBy("peers").agg(count("*").alias("members"))
    scored = join_lookup(
        ranking, group_sizes, ["peers"], weight="members", spread_by=["tag"]
    ).withColumns(
        {
            "score": col("users") / (col("members") + _PEER_SMOOTHING),
            # Estimate join skew: top positions match nearly all members, and later ones progressively fewer.
            "demand": ceil(col("members") * k / col("position")),
        }
    )
    candidates = join_lookup(
        top_unused,
        scored,
        ["peers", "position"],
        weight="demand",
        spread_by=["user_id"],
    )
    return candidates.dropna(subset="tag").select("user_id", "peers", "tag", "score")


def _tags_by_peer_group(posts: DataFrame) -> DataFrame:
    """Return each author's distinct tags, once for the global peer group and once for their primary theme, if any."""
    tag_counts = materialize(
        explode_hashtags(posts, "user_id").groupBy("user_id", "tag").count()
    )
    theme_counts = (
        with_theme(tag_counts, hashtag_themes(posts), "user_id")
        .groupBy("user_id", "theme")
        .agg(count("*").alias("tags"), F.sum("count").alias("uses"))
    )
    top_theme = F.max(when(col("theme").isNotNull(), struct("tags", "uses", "theme")))
    primary_themes = theme_counts.groupBy("user_id").agg(
        top_theme["theme"].alias("theme"), F.sum("tags").alias("tags")
    )
    return join_lookup(
        tag_counts, primary_themes, ["user_id"], weight="tags", spread_by=["tag"]
    ).select(
        "user_id",
        "tag",
        explode(array_compact(array(lit(_GLOBAL_PEER_GROUP), "theme"))).alias("peers"),
    )
