"""Author activity, retention and session analytics. Posts without a known author are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    desc,
    explode,
    flatten,
    lit,
    map_from_entries,
    mode,
    nullif,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    try_element_at,
    unix_micros,
    zeroifnull,
)

from postlake.functions.metrics import engagement_rate
from postlake.functions.names import resolve_platform_alias, has_author
from postlake.functions.times import DAY, MINUTE, floor_to, week_start
from postlake.operators.columns import explode_rows
from postlake.operators.joins import join_lookup
from postlake.operators.language import UNKNOWN
from postlake.operators.pairs import build_comparison_grid
from postlake.operators.ranking import top_k_overall, with_row_number
from postlake.operators.timelines import compute_prior_aggregates, sessionize_buckets
from postlake.storage import materialize


def top_authors(posts: DataFrame, top_k: int = 20) -> DataFrame:
    """Return one row for each of the ``top_k`` most active authors. Detailed metrics are computed only for them."""
    post_counts = (
        posts.filter(has_author()).groupBy("user_id").agg(count("*").alias("posts"))
    )
    top_author_counts = top_k_overall(post_counts, [desc("posts"), "user_id"], top_k)
    return (
        posts.join(broadcast(top_author_counts), "user_id")
        .groupBy("user_id", "position", "posts")
        .agg(
            size(collect_set("event_date")).cast("long").alias("active_days"),
            mode("platform", deterministic=True).alias("main_platform"),
            mode(nullif("detected_language", lit(UNKNOWN)), deterministic=True).alias(
                "main_language"
            ),
            avg(engagement_rate()).alias("avg_engagement"),
        )
    )


def add_author_history(posts: DataFrame) -> DataFrame:
    """Compute point-in-time author features for each post, using only strictly earlier posts to avoid leakage.

    All features are running aggregates over one event timeline per author. Each post emits an event at its
    timestamp and an expiry event that removes it from the 24-hour count a day later. The author's first post
    of each day also increments the active day count.
    """
    timestamped_posts = posts.filter(has_author()).withColumn(
        "at", unix_micros("event_timestamp")
    )
    post_fields = {"posted": lit(1), "time": col("at"), "rate": engagement_rate()}
    post_event = {"at": col("at"), "recent": lit(1), **post_fields}
    expiry_event = {
        "at": col("at") + DAY,
        "recent": lit(-1),
        **dict.fromkeys(post_fields, lit(None)),
    }
    events = timestamped_posts.select(
        "user_id", explode_rows(post_event, expiry_event)
    ).withColumn("rated", col("rate").isNotNull().cast("int"))
    active_day_events = (
        timestamped_posts.groupBy("user_id", floor_to(col("at"), DAY))
        .agg(F.min("at").alias("at"))
        .select("user_id", "at", lit(1).alias("days"))
    )
    aggregations = {
        **dict.fromkeys(("posted", "days", "recent", "rate", "rated"), F.sum),
        "time": F.max,
    }
    timeline = compute_prior_aggregates(
        events.unionByName(active_day_events, allowMissingColumns=True),
        ["user_id"],
        "at",
        aggregations,
    )
    timeline = materialize(timeline.filter(col("posted") > 0))
    return join_lookup(
        timestamped_posts,
        timeline,
        ["user_id", "at"],
        weight="posted",
        spread_by=["post_id"],
    ).select(
        "post_id",
        "user_id",
        zeroifnull("prior_posted").alias("prior_posts"),
        zeroifnull("prior_days").alias("prior_active_days"),
        zeroifnull("prior_recent").alias("posts_last_24h"),
        try_divide("prior_rate", "prior_rated").alias("prior_avg_engagement"),
        timestamp_micros("prior_time").alias("previous_timestamp"),
    )


def retention(posts: DataFrame) -> DataFrame:
    """Compute weekly author retention by first-post cohort, including weeks with no active authors."""
    authored_posts = posts.filter(has_author()).withColumn(
        "week", week_start("event_date")
    )
    cohort_activity = (
        authored_posts.groupBy("user_id")
        .agg(collect_set("week").alias("weeks"))
        .select(array_min("weeks").alias("cohort_week"), explode("weeks").alias("week"))
        .groupBy(
            "cohort_week", _weeks_between("week", "cohort_week").alias("weeks_later")
        )
        .count()
    )
    cohorts = cohort_activity.groupBy("cohort_week").agg(
        map_from_entries(collect_list(struct("weeks_later", "count"))).alias("active")
    )
    cohort_size = col("active")[0]
    active_authors = zeroifnull(try_element_at("active", "weeks_later"))
    return (
        cohorts.withColumn(
            "horizon",
            _weeks_between(authored_posts.agg(F.max("week")).scalar(), "cohort_week"),
        )
        .withColumn("weeks_later", explode(sequence(lit(0), "horizon")))
        .select(
            "cohort_week",
            "weeks_later",
            cohort_size.alias("cohort_size"),
            active_authors.alias("active_authors"),
            (active_authors / cohort_size).alias("retention"),
        )
    )


def sessionize_posts(posts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each author's posts into sessions, with at most ``gap_minutes`` between consecutive posts."""
    buckets = sessionize_buckets(
        posts.filter(has_author()),
        ["user_id"],
        "event_timestamp",
        gap_minutes * MINUTE,
        count("*").alias("posts"),
        collect_set("platform").alias("platforms"),
        F.sum(zeroifnull("likes")).alias("likes"),
    )
    return buckets.groupBy("user_id", "session_start").agg(
        F.max("last_at").alias("session_end"),
        F.sum("posts").alias("posts"),
        size(array_distinct(flatten(collect_set("platforms")))).alias("platforms"),
        F.sum("likes").alias("total_likes"),
    )


def platform_overlap(posts: DataFrame) -> DataFrame:
    """Compute author overlap for each pair of platforms, and the shared authors' engagement on each.

    Authors are pre-aggregated into audiences by the set of platforms they use, so pairs are generated
    from a small number of rows rather than per author.
    """
    author_platforms = (
        posts.filter(has_author() & col("platform").isNotNull())
        .groupBy("user_id", resolve_platform_alias(col("platform")).alias("platform"))
        .agg(
            F.sum(engagement_rate()).alias("total"),
            count(engagement_rate()).alias("rated"),
        )
        .withColumn(
            "audience",
            sort_array(collect_list("platform").over(Window.partitionBy("user_id"))),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("authors", "total", "rated")]
    pair_totals = (
        author_platforms.withColumn("authors", lit(1))
        .groupBy("platform", "audience")
        .agg(*sum_exprs)
        .withColumn("other", explode("audience"))
        .groupBy("platform", "other")
        .agg(*sum_exprs)
    )
    overlap_entry = struct(
        "other", struct("authors", try_divide("total", "rated").alias("engagement"))
    )
    platform_stats = pair_totals.groupBy("platform").agg(
        F.max("authors").alias("authors"),
        map_from_entries(collect_list(overlap_entry)).alias("shared"),
    )
    overlap_a = try_element_at("shared_a", "platform_b")
    overlap_b = try_element_at("shared_b", "platform_a")
    shared_authors = zeroifnull(overlap_a["authors"])
    return build_comparison_grid(
        with_row_number(platform_stats, [], ["platform"])
    ).select(
        "platform_a",
        "platform_b",
        "authors_a",
        "authors_b",
        shared_authors.alias("authors_both"),
        (shared_authors / (col("authors_a") + col("authors_b") - shared_authors)).alias(
            "jaccard"
        ),
        overlap_a["engagement"].alias("engagement_a"),
        overlap_b["engagement"].alias("engagement_b"),
    )


def _weeks_between(end: Column | str, start: Column | str) -> Column:
    return (datediff(end, start) / 7).cast("int")
