"""Moderation analytics: repeat offenders, filter evasion, coordinated posting and toxicity flag evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    avg,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sha2,
    size,
    spark_partition_id,
    struct,
    trim,
    try_divide,
    unhex,
    unix_date,
    when,
    zip_with,
)

from postlake.functions.exact import digest
from postlake.functions.names import has_author, mention_targets
from postlake.functions.text import extract_matches
from postlake.functions.times import MINUTE
from postlake.operators.columns import explode_rows, with_columns_evaluated_once
from postlake.operators.joins import MIN_HOT_KEY_ROWS, join_lookup, join_saved_lookup
from postlake.operators.lexicon import Lexicon
from postlake.operators.timelines import sessionize_buckets, time_bucket
from postlake.operators.toxicity import with_toxicity
from postlake.storage import materialize

THRESHOLDS_PCT = (1, 2, 5, 10, 15, 20, 30, 50)

# Maps each leetspeak character to the letters it can replace.
LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "@": "a", "*": "aeiou"}


def threshold_quality(
    labeled_texts: DataFrame,
    lexicon: Lexicon,
    thresholds_pct: Sequence[int] = THRESHOLDS_PCT,
) -> DataFrame:
    """Compute the confusion matrix of the lexicon-based flag against the human ``toxic`` label at each threshold."""
    scored_texts = with_toxicity(
        labeled_texts.filter(col("toxic").isNotNull()), "content", lexicon
    )
    offensive_pct = when(
        col("offensive_words") > 0, expr("100L * offensive_words div words")
    ).otherwise(0)
    histogram = scored_texts.groupBy("toxic", offensive_pct.alias("pct")).count()

    def build_confusion_matrix(threshold: int) -> dict[str, Column]:
        flagged = col("pct") >= threshold
        toxic = col("toxic")
        conditions = {
            "true_pos": flagged & toxic,
            "false_pos": flagged & ~toxic,
            "false_neg": ~flagged & toxic,
            "true_neg": ~flagged & ~toxic,
        }
        counts = {
            name: coalesce(F.sum(when(condition, col("count"))), lit(0))
            for name, condition in conditions.items()
        }
        return {"threshold_pct": lit(threshold), **counts}

    true_pos = col("true_pos")
    return histogram.select(
        explode_rows(*map(build_confusion_matrix, thresholds_pct))
    ).withColumns(
        {
            "flag_precision": try_divide(true_pos, true_pos + col("false_pos")),
            "flag_recall": try_divide(true_pos, true_pos + col("false_neg")),
        }
    )


def watchlist(
    posts: DataFrame, lexicon: Lexicon, min_toxic_posts: int = 2
) -> DataFrame:
    """Return authors with repeated toxic posts, their peak seven-day toxic post count and most targeted account.

    Each post is exploded into one row for its day and, if toxic, one row per mentioned account. A single
    aggregation handles both row types, so the text is scored only once.
    """
    scored_posts = with_toxicity(posts.filter(has_author()), "content", lexicon)
    targets = coalesce(when(col("is_toxic"), mention_targets()), array())
    is_daily_row = col("target").isNull()
    post_counts = (
        scored_posts.withColumn(
            "target", explode(array_append(targets, lit(None).cast("string")))
        )
        .groupBy(
            "user_id",
            "target",
            when(is_daily_row, unix_date("event_date")).alias("day"),
        )
        .agg(
            count("*").alias("posts"),
            count_if(is_daily_row & col("is_toxic")).alias("toxic"),
        )
    )
    window_7d = (
        Window.partitionBy("user_id", "target").orderBy("day").rangeBetween(-6, 0)
    )
    total_posts = F.sum(when(is_daily_row, col("posts")))
    return (
        post_counts.withColumn("toxic_7d", F.sum("toxic").over(window_7d))
        .groupBy("user_id")
        .agg(
            total_posts.alias("posts"),
            F.sum("toxic").alias("toxic_posts"),
            (F.sum("toxic") / total_posts).alias("toxic_share"),
            F.max("toxic_7d").alias("worst_7d"),
            F.min(when(~is_daily_row, struct(-col("posts"), "target")))["target"].alias(
                "main_target"
            ),
        )
        .filter(col("toxic_posts") >= min_toxic_posts)
    )


def disguised_insults(posts: DataFrame, offensive_terms: DataFrame) -> DataFrame:
    """Count plain and leetspeak occurrences of each offensive term. Duplicate posts are counted once.

    A token can only match terms with the same blocking key, built by masking all substitutable characters.
    Distinct tokens are equi-joined to terms on that key, so only a few candidates are compared character by character.
    """
    substitutable_chars = "".join(
        sorted({*LEETSPEAK_MAP, *"".join(LEETSPEAK_MAP.values())})
    )
    substitution_pairs = [
        symbol + letter
        for symbol, letters in LEETSPEAK_MAP.items()
        for letter in letters
    ]

    def blocking_key(column: str) -> Column:
        return regexp_replace(column, f"[{substitutable_chars}]", "*")

    def is_char_match(token_char: Column, term_char: Column) -> Column:
        return (token_char == term_char) | concat(token_char, term_char).isin(
            substitution_pairs
        )

    terms = offensive_terms.select(lower("term").alias("term")).distinct()
    raw_tokens = with_columns_evaluated_once(
        posts.dropna(subset=["post_id", "content"]), text=digest("content")
    ).select(
        "post_id",
        "text",
        posexplode(extract_matches(col("content"), r"[\p{L}0-9@*]+")).alias(
            "place", "run"
        ),
    )
    tokens = with_columns_evaluated_once(
        raw_tokens, token=btrim(lower("run"), lit("*"))
    )
    char_matches = zip_with(
        extract_matches(col("token"), "."),
        extract_matches(col("term"), "."),
        is_char_match,
    )
    token_counts = materialize(tokens.groupBy("token").count())
    terms_by_token = (
        token_counts.join(terms, blocking_key("token") == blocking_key("term"))
        .filter(array_min(char_matches))
        .groupBy("token")
        .agg(collect_list("term").alias("terms"))
    )
    # Keep frequent tokens even if they match no term, so the join can detect them as hot keys.
    is_match_or_hot_key = isnotnull("terms") | (col("count") >= MIN_HOT_KEY_ROWS)
    lookup = materialize(
        token_counts.join(terms_by_token, "token", "left").filter(is_match_or_hot_key)
    )
    matches = (
        join_saved_lookup(
            tokens,
            lookup,
            ["token"],
            weight="count",
            spread_by=["post_id", spark_partition_id()],
        )
        .withColumn("term", explode("terms"))
        .select(
            "term",
            "post_id",
            "text",
            "place",
            (col("token") != col("term")).alias("disguised"),
        )
        .distinct()
    )
    match_counts = matches.groupBy("term").agg(
        count_if(~col("disguised")).alias("plain_hits"),
        count_if("disguised").alias("disguised_hits"),
        count_distinct(when(col("disguised"), col("post_id"))).alias("disguised_posts"),
    )
    return terms.join(match_counts, "term", "left").fillna(0)


def forum_summary(raw_posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Summarize posts, distinct top comments, commenters, karma and toxic comments per subreddit."""
    post_comments = (
        raw_posts.dropna(subset=["id", "subreddit"])
        .select(
            lower(trim("subreddit")).alias("forum"),
            "id",
            explode_outer("comentarios_top").alias("comment"),
        )
        .distinct()
        .withColumn("text", col("comment.texto"))
    )
    return (
        with_toxicity(post_comments, "text", lexicon)
        .groupBy("forum")
        .agg(
            count_distinct("id").alias("posts"),
            count("comment").alias("comments"),
            count_distinct(lower("comment.usuario")).alias("commenters"),
            avg("comment.karma").alias("avg_karma"),
            count_if("is_toxic").alias("toxic_comments"),
        )
    )


def detect_coordinated_posting(
    posts: DataFrame, gap_minutes: int = 10, min_authors: int = 3, min_length: int = 21
) -> DataFrame:
    """Detect waves in which several accounts post the same message, with at most ``gap_minutes`` between posts.

    Posts are sessionized into waves by message hash. Message text and authors are then joined back for the waves
    with enough posts.
    """
    max_gap = gap_minutes * MINUTE
    messages = (
        posts.filter(has_author() & (length("content") >= min_length))
        .select(
            "post_id",
            "user_id",
            "platform",
            "event_timestamp",
            lower("content").alias("message"),
        )
        .withColumn("digest", unhex(sha2("message", 256)))
    )
    buckets = sessionize_buckets(
        messages, ["digest"], "event_timestamp", max_gap, count("*").alias("slot_posts")
    )
    candidate_buckets = materialize(
        buckets.withColumn(
            "wave_posts",
            F.sum("slot_posts").over(Window.partitionBy("digest", "session_start")),
        )
        .filter(col("wave_posts") >= min_authors)
        .select(
            "digest", "slot", "slot_posts", col("session_start").alias("wave_start")
        )
    )
    bucketed_messages = messages.select("*", time_bucket("event_timestamp", max_gap))
    return (
        join_lookup(
            bucketed_messages,
            candidate_buckets,
            ["digest", "slot"],
            weight="slot_posts",
            spread_by=["post_id"],
        )
        .filter(col("wave_start").isNotNull())
        .groupBy("message", "wave_start")
        .agg(
            F.max("event_timestamp").alias("wave_end"),
            count("*").alias("posts"),
            count_distinct("user_id").alias("authors"),
            size(collect_set("platform")).alias("platforms"),
        )
        .filter(col("authors") >= min_authors)
    )
