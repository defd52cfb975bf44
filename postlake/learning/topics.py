"""Topic modeling by community detection on a word co-occurrence graph.

Words that co-occur far more often than expected for their language are connected by an edge, and the
communities of that graph form word clusters. This step needs no hashtags. Posts that do have hashtags are
also pooled by hashtag, as in Mehrotra et al., "Improving LDA Topic Models for Microblogs via Tweet Pooling and
Automatic Labeling" (2013). Pooling merges clusters on the same subject across languages and adds its rarer
words. The number of topics need not be known in advance, and the model is a regular table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    lower,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zeroifnull,
)

from postlake.functions.names import normalized_hashtags
from postlake.functions.text import extract_prose_words
from postlake.functions.times import week_start
from postlake.graph.algorithms import propagate_labels
from postlake.operators.columns import with_columns_evaluated_once
from postlake.operators.joins import join_lookup, join_saved_lookup
from postlake.operators.ranking import top_k_per_group
from postlake.storage import ScratchDir, materialize

# Significance threshold for an edge between a hashtag pool and a word (p < 0.001).
MIN_DEVIANCE = 11.0
# Far more word pairs are tested, so they need a stricter threshold (p < 1e-6).
MIN_PAIR_DEVIANCE = 24.0
# Maximum distance between co-occurring words, which keeps the cost linear in post length.
COOCCURRENCE_WINDOW = 12


def learn_topics(
    posts: DataFrame, function_words: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every ``word`` with its ``uses`` count and, for topical words, its ``topic`` and ``weight``.

    Each topic is named after its highest-weighted word. Words in ``function_words.word`` get no topic. A topic with
    less than ``min_share`` of all topical word occurrences is merged into the large topic it co-occurs with most.
    """
    with ScratchDir(posts.sparkSession, "topics") as scratch:
        pools = array_append(
            coalesce(normalized_hashtags(), array()), lit(None).cast("string")
        )
        tokenized = scratch.save(
            posts.select(
                col("detected_language").alias("language"),
                pools.alias("pools"),
                _distinct_words().alias("words"),
            )
        )
        pool_counts = scratch.save(
            _count(tokenized.withColumn("pool", explode("pools")), col("words"))
        )
        overall_counts = pool_counts.filter(col("pool").isNull())
        word_counts = overall_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
        eligible_words = word_counts.join(
            function_words.select(lower("word").alias("word")), "word", "left_anti"
        )

        positions = tokenized.select(
            "language", "words", posexplode("words").alias("place", "pool")
        )
        forward_pairs = _count(
            positions, F.slice("words", col("place") + 2, COOCCURRENCE_WINDOW)
        )
        symmetric_pairs = forward_pairs.union(
            forward_pairs.select("language", "word", "pool", "uses")
        )
        cooccurrences = scratch.save(
            symmetric_pairs.groupBy("language", "pool", "word").agg(
                F.sum("uses").alias("uses")
            )
        )

        clusters = scratch.save(
            _cluster_words(cooccurrences, overall_counts, eligible_words)
        )
        labelled = scratch.save(_topical_words(pool_counts, clusters))
        words = _merge_small_topics(labelled, cooccurrences, min_share)
        topic_names = words.groupBy("label").agg(
            _argmax_by_weight("word").alias("topic"), count("*").alias("size")
        )
        word_topics = join_lookup(
            words, topic_names, ["label"], weight="size", spread_by=["word"]
        )
        return materialize(
            word_counts.join(
                word_topics.select("word", "weight", "topic"), "word", "left"
            )
        )


def assign_topics(posts: DataFrame, model: DataFrame, *columns: str) -> DataFrame:
    """Return ``post_id``, the given ``columns`` and the highest-weighted ``topic`` for each post with topical words.

    Hashtags are not used here, so posts without any are also assigned a topic.
    """
    words = posts.select("post_id", *columns, explode(_distinct_words()).alias("word"))
    return (
        join_saved_lookup(words, model, ["word"], weight="uses", spread_by=["post_id"])
        .filter(col("topic").isNotNull())
        .groupBy("post_id", *columns, "topic")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("post_id", *columns)
        .agg(_argmax_by_weight("topic").alias("topic"))
    )


def weekly_shares(
    posts: DataFrame, model: DataFrame, num_top_words: int = 10
) -> DataFrame:
    """Return each topic's ``top_words``, ``posts`` count and ``share`` of all posts per platform and week."""
    group_keys = ["platform", "week_start"]
    weekly_posts = posts.withColumn("week_start", week_start("event_date"))
    counts = (
        assign_topics(weekly_posts, model, *group_keys)
        .groupBy(*group_keys, "topic")
        .agg(count("*").alias("posts"))
    )
    top_words = (
        top_k_per_group(
            model.dropna(subset="topic"),
            ["topic"],
            [desc("weight"), "word"],
            num_top_words,
        )
        .groupBy("topic")
        .agg(
            sort_array(collect_list(struct("position", "word")))["word"].alias(
                "top_words"
            )
        )
    )
    return (
        join_lookup(
            counts,
            weekly_posts.groupBy(*group_keys).count(),
            group_keys,
            weight="count",
            spread_by=["topic"],
        )
        .join(top_words, "topic")
        .select(
            *group_keys,
            "topic",
            "top_words",
            "posts",
            (col("posts") / col("count")).alias("share"),
        )
    )


def _distinct_words() -> Column:
    return array_distinct(extract_prose_words(col("content")))


def _argmax_by_weight(column: str) -> Column:
    return F.min(struct(-col("weight"), column))[column]


def _count(df: DataFrame, words: Column) -> DataFrame:
    """Count occurrences of each of ``words`` per ``language`` and ``pool``. The null pool contains all posts."""
    occurrences = df.select("language", "pool", explode(words).alias("word"))
    return occurrences.groupBy("language", "pool", "word").agg(count("*").alias("uses"))


def _map_words_to_labels(df: DataFrame, words: DataFrame, *columns: str) -> DataFrame:
    """Replace the word in each of ``columns`` with its ``label`` from ``words``, dropping unmatched rows."""
    for column in columns:
        labels = words.select(
            col("word").alias(column), "label", col("uses").alias("_uses")
        )
        joined = join_lookup(df, labels, [column], weight="_uses", spread_by=df.columns)
        df = (
            joined.dropna(subset="label")
            .withColumn(column, col("label"))
            .select(df.columns)
        )
    return df


def _cluster_words(
    cooccurrences: DataFrame, overall_counts: DataFrame, eligible_words: DataFrame
) -> DataFrame:
    """Add a cluster ``label`` to each eligible word. An isolated word is its own label, with ``is_linked`` false.

    Words are linked only in their most frequent language, because any two words in a post with a misdetected
    language look related.
    """
    primary_languages = (
        overall_counts.withColumnRenamed("uses", "weight")
        .join(eligible_words, "word")
        .groupBy("word", "uses")
        .agg(_argmax_by_weight("language").alias("home"))
    )
    edges = materialize(
        _overrepresented_words(cooccurrences.union(overall_counts), MIN_PAIR_DEVIANCE)
    )
    for endpoint in ("source", "target"):
        joined = join_lookup(
            edges,
            primary_languages.withColumnRenamed("word", endpoint),
            [endpoint],
            weight="uses",
            spread_by=edges.columns,
        )
        edges = joined.filter(col("home") == col("language")).select(edges.columns)
    labelled = eligible_words.join(
        propagate_labels(edges).withColumnRenamed("node", "word"), "word", "left"
    )
    return labelled.withColumns(
        {"is_linked": isnotnull("label"), "label": coalesce("label", "word")}
    )


def _topical_words(pool_counts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return topical words with the ``label`` of their associated hashtags, or else their cluster's dominant label.

    A word's ``weight`` increases with the strength of its association with hashtags.
    """
    edges = _overrepresented_words(pool_counts, MIN_DEVIANCE).withColumn(
        "source", concat(lit("#"), "source")
    )
    edges = materialize(
        edges.join(clusters.withColumnRenamed("word", "target"), "target", "left_semi")
    )
    evidence = edges.groupBy(col("target").alias("word")).agg(
        F.sum("weight").alias("evidence")
    )
    words = clusters.join(
        propagate_labels(edges).toDF("word", "pooled"), "word", "left"
    )
    votes = (
        words.filter("is_linked")
        .groupBy("label", "pooled")
        .agg(F.sum("uses").alias("weight"))
    )
    dominant_labels = votes.groupBy("label").agg(
        coalesce(_argmax_by_weight("pooled"), "label").alias("usual")
    )
    weight = ceil(sqrt(1 + zeroifnull("evidence"))).alias("weight")
    labelled = words.join(evidence, "word", "left").join(
        dominant_labels, "label", "left"
    )
    return labelled.select(
        "word", "uses", weight, coalesce("pooled", "usual").alias("label")
    ).dropna(subset="label")


def _merge_small_topics(
    words: DataFrame, cooccurrences: DataFrame, min_share: float
) -> DataFrame:
    sizes = words.groupBy("label").agg(F.sum("uses").alias("size"))
    is_large = col("size") >= min_share * words.agg(F.sum("uses")).scalar()
    topic_pairs = (
        _map_words_to_labels(cooccurrences, words, "pool", "word")
        .groupBy("pool", "word")
        .agg(F.sum("uses").alias("weight"))
    )
    merge_targets = (
        topic_pairs.join(
            sizes.filter(is_large).select(col("label").alias("word")), "word"
        )
        .groupBy(col("pool").alias("label"))
        .agg(_argmax_by_weight("word").alias("host"))
        .join(sizes.filter(~is_large), "label", "left_semi")
    )
    return materialize(
        words.join(merge_targets, "label", "left").withColumn(
            "label", coalesce("host", "label")
        )
    )


def _overrepresented_words(counts: DataFrame, min_deviance: float) -> DataFrame:
    """Return edges from each pool to the words it uses far more often than expected for its size and language."""
    overall_counts = counts.filter(col("pool").isNull())
    pool_counts = counts.filter(col("pool").isNotNull())
    groupings = {
        "in_pool": pool_counts.groupBy("language", "pool"),
        "of_word": overall_counts.groupBy("language", "word"),
        "in_language": overall_counts.groupBy("language"),
    }
    candidates = pool_counts.filter(col("uses") > 1)
    for name, grouped in groupings.items():
        totals = grouped.agg(F.sum("uses").alias(name))
        candidates = join_lookup(
            candidates,
            totals,
            totals.columns[:-1],
            weight=name,
            spread_by=["pool", "word"],
        )

    observed = col("uses")
    expected = col("in_pool") * (col("of_word") / col("in_language"))
    deviance = 2 * (observed * log(observed / expected) - observed + expected)
    return candidates.filter(
        (observed > 2 * expected) & (deviance >= min_deviance)
    ).select(
        "language",
        col("pool").alias("source"),
        col("word").alias("target"),
        ceil(deviance).alias("weight"),
    )
