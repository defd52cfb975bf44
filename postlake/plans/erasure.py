"""Erase accounts from the curated and features zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count_if,
    posexplode,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from postlake.functions.metrics import UNIFORM_THRESHOLD, Thresholds
from postlake.functions.names import normalize_name, has_author
from postlake.operators.joins import MAX_BROADCAST_ROWS, semi_join_saved
from postlake.operators.lexicon import Lexicon
from postlake.plans.merge import refresh_features
from postlake.plans.refresh import Lake
from postlake.plans.reporting import Report, log, report
from postlake.sources.evolved import has_legacy_layout
from postlake.sources.zones import Zone
from postlake.storage import ScratchDir

# A post's account references list the author first, followed by the mentions.
_AUTHOR_POSITION = 0


def erase_accounts(
    lake_path: str,
    accounts: DataFrame,
    terms: Lexicon,
    thresholds: Thresholds = UNIFORM_THRESHOLD,
    toxicity_model: str | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> Report:
    """Delete posts by and mentions of each ``user_id`` in ``accounts``, then refresh the remaining features.

    Null and empty handles are ignored. Post text and the raw and staging zones are not modified. Pass the same
    ``terms``, ``thresholds`` and ``toxicity_model`` that were used to build the features.

    Only curated partitions that reference an account are rewritten, through a journal containing only retained rows.
    Features are derived solely from the curated zone, so an interrupted erasure can be completed by rerunning it.
    The report counts what this run removed. Abandoned journals from earlier interrupted runs that still reference
    an account are reported as ``journals_to_delete``; they are no longer in use.
    """
    spark = accounts.sparkSession
    lake = Lake.at(spark, lake_path)
    zone = lake.curated
    if has_legacy_layout(spark, zone.path):
        raise ValueError(
            f"{zone.path} has folders by platform alone, whose files an erasure would not replace"
        )
    zone.recover()
    with ScratchDir(spark, "erasure") as scratch:
        target_accounts = scratch.save(
            accounts.filter(has_author())
            .select(col("user_id").alias("name"))
            .distinct()
        )

        def find_references(posts: DataFrame) -> DataFrame:
            return semi_join_saved(
                _extract_account_references(zone, posts),
                target_accounts,
                "name",
                ["post_id"],
                max_broadcast_rows,
            )

        edits, summary = scratch.save_measured(
            _build_erasure_edits(find_references(zone.read())), _erasure_summary()
        )
        if summary.partitions:
            zone.swap_partitions(
                summary.partitions,
                _apply_edits(zone.read().filter(zone.is_in(summary.partitions)), edits),
            )
        journals_to_delete = [
            path
            for path, df in zone.abandoned_journals().items()
            if not find_references(df).isEmpty()
        ]
    refresh_features(zone, lake.features, terms, thresholds, toxicity_model)
    if journals_to_delete:
        log.warning(
            "the erasure is not complete until these folders are deleted: %s",
            journals_to_delete,
        )
    return report(
        "erasure",
        posts_removed=summary.posts,
        mentions_removed=summary.mentions,
        partitions_rewritten=len(summary.partitions),
        **({"journals_to_delete": journals_to_delete} if journals_to_delete else {}),
    )


def _extract_account_references(zone: Zone, posts: DataFrame) -> DataFrame:
    """Return one row per author or mention, with its ``name`` and position (``place``). Post text is not read."""
    mentions = transform(
        coalesce("mentions", array()), lambda mention: normalize_name(mention, "@")
    )
    references = posexplode(array_prepend(mentions, col("user_id"))).alias(
        "place", "name"
    )
    return posts.select("post_id", zone.partition_key().alias("partition"), references)


def _build_erasure_edits(references: DataFrame) -> DataFrame:
    posts = references.groupBy("post_id", "partition").agg(
        collect_set("place").alias("places")
    )
    return posts.withColumn("is_erased", array_contains("places", _AUTHOR_POSITION))


def _erasure_summary() -> Column:
    return struct(
        count_if("is_erased").alias("posts"),
        zeroifnull(F.sum(when(~col("is_erased"), size("places")))).alias("mentions"),
        collect_set("partition").alias("partitions"),
    )


def _apply_edits(posts: DataFrame, edits: DataFrame) -> DataFrame:
    erased_positions = coalesce("places", array().cast("array<int>"))
    retained = posts.join(edits, "post_id", "left").filter(
        ~array_contains(erased_positions, _AUTHOR_POSITION)
    )
    mentions = F.filter(
        "mentions", lambda _, index: ~array_contains(erased_positions, index + 1)
    )
    return retained.withColumn("mentions", mentions).select(posts.columns)
