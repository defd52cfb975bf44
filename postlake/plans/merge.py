"""Upsert loads into a curated zone and refresh the features zone to match."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    col,
    collect_set,
    count_if,
    isnull,
    struct,
    when,
    xxhash64,
)

from postlake import storage
from postlake.functions.exact import digest
from postlake.functions.metrics import UNIFORM_THRESHOLD, Thresholds
from postlake.operators.columns import conform_to_schema
from postlake.operators.curation import version
from postlake.operators.lexicon import Lexicon
from postlake.plans.jobs import build_feature_rows
from postlake.plans.reporting import Report, report
from postlake.sources.zones import Zone

ACTIONS = ("inserted", "updated", "ignored")

# Compares the incoming and stored versions and returns whether the incoming record replaces the stored one.
Precedence = Callable[[Column, Column], Column]


def unless_earlier(incoming: Column, stored: Column) -> Column:
    """Precedence for in-order loads: the later timestamp wins. Incoming wins ties, as edits may keep the timestamp."""
    return incoming["event_timestamp"] >= stored["event_timestamp"]


def as_if_one_load(incoming: Column, stored: Column) -> Column:
    """Precedence for streams: keep the record that batch deduplication would keep, regardless of arrival order."""
    return incoming < stored


def merge_posts(
    zone: Zone,
    posts: DataFrame,
    precedence: Precedence = unless_earlier,
    actions_path: str | None = None,
    stored_on: list[date] | None = None,
) -> Report:
    """Upsert curated ``posts``, one per ``post_id``, into a curated zone, creating the zone if needed.

    New posts are appended. A partition is rewritten only if a stored post changes or moves into or out of it.
    An interrupted merge is safe to rerun. If ``actions_path`` is set, each incoming ``post_id`` is written
    there with its ``action``: 'inserted', 'updated' or 'ignored'. If the event dates that may hold existing
    versions of the posts are known, pass them as ``stored_on`` to prune all other partitions.
    """
    storage.make_folder(zone.spark, zone.path)
    zone.recover()
    stored = (
        zone.read()
        if stored_on is None
        else zone.read().filter(col("event_date").isin(stored_on))
    )
    with storage.ScratchDir(zone.spark, "merge") as scratch:
        incoming, incoming_dates = scratch.save_measured(
            posts, collect_set("event_date")
        )
        actions, summary = scratch.save_measured(
            _classify_merge_actions(zone, stored, incoming, incoming_dates, precedence),
            _merge_summary(),
        )
        if actions_path:
            actions.select("post_id", "action").write.mode("overwrite").parquet(
                actions_path
            )

        changed_ids = actions.filter("changes").select("post_id")
        upserts = incoming.join(changed_ids, "post_id", "left_semi")
        if summary.rewritten:
            unchanged = stored.join(changed_ids, "post_id", "left_anti")
            zone.swap_partitions(
                summary.rewritten,
                unchanged.unionByName(upserts).filter(zone.is_in(summary.rewritten)),
            )
        if summary.appended:
            zone.append(upserts.filter(zone.is_in(summary.appended)))
    return report(
        "merge",
        **{action: summary[action] for action in ACTIONS},
        partitions_rewritten=len(summary.rewritten),
        partitions_appended=len(summary.appended),
    )


def _merge_summary() -> Column:
    """Return an aggregate struct with the count of each action and the partitions to rewrite or append to."""
    action = col("action")
    is_effective_update = (action == "updated") & col("changes")
    rewritten = array_union(
        *[collect_set(when(is_effective_update, col(name))) for name in ("from", "to")]
    )
    return struct(
        *[count_if(action == name).alias(name) for name in ACTIONS],
        rewritten.alias("rewritten"),
        array_except(
            collect_set(when(action == "inserted", col("to"))), rewritten
        ).alias("appended"),
    )


def _classify_merge_actions(
    zone: Zone,
    stored: DataFrame,
    incoming: DataFrame,
    incoming_dates: list[date],
    precedence: Precedence,
) -> DataFrame:
    """Return each incoming post's ``action``, whether it ``changes`` the zone, and its ``from`` and ``to`` partitions.

    A stored record from another date has a different timestamp, which is enough to decide precedence.
    Outside ``incoming_dates``, the scan therefore reads only IDs and timestamps.
    """
    row_hash = digest(
        *[name for name in zone.schema.names if name != "ingestion_timestamp"]
    )
    is_incoming_date = col("event_date").isin(incoming_dates)
    other_date_posts = stored.filter(~is_incoming_date).select(
        "post_id", "event_timestamp", *zone.partition_by
    )
    matches = (
        stored.filter(is_incoming_date)
        .unionByName(conform_to_schema(other_date_posts, zone.schema))
        .join(incoming.select("post_id"), "post_id", "left_semi")
        .select(
            "post_id",
            version().alias("stored"),
            row_hash.alias("stored_values"),
            zone.partition_key().alias("from"),
        )
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(precedence(version(), col("stored")), "updated")
        .otherwise("ignored")
    )
    # The digest hashes timestamps at millisecond precision only, so compare the versions as well.
    is_unchanged = version().eqNullSafe(col("stored")) & row_hash.eqNullSafe(
        col("stored_values")
    )
    return incoming.join(matches, "post_id", "left").select(
        "post_id",
        action.alias("action"),
        ((action != "ignored") & ~is_unchanged).alias("changes"),
        "from",
        zone.partition_key().alias("to"),
    )


def refresh_features(
    curated_zone: Zone,
    features_zone: Zone,
    terms: Lexicon,
    thresholds: Thresholds = UNIFORM_THRESHOLD,
    toxicity_model: str | None = None,
) -> Report:
    """Recompute the features zone from the full curated zone.

    A single new post can change the ranks and author metrics of posts of any age, so all features are
    recomputed. Per-partition checksums limit the write to partitions that differ. Nothing is derived
    from the old features, so the next refresh repairs an interrupted one.
    """
    storage.make_folder(features_zone.spark, features_zone.path)
    features_zone.recover()
    with storage.ScratchDir(features_zone.spark, "features") as scratch:
        recomputed = scratch.save(
            build_feature_rows(curated_zone.read(), terms, thresholds, toxicity_model)
        )
        expected = _compute_partition_checksums(features_zone, recomputed)
        actual = _compute_partition_checksums(features_zone, features_zone.read())
        stale_keys = [
            key for key, checksum in expected.items() if actual.get(key) != checksum
        ]
        obsolete_keys = sorted(actual.keys() - expected.keys())
        if stale_keys:
            features_zone.overwrite_partitions(
                recomputed.filter(features_zone.is_in(stale_keys))
            )
        features_zone.empty_partitions(obsolete_keys)
    return report(
        "features refresh",
        partitions_rewritten=len(stale_keys),
        partitions_emptied=len(obsolete_keys),
    )


def _compute_partition_checksums(zone: Zone, df: DataFrame) -> dict[str, int]:
    """Return the sum of row hashes per partition. Spark's hash skips nulls, so null flags are hashed too."""
    row_hash = xxhash64(
        *zone.schema.names, *[isnull(name) for name in zone.schema.names]
    )
    checksums = df.groupBy(zone.partition_key()).agg(
        F.sum(row_hash.cast("decimal(20, 0)"))
    )
    return {key: int(checksum) for key, checksum in checksums.collect()}
