"""Queries that run the batch jobs against the tables in a data directory.

Each query copies its input tables, unchanged, into the files or zones that its job reads, in a new
subdirectory of the shared scratch directory. It then runs the job and returns the job's output.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if

from postlake.analytics.moderation import watchlist
from postlake.functions.metrics import NETWORK_THRESHOLDS, UNIFORM_THRESHOLD, Thresholds
from postlake.learning.text_labels import SavedModels, learn_models
from postlake.operators.curation import curate_posts
from postlake.operators.features import build_features
from postlake.operators.staging import ALL_NETWORK_RULES, PER_LOAD_RULES, StagingRules
from postlake.plans import jobs
from postlake.plans.agreement import compare_with_word_lists
from postlake.plans.erasure import erase_accounts
from postlake.plans.merge import merge_posts, refresh_features
from postlake.plans.publishing import publish
from postlake.plans.refresh import Lake, refresh_lake
from postlake.schemas import DETAILS, OPTIONAL_FLAGS
from postlake.sources import zones
from postlake.sources.deliveries import write_delivery_files
from postlake.sources.raw import write_json_lines
from postlake.sources.tables import Tables
from postlake.storage import ScratchDir


class Sandbox:
    """An empty lake in the shared scratch directory, with the input tables used to populate it."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.tables = Tables(spark, data_dir)
        self.root = ScratchDir(spark, "lake").root
        self.lake = Lake.at(spark, self.root)

    def land(self, table: str) -> str:
        """Write a table to the raw zone as JSON Lines and return the zone's path."""
        write_json_lines(self.tables.read(table), f"{self.root}/raw/{table}")
        return f"{self.root}/raw"

    def fill_curated(self) -> zones.Zone:
        """Populate the curated zone from ``curated_posts`` and return the zone."""
        self.lake.curated.overwrite(self.tables.read("curated_posts"))
        return self.lake.curated

    def fill_features(self) -> zones.Zone:
        """Populate the features zone with features built from ``curated_posts`` and return the zone."""
        self.lake.features.overwrite(
            build_features(self.tables.read("curated_posts"), self.tables.terms())
        )
        return self.lake.features


def raw_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and normalize raw posts from all networks, and return the staging zone."""
    sandbox = Sandbox(spark, data_dir)
    jobs.stage(spark, sandbox.land("raw_posts"), sandbox.lake.staging.path)
    return sandbox.lake.staging.read().drop(*OPTIONAL_FLAGS)


def staging_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the staged load and return the latest complete record for each post, with date and language."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.lake.staging.overwrite(
        sandbox.tables.read("staged_posts"), zones.as_they_come
    )
    jobs.curate(
        spark,
        sandbox.lake.staging.path,
        sandbox.lake.curated.path,
        sandbox.tables.markers(),
    )
    return _without_load_time(sandbox.lake.curated).drop(*DETAILS)


def landed_files_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and curate delivery files of any layout, including corrupt ones, and return the curated posts."""
    sandbox = Sandbox(spark, data_dir)
    write_delivery_files(
        sandbox.tables.read_spread("landed_files"), f"{sandbox.root}/raw"
    )
    jobs.stage(spark, f"{sandbox.root}/raw", sandbox.lake.staging.path)
    jobs.curate(
        spark,
        sandbox.lake.staging.path,
        sandbox.lake.curated.path,
        sandbox.tables.markers(),
    )
    return _without_load_time(sandbox.lake.curated)


def curated_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive engagement, virality, hashtag, author and toxicity features for each curated post."""
    sandbox = Sandbox(spark, data_dir)
    jobs.derive_features(
        spark,
        sandbox.fill_curated().path,
        sandbox.lake.features.path,
        sandbox.tables.terms(),
    )
    return _without_load_time(sandbox.lake.features)


def lake_refresh(
    spark: SparkSession,
    data_dir: str,
    rules: StagingRules = PER_LOAD_RULES,
    thresholds: Thresholds = UNIFORM_THRESHOLD,
) -> DataFrame:
    """Run all three jobs on the raw posts and return the features zone."""
    sandbox = Sandbox(spark, data_dir)
    markers = sandbox.tables.markers()
    terms = sandbox.tables.terms()
    refresh_lake(
        spark,
        sandbox.land("raw_posts"),
        sandbox.root,
        markers,
        terms,
        rules=rules,
        thresholds=thresholds,
    )
    return _without_load_time(sandbox.lake.features)


def lake_refresh_all_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh with per-network counters and thresholds, so X and Reddit posts also get rates."""
    return lake_refresh(spark, data_dir, ALL_NETWORK_RULES, NETWORK_THRESHOLDS)


def lake_refresh_with_models(
    spark: SparkSession, data_dir: str, models_path: str | None = None
) -> DataFrame:
    """Run a full refresh with models trained on the labeled texts, and log their agreement with the lexicons."""
    sandbox = Sandbox(spark, data_dir)
    markers = sandbox.tables.markers()
    terms = sandbox.tables.terms()
    models_path = models_path or f"{sandbox.root}/models"
    learn_models(sandbox.tables.read_spread("labeled_texts"), models_path)
    refresh_lake(
        spark,
        sandbox.land("raw_posts"),
        sandbox.root,
        markers,
        terms,
        models=SavedModels.at(models_path),
    )
    compare_with_word_lists(sandbox.lake, markers, terms)
    return _without_load_time(sandbox.lake.features)


def resume_lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh through staging, resume it, and return the reconciliation counts for all zones."""
    sandbox = Sandbox(spark, data_dir)
    refresh = partial(
        refresh_lake,
        spark,
        sandbox.land("raw_posts"),
        sandbox.root,
        sandbox.tables.markers(),
        sandbox.tables.terms(),
    )
    refresh(until="staging")
    refresh()
    return sandbox.lake.reconcile()


def canonical_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the canonical feed, which already uses common field names, and return its curated zone."""
    return _without_load_time(_curate_canonical(spark, Sandbox(spark, data_dir)))


def canonical_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive canonical feed features: engagement per follower (zero without followers) and one trending threshold."""
    sandbox = Sandbox(spark, data_dir)
    curated = _curate_canonical(spark, sandbox)
    jobs.derive_canonical_features(
        spark, curated.path, sandbox.lake.features.path, sandbox.tables.terms()
    )
    return _without_load_time(
        zones.canonical_features_zone(spark, sandbox.lake.features.path)
    )


def load_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every raw row as either curated or discarded, with the discard reason."""
    return jobs.run_row_reconciliation(
        Tables(spark, data_dir).read("raw_posts"),
        ScratchDir(spark, "audit").path("discarded"),
    )


def upsert_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged load into the curated zone and return each post with its merge action."""
    sandbox = Sandbox(spark, data_dir)
    zone = sandbox.fill_curated()
    actions_path = f"{sandbox.root}/actions"
    merge_posts(zone, _curate_staged_load(sandbox.tables), actions_path=actions_path)
    actions = spark.read.parquet(actions_path).filter(col("action") != "ignored")
    posts = zone.read().select(
        "post_id",
        "platform",
        "user_id",
        "content",
        "likes",
        "hashtags",
        "event_timestamp",
        "event_date",
        "detected_language",
    )
    return posts.join(actions, "post_id", "left").fillna({"action": "kept"})


def overwrite_touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the feature partitions affected by the staged load and return a summary of every partition."""
    sandbox = Sandbox(spark, data_dir)
    loaded_at = datetime.now(UTC)
    zone = sandbox.fill_features()
    incoming_posts = ScratchDir(spark, "load").save(
        _curate_staged_load(sandbox.tables, loaded_at)
    )
    zone.overwrite_partitions(build_features(incoming_posts, sandbox.tables.terms()))
    return (
        zone.read()
        .groupBy("event_date", "platform")
        .agg(
            bool_or(col("ingestion_timestamp") == loaded_at).alias("replaced"),
            count("*").alias("posts"),
            count_if("is_trending").alias("trending_posts"),
            count_if("is_toxic").alias("toxic_posts"),
        )
    )


def refresh_features_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged load and return the refreshed features, including existing posts' ranks and author metrics."""
    sandbox = Sandbox(spark, data_dir)
    curated = sandbox.fill_curated()
    features = sandbox.fill_features()
    merge_posts(curated, _curate_staged_load(sandbox.tables))
    refresh_features(curated, features, sandbox.tables.terms())
    return _without_load_time(features)


def erase_authors(
    spark: SparkSession, data_dir: str, min_toxic_share: float = 0.25
) -> DataFrame:
    """Erase the most toxic accounts from the lake and return the remaining posts' mentions and hashtag ranks."""
    sandbox = Sandbox(spark, data_dir)
    curated = sandbox.fill_curated()
    features = sandbox.fill_features()
    terms = sandbox.tables.terms()
    flagged_accounts = watchlist(sandbox.tables.read_spread("curated_posts"), terms)
    erase_accounts(
        sandbox.root,
        flagged_accounts.filter(col("toxic_share") >= min_toxic_share),
        terms,
    )
    posts = features.read().join(
        curated.read().select("post_id", "mentions"), "post_id", "full"
    )
    return posts.select(
        "post_id",
        "platform",
        "event_date",
        "user_id",
        "mentions",
        "avg_hashtag_rank",
        "best_hashtag_rank",
    )


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the features zone, export the five standard reports as CSV, and return the export summary."""
    sandbox = Sandbox(spark, data_dir)
    return publish(
        sandbox.fill_features(),
        f"post_features_{uuid.uuid4().hex}",
        f"{sandbox.root}/exports",
    )


def _curate_canonical(spark: SparkSession, sandbox: Sandbox) -> zones.Zone:
    jobs.curate_canonical(
        spark,
        sandbox.land("canonical_posts"),
        sandbox.lake.curated.path,
        sandbox.tables.markers(),
    )
    return zones.canonical_curated_zone(spark, sandbox.lake.curated.path)


def _curate_staged_load(tables: Tables, loaded_at: datetime | None = None) -> DataFrame:
    return curate_posts(tables.read("staged_posts"), tables.markers(), loaded_at)


def _without_load_time(zone: zones.Zone) -> DataFrame:
    """Read a zone without ``ingestion_timestamp``, the only column that differs between runs."""
    return zone.read().drop("ingestion_timestamp")
