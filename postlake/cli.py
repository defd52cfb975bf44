"""Run batch jobs, streaming jobs and reports on a data lake of social media posts."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from postlake import storage
from postlake.analytics.drift import weekly_drift
from postlake.functions.metrics import (
    CANONICAL_THRESHOLD,
    NETWORK_THRESHOLDS,
    UNIFORM_THRESHOLD,
    Thresholds,
)
from postlake.learning import text_labels
from postlake.learning.text_labels import SavedModels
from postlake.operators.curation import curate_posts
from postlake.operators.lexicon import EMPTY_LEXICON, Lexicon
from postlake.operators.staging import ALL_NETWORK_RULES, PER_LOAD_RULES, StagingRules
from postlake.plans import compaction, jobs, merge, publishing
from postlake.plans.agreement import compare_with_word_lists
from postlake.plans.erasure import erase_accounts
from postlake.plans.incremental import IncrementalFileLoader
from postlake.plans.refresh import RETRY_WAITS, Lake, refresh_lake
from postlake.plans.reporting import Report
from postlake.queries import all_queries
from postlake.schemas import LABELED_TEXTS
from postlake.session import build_session
from postlake.sources import zones
from postlake.sources.catalog import register_zone_table
from postlake.sources.deliveries import read_delivery_files
from postlake.sources.raw import RAW_READERS
from postlake.sources.word_lists import read_markers, read_terms
from postlake.streaming import alerts, authors, curated, daily, hashtags, health, ingest
from postlake.streaming.runtime import DRAIN, FLUSH_SECONDS, read_records

ZONES = {"curated": zones.curated_zone, "features": zones.features_zone}
MODELS = {
    "language": text_labels.learn_language,
    "toxicity": text_labels.learn_toxicity,
}


def stage(spark: SparkSession, args: Namespace) -> Report:
    """Clean and validate raw posts and write them to the staging zone."""
    return jobs.stage(
        spark, args.input, args.output, _resolve_staging_rules(args), args.layout
    )


def curate(spark: SparkSession, args: Namespace) -> Report:
    """Deduplicate staged posts into the curated zone, keeping the latest record for each post."""
    return jobs.curate(
        spark,
        args.input,
        args.output,
        _markers(spark, args),
        _resolve_models(args).language,
    )


def features(spark: SparkSession, args: Namespace) -> Report:
    """Derive the features zone from the curated zone."""
    terms = _terms(spark, args)
    thresholds = _resolve_thresholds(args, UNIFORM_THRESHOLD)
    model = _resolve_models(args).toxicity
    return jobs.derive_features(
        spark, args.input, args.output, terms, thresholds, toxicity_model=model
    )


def learn(spark: SparkSession, args: Namespace) -> dict:
    """Train the named model, or both, on a Parquet table of labeled texts and report holdout metrics."""
    labeled_texts = spark.read.schema(LABELED_TEXTS).parquet(args.input)
    if args.model:
        return MODELS[args.model](labeled_texts, args.output).quality
    return text_labels.learn_models(labeled_texts, args.output)


def refresh(spark: SparkSession, args: Namespace) -> dict[str, Report]:
    """Run stage, curate and features in order, with retries. Resumes an interrupted refresh."""
    return refresh_lake(
        spark,
        args.input,
        args.output,
        _markers(spark, args),
        _terms(spark, args),
        rules=_resolve_staging_rules(args),
        thresholds=_resolve_lake_thresholds(args),
        models=_resolve_models(args),
        layout=args.layout,
        retry_waits=args.retry_waits,
    )


def agreement(spark: SparkSession, args: Namespace) -> Report:
    """Report how well the lake's stored language and toxicity labels agree with the word lists."""
    return compare_with_word_lists(
        Lake.at(spark, args.input), _markers(spark, args), _terms(spark, args)
    )


def erase(spark: SparkSession, args: Namespace) -> Report:
    """Erase accounts from the curated and features zones. Pass the same options used to refresh the lake."""
    accounts = spark.read.parquet(args.accounts)
    return erase_accounts(
        args.lake,
        accounts,
        _terms(spark, args),
        _resolve_lake_thresholds(args),
        _resolve_models(args).toxicity,
    )


def drift(spark: SparkSession, args: Namespace) -> None:
    """Measure week-over-week feature drift in the features zone."""
    _save_or_show(weekly_drift(zones.features_zone(spark, args.input).read()), args)


def canonical_curate(spark: SparkSession, args: Namespace) -> Report:
    """Curate the canonical feed, whose field names are already standardized."""
    return jobs.curate_canonical(spark, args.input, args.output, _markers(spark, args))


def canonical_features(spark: SparkSession, args: Namespace) -> Report:
    """Derive features for the canonical feed."""
    thresholds = _resolve_thresholds(args, CANONICAL_THRESHOLD)
    return jobs.derive_canonical_features(
        spark, args.input, args.output, _terms(spark, args), thresholds
    )


def load_files(spark: SparkSession, args: Namespace) -> Report:
    """Incrementally load unprocessed delivery files into the staging zone."""
    return IncrementalFileLoader(
        spark, args.output, args.ledger, _resolve_staging_rules(args)
    ).load(read_delivery_files(spark, args.input))


def upsert(spark: SparkSession, args: Namespace) -> Report:
    """Upsert staged posts into the curated zone."""
    staged = zones.incremental_staging_zone(spark, args.input).read()
    if args.from_load is not None:
        staged = staged.filter(staged.load_id >= args.from_load)
    return merge.merge_posts(
        zones.curated_zone(spark, args.output),
        curate_posts(staged, _markers(spark, args)),
    )


def update_features(spark: SparkSession, args: Namespace) -> Report:
    """Rewrite the features zone partitions that are out of sync with the curated zone."""
    source = zones.curated_zone(spark, args.input)
    target = zones.features_zone(spark, args.output)
    terms = _terms(spark, args)
    thresholds = _resolve_thresholds(args, UNIFORM_THRESHOLD)
    return merge.refresh_features(
        source, target, terms, thresholds, _resolve_models(args).toxicity
    )


def compact(spark: SparkSession, args: Namespace) -> Report:
    """Compact the small files in a zone."""
    return compaction.compact_zone(
        ZONES[args.zone](spark, args.input), args.target_file_bytes
    )


def publish(spark: SparkSession, args: Namespace) -> Report:
    """Register the features zone as a table and export the five standard reports as CSV."""
    exports = publishing.publish(
        zones.features_zone(spark, args.input), args.table, args.output
    )
    return {export.report: export.row_count for export in exports.collect()}


def sql(spark: SparkSession, args: Namespace) -> None:
    """Register the features zone as a table and run a SQL statement from a file against it."""
    register_zone_table(zones.features_zone(spark, args.input), args.table)
    _save_or_show(spark.sql(args.file.read_text(encoding="utf-8")), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    _save_or_show(all_queries()[args.name](spark, args.input), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on record files as they arrive in a directory."""
    job, *lexicon_loaders = STREAMS[args.job]
    records = read_records(spark, args.input)
    lexicons = [loader(spark, args) for loader in lexicon_loaders]
    flush_seconds = DRAIN if args.drain else args.flush_seconds
    if args.job == "curated":
        job = partial(job, sole_writer=args.sole_writer)
    job(
        records, args.output, args.checkpoint, *lexicons, flush_seconds=flush_seconds
    ).awaitTermination()


def _resolve_models(args: Namespace) -> SavedModels:
    defaults = SavedModels.at(args.models) if args.models else SavedModels()
    return SavedModels(
        args.language_model or defaults.language,
        args.toxicity_model or defaults.toxicity,
    )


def _markers(spark: SparkSession, args: Namespace) -> Lexicon:
    if _resolve_models(args).language:
        return EMPTY_LEXICON
    if not args.markers:
        raise SystemExit("this job needs --markers")
    return read_markers(spark, args.markers)


def _terms(spark: SparkSession, args: Namespace) -> Lexicon:
    if _resolve_models(args).toxicity:
        return EMPTY_LEXICON
    if not args.terms:
        raise SystemExit("this job needs --terms")
    return read_terms(spark, args.terms)


def _resolve_staging_rules(args: Namespace) -> StagingRules:
    return ALL_NETWORK_RULES if args.all_networks else PER_LOAD_RULES


def _threshold(text: str) -> tuple[str, float]:
    platform, _, rate = text.rpartition("=")
    return platform, float(rate)


def _resolve_thresholds(args: Namespace, defaults: Thresholds) -> Thresholds:
    overrides = dict(args.threshold)
    return Thresholds(
        overrides.pop("", defaults.default), {**defaults.by_platform, **overrides}
    )


def _resolve_lake_thresholds(args: Namespace) -> Thresholds:
    return _resolve_thresholds(
        args, NETWORK_THRESHOLDS if args.all_networks else UNIFORM_THRESHOLD
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=40)


# Each entry is a streaming job followed by the loaders for its lexicon arguments.
STREAMS = {
    "ingest": (ingest.land_records,),
    "dedup": (ingest.pass_posts_once,),
    "curated": (curated.curate_stream, _markers),
    "daily": (daily.track_daily_evolution, _terms),
    "hashtags": (hashtags.track_trending_hashtags,),
    "authors": (authors.track_author_activity,),
    "alerts": (alerts.raise_toxicity_alerts, _terms),
    "health": (health.monitor_health,),
}

OPTIONS = {
    "name": {"choices": all_queries(), "metavar": "name", "help": "one of %(choices)s"},
    "job": {"choices": STREAMS},
    "model": {"choices": MODELS, "nargs": "?"},
    "file": {"type": Path, "help": "a local file with one SQL statement"},
    "--input": {"required": True, "help": "the folder to read"},
    "--output": {"required": True, "help": "the folder to write"},
    "--save": {
        "help": "a new folder for the whole result as Parquet; without it the first rows are shown"
    },
    "--markers": {
        "help": "common words by language: Parquet, or a .csv file of word,lang"
    },
    "--terms": {
        "help": "offensive terms: Parquet, or a .txt file with one on each line"
    },
    "--lake": {"required": True, "help": "the folder that holds the zones"},
    "--accounts": {"required": True, "help": "a Parquet table with the column user_id"},
    "--models": {
        "help": "a folder with both models, saved by learn, in place of the word lists"
    },
    "--language-model": {"help": "a model saved by learn, in place of --markers"},
    "--toxicity-model": {"help": "a model saved by learn, in place of --terms"},
    "--layout": {
        "choices": RAW_READERS,
        "default": "any",
        "help": "the form of the raw files",
    },
    "--all-networks": {
        "action": "store_true",
        "help": "use each network's own counters, and strip tags of signs",
    },
    "--threshold": {
        "type": _threshold,
        "action": "append",
        "default": [],
        "metavar": "[PLATFORM=]RATE",
    },
    "--retry-waits": {
        "type": float,
        "nargs": "*",
        "default": RETRY_WAITS,
        "metavar": "SECONDS",
    },
    "--ledger": {"required": True, "help": "the folder that records the loaded files"},
    "--from-load": {
        "type": int,
        "help": "take only this load_id of load-files and the later ones",
    },
    "--zone": {
        "choices": ZONES,
        "required": True,
        "help": "which kind of zone the input is",
    },
    "--target-file-bytes": {"type": int, "default": compaction.TARGET_FILE_BYTES},
    "--table": {
        "default": "features_social_posts",
        "help": "the name of the features table",
    },
    "--checkpoint": {
        "required": True,
        "help": "the folder that holds the stream's progress",
    },
    "--flush-seconds": {"type": int, "default": FLUSH_SECONDS},
    "--drain": {"action": "store_true", "help": "work off what has arrived, then stop"},
    "--sole-writer": {
        "action": "store_true",
        "help": "only this stream has ever written the curated zone",
    },
}

COMMANDS: dict[Callable[[SparkSession, Namespace], object], str] = {
    stage: "--input --output --layout --all-networks",
    curate: "--input --output --markers --models --language-model",
    features: "--input --output --terms --models --toxicity-model --threshold",
    learn: "model --input --output",
    refresh: "--input --output --markers --terms --models --layout --all-networks --threshold --retry-waits",
    agreement: "--input --markers --terms",
    erase: "--lake --accounts --terms --models --toxicity-model --all-networks --threshold",
    drift: "--input --save",
    canonical_curate: "--input --output --markers",
    canonical_features: "--input --output --terms --threshold",
    load_files: "--input --output --ledger --all-networks",
    upsert: "--input --output --markers --from-load",
    update_features: "--input --output --terms --models --toxicity-model --threshold",
    compact: "--input --zone --target-file-bytes",
    publish: "--input --output --table",
    sql: "file --input --table --save",
    query: "name --input --save",
    stream: "job --input --output --checkpoint --markers --terms --flush-seconds --drain --sole-writer",
}


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments and set ``run`` to the selected subcommand's handler."""
    parser = ArgumentParser(prog="postlake", description=__doc__)
    parser.add_argument(
        "--master", help="for example local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(
            run=handler, models=None, language_model=None, toxicity_model=None
        )
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, clean up its intermediate tables and print its report as JSON."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("postlake").setLevel(logging.INFO)
    spark = build_session(args.master)
    # Fail fast if the cluster has no shared directory configured, rather than hours into a job.
    storage.get_shared_folder(spark)
    try:
        report = args.run(spark, args)
    finally:
        storage.clear_scratch(spark)
    if report is not None:
        print(json.dumps(report))
