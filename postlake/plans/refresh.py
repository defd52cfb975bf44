"""The full refresh of a lake: staging, curated and features, in that order."""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from postlake import storage
from postlake.functions.metrics import UNIFORM_THRESHOLD, Thresholds
from postlake.learning.text_labels import SavedModels
from postlake.operators.lexicon import Lexicon
from postlake.operators.staging import PER_LOAD_RULES, StagingRules
from postlake.plans import jobs
from postlake.plans.reporting import Report, log
from postlake.sources.zones import Zone, curated_zone, features_zone, staging_zone

# Seconds to wait before the first and the second retry of a failed job.
RETRY_WAITS = (30, 60)


class RefreshFailed(RuntimeError):
    """Raised when a job exhausts its retries. Downstream jobs are not run."""

    def __init__(self, job: str, attempts: int):
        super().__init__(
            f"the {job} job failed {attempts} times; later jobs were not run"
        )
        self.job = job


@dataclass(frozen=True)
class Lake:
    """The staging, curated and features zones under one root directory."""

    staging: Zone
    curated: Zone
    features: Zone

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Lake:
        """Return the lake rooted at ``path``."""
        return cls(
            staging_zone(spark, f"{path}/staging"),
            curated_zone(spark, f"{path}/curated"),
            features_zone(spark, f"{path}/features"),
        )

    def reconcile(self) -> DataFrame:
        """Count rows, distinct posts and distinct authors per zone and platform for cross-zone reconciliation."""
        staging, curated, features = (
            zone.read().select(
                lit(name).alias("zone"), "platform", "post_id", "user_id"
            )
            for name, zone in vars(self).items()
        )
        return (
            staging.union(curated)
            .union(features)
            .groupBy("zone", "platform")
            .agg(
                count("*").alias("row_count"),
                count_distinct("post_id").alias("post_count"),
                count_distinct("user_id").alias("user_count"),
            )
        )


def refresh_lake(
    spark: SparkSession,
    raw_path: str,
    lake_path: str,
    markers: Lexicon,
    terms: Lexicon,
    *,
    rules: StagingRules = PER_LOAD_RULES,
    thresholds: Thresholds = UNIFORM_THRESHOLD,
    models: SavedModels = SavedModels(),
    layout: str = "any",
    retry_waits: Sequence[float] = RETRY_WAITS,
    until: str = "features",
) -> dict[str, Report]:
    """Rebuild the zones of the lake from the raw posts, and return the report of each job that ran.

    Saved ``models`` replace the lexicons; they are used for inference only and are never retrained.

    Each successful job writes a completion marker. If the previous refresh used the same arguments, lexicons and
    models but is incomplete (it failed, was interrupted or only ran ``until`` an earlier zone), this one resumes
    at the first job without a marker. That job overwrites its zone, so a partially written zone is never read.
    """
    lake = Lake.at(spark, lake_path)
    steps: dict[str, Callable[[], Report]] = {
        "staging": lambda: jobs.stage(
            spark, raw_path, lake.staging.path, rules, layout
        ),
        "curated": lambda: jobs.curate(
            spark, lake.staging.path, lake.curated.path, markers, models.language
        ),
        "features": lambda: jobs.derive_features(
            spark,
            lake.curated.path,
            lake.features.path,
            terms,
            thresholds,
            replace_all=True,
            toxicity_model=models.toxicity,
        ),
    }
    selected_jobs = list(steps)[: list(steps).index(until) + 1]
    arguments = (
        raw_path,
        rules,
        thresholds,
        layout,
        markers.digest(),
        terms.digest(),
        *models.files(spark),
    )
    run_dir = _resolve_run_folder(spark, f"{lake_path}/_refreshes", repr(arguments))
    reports = {}
    for job in selected_jobs:
        if not storage.exists(spark, f"{run_dir}/{job}.done"):
            reports[job] = _run_with_retries(job, steps[job], retry_waits)
            storage.write_note(spark, f"{run_dir}/{job}.done")
    return reports


def _resolve_run_folder(spark: SparkSession, folder: str, arguments: str) -> str:
    """Return the latest run's marker directory if it is incomplete and its arguments match, or create a new one."""
    fingerprint = hashlib.sha256(arguments.encode()).hexdigest()[:16]
    latest_run = max(storage.children(spark, folder), default="0-")
    if latest_run.endswith(fingerprint) and not storage.exists(
        spark, f"{folder}/{latest_run}/features.done"
    ):
        return f"{folder}/{latest_run}"
    run_dir = f"{folder}/{int(latest_run.partition('-')[0]) + 1:08d}-{fingerprint}"
    storage.write_note(spark, f"{run_dir}/arguments.txt", arguments)
    return run_dir


def _run_with_retries(
    job: str, step: Callable[[], Report], retry_waits: Sequence[float]
) -> Report:
    for wait_seconds in retry_waits:
        try:
            return step()
        except Exception:
            log.warning(
                "the %s job failed; retrying in %s seconds",
                job,
                wait_seconds,
                exc_info=True,
            )
            time.sleep(wait_seconds)
    try:
        return step()
    except Exception as error:
        raise RefreshFailed(job, len(retry_waits) + 1) from error
