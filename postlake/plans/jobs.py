"""ETL jobs that transform posts from one zone to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit

from postlake import schemas
from postlake.functions.metrics import (
    CANONICAL_THRESHOLD,
    UNIFORM_THRESHOLD,
    Thresholds,
)
from postlake.learning.text_labels import (
    TOXICITY_THRESHOLD,
    predict_language,
    predict_toxicity,
)
from postlake.operators.columns import conform_to_schema
from postlake.operators.curation import curate_canonical_posts, curate_posts
from postlake.operators.features import build_canonical_features, build_features
from postlake.operators.lexicon import EMPTY_LEXICON, Lexicon
from postlake.operators.quality import find_discarded_rows, reconcile_row_counts
from postlake.operators.staging import PER_LOAD_RULES, StagingRules, stage_posts
from postlake.plans.reporting import Report, report
from postlake.sources import zones
from postlake.sources.evolved import has_legacy_layout, read_mixed_layouts
from postlake.sources.raw import RAW_READERS, read_json_lines, tuned_for_small_files
from postlake.storage import ScratchDir, write_note

# The leading underscore makes table readers skip this file.
CORRUPT_FILES_MANIFEST = "_damaged_files.txt"


def stage(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rules: StagingRules = PER_LOAD_RULES,
    layout: str = "any",
) -> Report:
    """Clean and validate the raw posts at ``input_path``, and overwrite the staging zone with them.

    ``layout`` selects the raw file reader; see :data:`postlake.sources.raw.RAW_READERS`. Corrupt files are
    counted and listed in the report, and each corrupt record counts as one discarded row. Their paths are also
    written to ``CORRUPT_FILES_MANIFEST`` in the zone directory, one per line.
    """
    with tuned_for_small_files(spark):
        observation, raw_df = Observation(), RAW_READERS[layout](
            spark, input_path, rules.raw_fields()
        )
        corrupt_file = (
            col("damaged_file")
            if "damaged_file" in raw_df.columns
            else lit(None).cast("string")
        )
        raw_df = raw_df.observe(
            observation,
            count("*").alias("rows"),
            collect_set(corrupt_file).alias("damaged"),
        )
        staged_count = zones.staging_zone(spark, output_path).overwrite(
            stage_posts(raw_df, rules), zones.as_they_come
        )
    read_count = observation.get["rows"]
    corrupt_paths = sorted(observation.get["damaged"])
    write_note(
        spark,
        f"{output_path}/{CORRUPT_FILES_MANIFEST}",
        "".join(f"{path}\n" for path in corrupt_paths),
    )
    corrupt_stats = (
        {"damaged": len(corrupt_paths), "damaged_files": corrupt_paths}
        if corrupt_paths
        else {}
    )
    return report(
        "staging",
        read=read_count,
        kept=staged_count,
        discarded=read_count - staged_count,
        **corrupt_stats,
    )


def curate(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    markers: Lexicon,
    language_model: str | None = None,
) -> Report:
    """Overwrite the curated zone with the latest complete record for each post in the staging zone.

    If ``language_model`` is set, the model saved at that path detects languages instead of ``markers``.
    """
    posts = curate_posts(
        zones.staging_zone(spark, input_path).read(),
        EMPTY_LEXICON if language_model else markers,
    )
    with ScratchDir(spark, "curate") as scratch:
        if language_model:
            posts = scratch.save(posts.drop("detected_language"))
            languages = predict_language(posts, language_model).toDF(
                "post_id", "detected_language"
            )
            posts = posts.join(languages, "post_id").select(schemas.CURATED.names)
        return report(
            "curated", written=zones.curated_zone(spark, output_path).overwrite(posts)
        )


def derive_features(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    terms: Lexicon,
    thresholds: Thresholds = UNIFORM_THRESHOLD,
    replace_all: bool = False,
    toxicity_model: str | None = None,
) -> Report:
    """Write features for a curated zone. Only partitions that receive rows are overwritten, unless ``replace_all``.

    The input may include legacy directories partitioned only by platform. If ``toxicity_model`` is set, the
    toxicity score is the probability from the model saved at that path instead of the lexicon-based score.
    """
    if has_legacy_layout(spark, input_path):
        curated = read_mixed_layouts(spark, input_path, schemas.CURATED)
    else:
        curated = zones.curated_zone(spark, input_path).read()
    features = build_feature_rows(curated, terms, thresholds, toxicity_model)
    zone = zones.features_zone(spark, output_path)
    written_count = (
        zone.overwrite(features) if replace_all else zone.overwrite_partitions(features)
    )
    # Each curated post produces exactly one feature row.
    return report("features", read=written_count, written=written_count)


def build_feature_rows(
    curated: DataFrame,
    terms: Lexicon,
    thresholds: Thresholds,
    toxicity_model: str | None,
) -> DataFrame:
    """Build the features zone rows, scoring toxicity with the saved model if given, or with ``terms`` otherwise."""
    if not toxicity_model:
        return build_features(curated, terms, thresholds)
    score = F.round("toxic_probability", 4)
    scores = predict_toxicity(curated, toxicity_model).select(
        "post_id",
        score.alias("toxicity_score"),
        (score >= TOXICITY_THRESHOLD).alias("is_toxic"),
    )
    base_features = build_features(
        curated.withColumn("content", lit("")), EMPTY_LEXICON, thresholds
    )
    return conform_to_schema(
        base_features.drop("toxicity_score", "is_toxic").join(scores, "post_id"),
        schemas.FEATURES,
    )


def curate_canonical(
    spark: SparkSession, input_path: str, output_path: str, markers: Lexicon
) -> Report:
    """Overwrite the canonical feed's curated zone from its JSON Lines input."""
    posts = curate_canonical_posts(
        read_json_lines(spark, input_path, schemas.CANONICAL), markers
    )
    return report(
        "canonical curated",
        written=zones.canonical_curated_zone(spark, output_path).overwrite(posts),
    )


def derive_canonical_features(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    terms: Lexicon,
    thresholds: Thresholds = CANONICAL_THRESHOLD,
) -> Report:
    """Overwrite the canonical feed's features zone. Raises ``FileNotFoundError`` if the curated zone is incomplete."""
    curated = zones.canonical_curated_zone(spark, input_path)
    if not curated.is_complete():
        raise FileNotFoundError(f"no finished curated zone at {input_path}")
    features = build_canonical_features(curated.read(), terms, thresholds)
    return report(
        "canonical features",
        written=zones.canonical_features_zone(spark, output_path).overwrite(features),
    )


def run_row_reconciliation(raw_df: DataFrame, discarded_path: str) -> DataFrame:
    """Write the raw rows that are not curated to ``discarded_path`` and return the row count reconciliation."""
    discarded = find_discarded_rows(raw_df)
    discarded.write.mode("overwrite").parquet(discarded_path)
    return reconcile_row_counts(
        raw_df,
        raw_df.sparkSession.read.schema(discarded.schema).parquet(discarded_path),
    )
