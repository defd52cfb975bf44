"""Data quality audits for the raw feed: discarded rows, duplicate ids and source data profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from postlake.functions.exact import digest
from postlake.functions.names import normalize_handle, normalize_platform
from postlake.functions.payloads import infer_field_types
from postlake.operators.columns import explode_rows, with_columns_evaluated_once
from postlake.operators.curation import version
from postlake.operators.decoding import decode_payloads
from postlake.operators.staging import (
    ALL_NETWORK_RULES,
    MIN_TEXT_LENGTH,
    normalize_posts,
)
from postlake.schemas import RAW
from postlake.storage import materialize

DISCARD_REASONS = ("no_id", "no_text", "short_text", "no_time", "duplicate")

# Ids are hashed into this many buckets, which caps the broadcast at about 100 MB.
ID_HASH_BUCKETS = 1 << 22

RAW_COUNTERS = tuple(
    name for sources in ALL_NETWORK_RULES.counter_sources.values() for name in sources
)


def find_discarded_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that do not become curated posts, unchanged except for an added discard ``reason``.

    Invalid rows are returned directly from the scan. Duplicate ids are detected from the id column alone, and
    their hash buckets, which are bounded in number, are broadcast to select the rows that need a shuffle.

    Deduplication runs in two phases: first within each input split, then across the rows kept from each
    split. No task therefore processes more than one split's worth of an id, even for exact duplicates.
    The split id is safe to use as a salt because a retried task reads the same split again.
    """
    bucket = pmod(xxhash64("id"), lit(ID_HASH_BUCKETS))
    duplicate_ids_df = (
        raw_df.dropna(subset="id").groupBy("id").count().filter(col("count") > 1)
    )
    buckets_df = broadcast(duplicate_ids_df.select(bucket.alias("_slot")).distinct())
    candidates_df = raw_df.join(buckets_df, bucket == col("_slot"), "left_semi")
    versions_df = _with_discard_reason(candidates_df).filter(col("reason").isNull())
    discarded_row_salt = when(col("reason").isNotNull(), col("_split"))
    for salt in (col("_split"), discarded_row_salt):
        row_number = F.row_number().over(
            Window.partitionBy("post_id", "reason", salt).orderBy("_version")
        )
        versions_df = versions_df.withColumn(
            "reason", coalesce("reason", when(row_number > 1, "duplicate"))
        )
    return (
        _with_discard_reason(raw_df)
        .union(versions_df)
        .filter(col("reason").isNotNull())
        .select("_raw.*", "reason")
    )


def _with_discard_reason(raw_df: DataFrame) -> DataFrame:
    packed_df = raw_df.withColumns(
        {"_raw": struct(*raw_df.columns), "_split": spark_partition_id()}
    )
    normalized_df = normalize_posts(
        packed_df, keep=["_raw", "_split"]
    ).withColumnsRenamed({"content_clean": "content", "timestamp": "event_timestamp"})
    discard_reason = (
        when(col("post_id").isNull(), "no_id")
        .when(col("content").isNull(), "no_text")
        .when(col("text_length") < MIN_TEXT_LENGTH, "short_text")
        .when(col("event_timestamp").isNull(), "no_time")
    )
    return with_columns_evaluated_once(normalized_df, reason=discard_reason).select(
        "_raw", "_split", "post_id", version().alias("_version"), "reason"
    )


def reconcile_row_counts(raw_df: DataFrame, discarded_df: DataFrame) -> DataFrame:
    """Return row count, distinct ids and share of the load for 'curated' and each discard reason, including zeros."""
    by_reason_df = discarded_df.groupBy("reason").agg(
        count("*").alias("rows"), count_distinct("id").alias("ids")
    )
    counts_df = by_reason_df.unionByName(
        raw_df.agg(count("*").alias("loaded")), allowMissingColumns=True
    )

    def sum_for_reason(count_col: str, reason: str) -> Column:
        return F.sum(when(col("reason") == reason, col(count_col)).otherwise(0))

    def build_outcome_row(
        name: str, row_count: Column, id_count: Column
    ) -> dict[str, Column]:
        return {
            "outcome": lit(name),
            "row_count": row_count,
            "ids": id_count,
            "share": try_divide(row_count, F.sum("loaded")),
        }

    curated_count = F.sum("loaded") - coalesce(F.sum("rows"), lit(0))
    outcomes = [
        build_outcome_row(
            reason, sum_for_reason("rows", reason), sum_for_reason("ids", reason)
        )
        for reason in DISCARD_REASONS
    ]
    return counts_df.select(
        explode_rows(
            *outcomes, build_outcome_row("curated", curated_count, curated_count)
        )
    )


def audit_repeated_ids(raw_df: DataFrame) -> DataFrame:
    """Classify each duplicate id as a 'retry' (identical rows), a 'revision' or a 'collision' (different authors)."""
    versions_df = (
        raw_df.filter(col("id").isNotNull())
        .groupBy("id", "usuario", digest(*raw_df.columns))
        .agg(count("*").alias("copies"))
    )
    id_stats_df = versions_df.groupBy(col("id").alias("post_id")).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        count_distinct(struct("usuario")).alias("authors"),
    )
    duplicate_kind = (
        when(col("authors") > 1, "collision")
        .when(col("versions") > 1, "revision")
        .otherwise("retry")
    )
    return id_stats_df.filter(col("copies") > 1).withColumn("kind", duplicate_kind)


def profile_counters(
    raw_df: DataFrame, counters: Sequence[str] = RAW_COUNTERS
) -> DataFrame:
    """Compute null, negative, zero and positive counts, plus min and max, for each raw counter by platform.

    All counters are aggregated in a single pass, and only the small result is unpivoted.
    """

    def profile_counter(name: str) -> dict[str, Column]:
        value = col(name)
        return {
            "field": lit(name),
            "null_count": count_if(value.isNull()),
            "negative_count": count_if(value < 0),
            "zero_count": count_if(value == 0),
            "positive_count": count_if(value > 0),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return raw_df.groupBy(normalize_platform("red_social").alias("platform")).agg(
        explode_rows(*map(profile_counter, counters))
    )


def resolve_aliases(raw_df: DataFrame) -> DataFrame:
    """Return each account's handle variants, platforms, raw row count and distinct post count."""
    user_id = normalize_handle("usuario").alias("user_id")
    handle_counts_df = raw_df.groupBy("usuario", "red_social").count()
    aliases_df = handle_counts_df.groupBy(user_id).agg(
        sort_array(collect_set("usuario")).alias("spellings"),
        sort_array(collect_set(normalize_platform("red_social"))).alias("platforms"),
        F.sum("count").alias("raw_rows"),
    )
    return aliases_df.join(
        raw_df.groupBy(user_id).agg(count_distinct("id").alias("posts")), "user_id"
    )


def profile_payload_fields(records_df: DataFrame) -> DataFrame:
    """Profile the top-level fields of valid payloads: value types, frequency, and first and last seen times.

    Payloads have few distinct schemas, so they are counted by schema before being exploded into fields.
    """
    valid_df = decode_payloads(records_df, fields=()).filter("readable")
    schemas_df = (
        valid_df.select(
            "seq_no", "arrived_at", infer_field_types(col("payload")).alias("shape")
        )
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
    )
    schemas_df = materialize(schemas_df)
    fields_df = (
        schemas_df.select("*", inline("shape"))
        .groupBy("field", "kind")
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
    return fields_df.select(
        "field",
        "kind",
        "records",
        (col("records") / schemas_df.agg(F.sum("records")).scalar()).alias("share"),
        "first_seen",
        "last_seen",
        col("field").isin(RAW.names).alias("declared"),
    )
