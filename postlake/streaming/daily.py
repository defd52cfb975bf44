"""Daily metrics per platform, updated incrementally as late and revised posts arrive.

A streaming aggregation cannot retract a superseded version from a sum. Instead, a ledger stores each post's
current version and its contribution to the totals, and each batch appends the deltas from new and
superseding versions. Streaming state is used only to track the event dates seen for each post ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.exact import SUM_DECIMAL_TYPE, mean_from_total
from postlake.functions.times import utc_date
from postlake.operators.curation import get_latest_versions, version
from postlake.operators.decoding import decode_payloads
from postlake.operators.features import with_engagement
from postlake.operators.lexicon import Lexicon
from postlake.operators.staging import PER_LOAD_RULES, StagingRules, stage_posts
from postlake.operators.toxicity import with_toxicity
from postlake.schemas import DATE, LONG, STRING, record
from postlake.storage import ScratchDir
from postlake.streaming.batch_log import BatchLog
from postlake.streaming.runtime import (
    FLUSH_SECONDS,
    start_foreach_batch,
    decode_timestamped_posts,
)

_GROUP_FIELDS = {"event_date": DATE, "platform": STRING}
_SUM_FIELDS = {
    "posts": LONG,
    "rated": LONG,
    "trending": LONG,
    "engagement": SUM_DECIMAL_TYPE,
    "toxicity": SUM_DECIMAL_TYPE,
}


def track_daily_evolution(
    records: DataFrame,
    output_path: str,
    checkpoint_path: str,
    terms: Lexicon,
    flush_seconds: int | None = FLUSH_SECONDS,
    rules: StagingRules = PER_LOAD_RULES,
) -> StreamingQuery:
    """Publish metric deltas per date and platform after each batch.

    A post can already be in the ledger only if it arrived more than once, and only under the event date of
    one of its versions. Each batch therefore reads only those dates from the ledger.
    """
    staged = stage_posts(decode_payloads(records, rules.raw_fields()), rules)
    # The raw text affects no metric, so it is not needed as a tiebreaker between versions.
    posts = staged.withColumn("content_raw", lit(None).cast(STRING))
    grouped_by_id = decode_timestamped_posts(records).groupBy(
        col("id").alias("post_id")
    )
    dates = when(count("*") > 1, collect_set(utc_date("event_timestamp")))
    duplicate_dates = grouped_by_id.agg(dates.alias("dates")).select(
        "post_id", explode("dates").alias("seen_on")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with ScratchDir(spark, "daily") as scratch:
            batch, event_dates = scratch.save_measured(batch, collect_set("seen_on"))
            incoming = _entries(get_latest_versions(batch), terms)
            ledger = BatchLog(
                spark,
                f"{output_path}/ledger",
                incoming.schema.toNullable(),
                _deduplicate_entries,
            )
            history = ledger.changes(before=batch_id).filter(
                col("event_date").isin(event_dates)
            )
            existing = _deduplicate_entries(
                history.join(batch.dropna(subset="seen_on"), "post_id", "left_semi")
            )
            joined = incoming.join(
                existing.select("post_id", col("entry").alias("booked")),
                "post_id",
                "left",
            )
            upserts = scratch.save(
                joined.filter("booked IS NULL OR entry.version < booked.version")
            )

            retractions = (
                upserts.dropna(subset="booked")
                .select("booked.*")
                .withColumns({n: -col(n) for n in _SUM_FIELDS})
            )
            ledger.append(upserts.sortWithinPartitions("event_date"), batch_id)
            _open_metrics_log(spark, output_path).append(
                _compute_net_totals(upserts.select("entry.*").union(retractions)),
                batch_id,
            )

    return start_foreach_batch(
        posts.unionByName(duplicate_dates, allowMissingColumns=True),
        process_batch,
        checkpoint_path,
        flush_seconds,
    )


def read_daily_evolution(spark: SparkSession, path: str) -> DataFrame:
    """Read the current daily report, omitting date and platform groups that revisions have left with no posts."""
    totals = _open_metrics_log(spark, path).current()
    return totals.select(
        *_GROUP_FIELDS,
        col("posts").alias("posts_del_dia"),
        (100 * mean_from_total(col("engagement"), col("rated"))).alias(
            "engagement_promedio"
        ),
        col("trending").alias("posts_trending"),
        mean_from_total(col("toxicity"), col("posts")).alias("toxicidad_promedio"),
    )


def _entries(posts: DataFrame, terms: Lexicon) -> DataFrame:
    """Build each post's ledger ``entry``: its version and its contribution to the date and platform totals."""
    entry = struct(
        version().alias("version"),
        *_GROUP_FIELDS,
        lit(1).alias("posts"),
        col("engagement_rate").isNotNull().cast("int").alias("rated"),
        zeroifnull(col("is_trending").cast("int")).alias("trending"),
        zeroifnull("engagement_rate").cast(SUM_DECIMAL_TYPE).alias("engagement"),
        col("toxicity_score").cast(SUM_DECIMAL_TYPE).alias("toxicity"),
    )
    return with_toxicity(with_engagement(posts), "content", terms).select(
        "post_id", "event_date", entry.alias("entry")
    )


def _deduplicate_entries(ledger: DataFrame) -> DataFrame:
    """Return the current entry for each post, sorted by date within partitions to enable data skipping."""
    current_entries = ledger.groupBy("post_id").agg(F.min("entry").alias("entry"))
    return current_entries.select(
        "post_id", "entry.event_date", "entry"
    ).sortWithinPartitions("event_date")


def _compute_net_totals(entries: DataFrame) -> DataFrame:
    """Sum entries by date and platform, dropping groups whose totals are all zero."""
    totals = entries.groupBy(*_GROUP_FIELDS).agg(
        *[F.sum(name).alias(name) for name in _SUM_FIELDS]
    )
    return totals.filter(greatest(*[col(name) != 0 for name in _SUM_FIELDS]))


def _open_metrics_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(
        spark,
        f"{path}/figures",
        record(**_GROUP_FIELDS, **_SUM_FIELDS),
        _compute_net_totals,
    )
