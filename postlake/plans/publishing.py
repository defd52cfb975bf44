"""Publish the features zone for SQL users and dashboards."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_extract

from postlake.analytics import reports
from postlake.sources.catalog import quote_table_name, register_zone_table
from postlake.sources.exports import export_csv, read_export
from postlake.sources.zones import Zone

# Each entry is (export directory name, report builder, column summed for the control total).
STANDARD_REPORTS = (
    ("report_platform_trends", reports.platform_trends, "total_posts"),
    ("report_daily_evolution", reports.daily_evolution, "posts_del_dia"),
    ("report_languages", reports.languages, "total_posts"),
    ("report_hashtag_ranks", reports.hashtag_ranks, "frecuencia"),
    ("report_active_users", reports.active_users, "total_posts_by_user"),
)

RECENT_DAYS_SQL = """
SELECT event_date,
       platform,
       count(*) AS posts,
       count(DISTINCT nullif(user_id, '')) AS authors,
       count_if(is_trending) AS trending_posts,
       count_if(is_toxic) AS toxic_posts
FROM IDENTIFIER(:features)
WHERE event_date > :after
GROUP BY event_date, platform
"""


def publish(features_zone: Zone, table: str, export_path: str) -> DataFrame:
    """Register a features zone as ``table`` and export its standard reports as CSV.

    Reads each export back and returns an audit of its header, row count and control total.
    """
    spark = features_zone.spark
    register_zone_table(features_zone, table)
    audits = []
    for name, build_report, control_col in STANDARD_REPORTS:
        report_df = build_report(spark.table(quote_table_name(table)))
        export_csv(report_df, f"{export_path}/{name}")
        exported = read_export(spark, f"{export_path}/{name}", report_df.schema)
        audits.append(
            exported.agg(
                lit(name).alias("report"),
                lit(",".join(exported.columns)).alias("header"),
                count("*").alias("row_count"),
                coalesce(F.sum(control_col), lit(0)).alias("count_total"),
            )
        )
    return reduce(DataFrame.union, audits)


def summarize_recent_days(spark: SparkSession, table: str, days: int = 7) -> DataFrame:
    """Count posts, authors, trending and toxic posts by date and platform for a features table's last ``days`` days.

    The latest date comes from the catalog's partition names, so only the partitions for those days are scanned.
    """
    features = spark.table(quote_table_name(table))
    partitions = spark.sql(f"SHOW PARTITIONS {quote_table_name(table)}")
    dates = (
        partitions.select(
            regexp_extract("partition", "event_date=([^/]*)", 1).try_cast("date")
        )
        .dropna()
        .distinct()
    )
    candidates = sorted((date for (date,) in dates.collect()), reverse=True)
    # Skip empty partitions, which stay in the catalog after their last post moves elsewhere.
    latest_date = next(
        (
            date
            for date in candidates
            if not features.filter(col("event_date") == date).isEmpty()
        ),
        None,
    )
    return spark.sql(
        RECENT_DAYS_SQL,
        args={
            "features": quote_table_name(table),
            "after": latest_date and latest_date - timedelta(days),
        },
    )
