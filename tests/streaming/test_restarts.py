"""Test that each streaming job matches a batch job over all records, regardless of micro-batch boundaries."""

from __future__ import annotations

import shutil
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from postlake.operators.lexicon import MAX_INLINE_WORDS, build_offensive_lexicon
from postlake.schemas import CURATED, STREAM_RECORDS
from postlake.session import overridden
from postlake.sources.raw import HOUR_PARTITION_COLUMNS, read_landed_records
from postlake.sources.tables import Tables
from postlake.sources.zones import curated_zone
from postlake.sql_statements import load_statements
from postlake.streaming import alerts, authors, curated, daily, hashtags, health, ingest
from postlake.streaming.runtime import DRAIN, read_records
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import EDGE_CASE_TABLES
from tests.samples import (
    MARKERS,
    TERMS,
    make_arrow_table,
    at,
    make_curated_post,
    list_data_files,
    day,
    make_raw_post,
    make_stream_record,
    collect_sorted_tuples,
)

RECORDS = EDGE_CASE_TABLES["stream_records"]


@pytest.fixture
def feed(spark, tmp_path):
    """Yield a runner that restarts a job for each batch and replays the last batch to simulate a lost commit."""
    source_dir = tmp_path / "records"
    output_dir = str(tmp_path / "output")
    source_dir.mkdir()

    def run_batches(job, batches, *args, **options) -> str:
        def run_to_completion(checkpoint: str) -> None:
            stream_df = read_records(spark, str(source_dir))
            query = job(
                stream_df,
                output_dir,
                f"{tmp_path}/{checkpoint}",
                *args,
                flush_seconds=DRAIN,
                **options,
            )
            query.awaitTermination()

        for batch_number, batch in enumerate(batches, start=1):
            pq.write_table(
                make_arrow_table(STREAM_RECORDS, batch),
                source_dir / f"{batch_number}.parquet",
            )
            if batch_number == len(batches):
                shutil.copytree(tmp_path / "checkpoint", tmp_path / "earlier")
            run_to_completion("checkpoint")
        run_to_completion("earlier")
        return output_dir

    # Each state store partition writes files in every batch, and two are enough to expose an incorrect key.
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_batches


def read_curated(spark, path):
    return curated_zone(spark, path).read()


@pytest.mark.parametrize(
    ("statement", "job", "lexicons", "read"),
    [
        (
            "stream_to_curated",
            partial(curated.curate_stream, sole_writer=True),
            [MARKERS],
            read_curated,
        ),
        (
            "stream_daily_evolution",
            daily.track_daily_evolution,
            [TERMS],
            daily.read_daily_evolution,
        ),
        (
            "stream_trending_hashtags",
            hashtags.track_trending_hashtags,
            [],
            hashtags.read_trending_hashtags,
        ),
        (
            "stream_author_activity",
            authors.track_author_activity,
            [],
            authors.read_author_activity,
        ),
        (
            "stream_toxicity_alerts",
            alerts.raise_toxicity_alerts,
            [TERMS],
            alerts.read_alerts,
        ),
        ("stream_health_monitor", health.monitor_health, [], health.read_health),
    ],
)
def test_streaming_result_matches_batch_sql(
    spark, feed, odd_tables, statement, job, lexicons, read
):
    path = feed(job, [RECORDS[1::2], RECORDS[::2]], *lexicons)
    expected = run_sql(load_statements()[statement], odd_tables)
    assert expected.num_rows > 0
    assert_same_rows(
        read(spark, path).select(expected.column_names).toArrow(), expected
    )


def test_alerts_are_deduplicated_with_join_based_lexicon(spark, feed, odd_tables):
    terms = build_offensive_lexicon(
        Tables(spark, odd_tables).read("offensive_terms"), max_inline=1
    )
    alerts_df = alerts.read_alerts(
        spark, feed(alerts.raise_toxicity_alerts, [RECORDS[::2], RECORDS], terms)
    )
    assert_same_rows(
        alerts_df.toArrow(),
        run_sql(load_statements()["stream_toxicity_alerts"], odd_tables),
    )


def test_stream_upserts_post_written_by_another_job(spark, feed, table, tmp_path):
    curated_zone(spark, f"{tmp_path}/output").overwrite(
        table(CURATED, make_curated_post("a", at(days=-90)))
    )
    path = feed(
        curated.curate_stream,
        [[], [make_stream_record(1, make_raw_post("a"))]],
        MARKERS,
    )
    assert collect_sorted_tuples(
        read_curated(spark, path), "post_id", "event_date"
    ) == [("a", day(0))]


def test_records_are_written_exactly_once_to_hourly_partitions(spark, feed, odd_tables):
    landed_df = read_landed_records(
        spark, feed(ingest.land_records, [RECORDS[1::2], [], RECORDS[::2]])
    )
    assert collect_sorted_tuples(
        landed_df, *STREAM_RECORDS.names
    ) == collect_sorted_tuples(Tables(spark, odd_tables).read("stream_records"))
    assert all(
        f"{arrived_at:%Y %m %d %H}".split() == partition
        for arrived_at, *partition in collect_sorted_tuples(
            landed_df, "arrived_at", *HOUR_PARTITION_COLUMNS
        )
    )


def test_removes_arbitrarily_late_duplicate_posts(spark, feed):
    batches = [
        [
            make_stream_record(1, make_raw_post("a")),
            make_stream_record(1, make_raw_post("a")),
            make_stream_record(2, {"id": "b"}),
        ],
        [
            make_stream_record(3, make_raw_post("c", at(days=400)), at(days=400)),
            make_stream_record(4, ""),
        ],
        [
            make_stream_record(5, make_raw_post("a", at(days=1)), at(days=401)),
            make_stream_record(6, make_raw_post("b"), at(days=401)),
        ],
    ]
    deduplicated_df = ingest.read_deduplicated_posts(
        spark, feed(ingest.pass_posts_once, batches)
    )
    assert collect_sorted_tuples(
        deduplicated_df, "post_id", "seq_no", "event_timestamp"
    ) == [
        ("a", 1, at()),
        ("b", 6, at()),
        ("c", 3, at(days=400)),
    ]


def test_daily_report_drops_day_when_its_only_post_changes_date(spark, feed):
    versions = [
        make_raw_post("a", likes=1, seguidores=4),
        make_raw_post("a", at(days=2), likes=1, seguidores=50),
        make_raw_post("a"),
    ]
    batches = [
        [make_stream_record(seq_no, version)] for seq_no, version in enumerate(versions)
    ]
    path = feed(daily.track_daily_evolution, batches, TERMS)
    assert collect_sorted_tuples(daily.read_daily_evolution(spark, path)) == [
        (day(2), "x", 1, 2.0, 0, 0.0)
    ]


def test_curate_stream_reports_metrics_and_replay_writes_nothing(feed):
    reports = []
    batches = [
        [make_stream_record(1, "{"), make_stream_record(2, {})],
        [make_stream_record(3, make_raw_post("a"))],
    ]
    feed(curated.curate_stream, batches, MARKERS, on_report=reports.append)
    metric_names = (
        "batch",
        "read",
        "unreadable",
        "discarded",
        "inserted",
        "partitions_rewritten",
    )
    assert [[report[name] for name in metric_names] for report in reports] == [
        [0, 2, 1, 1, 0, 0],
        [1, 1, 0, 0, 1, 0],
        [1, 1, 0, 0, 0, 0],
    ]


@pytest.mark.parametrize(
    ("statement", "job", "read"),
    [
        (
            "stream_trending_hashtags",
            hashtags.track_trending_hashtags,
            hashtags.read_trending_hashtags,
        ),
        ("stream_health_monitor", health.monitor_health, health.read_health),
    ],
)
def test_state_eviction_preserves_results_for_ordered_source(
    spark, feed, odd_tables, statement, job, read
):
    sorted_records = sorted(RECORDS, key=lambda record: record["arrived_at"])
    path = feed(
        job,
        [sorted_records[:70], sorted_records[70:]],
        max_disorder=timedelta(minutes=1),
    )
    assert_same_rows(
        read(spark, path).toArrow(), run_sql(load_statements()[statement], odd_tables)
    )


def test_alerts_resume_from_checkpoint_when_lexicon_crosses_inline_limit(
    spark, table, feed, tmp_path
):
    paths = f"{tmp_path}/output", f"{tmp_path}/checkpoint"
    for run_index, num_terms in enumerate(
        [MAX_INLINE_WORDS, MAX_INLINE_WORDS + 1, MAX_INLINE_WORDS]
    ):
        records = [
            make_stream_record(n, make_raw_post(str(n), texto="you zork"))
            for n in range(run_index + 1)
        ]
        pq.write_table(
            make_arrow_table(STREAM_RECORDS, records),
            tmp_path / f"records/{run_index}.parquet",
        )
        terms = build_offensive_lexicon(
            table(
                "term string", ("zork",), *[(f"term{n}",) for n in range(num_terms - 1)]
            )
        )
        stream_df = read_records(spark, f"{tmp_path}/records")
        alerts.raise_toxicity_alerts(stream_df, *paths, terms, DRAIN).awaitTermination()
    assert collect_sorted_tuples(alerts.read_alerts(spark, paths[0]), "post_id") == [
        ("0",),
        ("1",),
        ("2",),
    ]


def test_daily_report_state_values_have_no_string_fields(spark, feed, tmp_path):
    feed(
        daily.track_daily_evolution,
        [[], [make_stream_record(1, make_raw_post("a"))]],
        TERMS,
    )
    state_df = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    assert "string" not in state_df.schema["value"].dataType.simpleString()


@pytest.mark.parametrize("spread_hours", [False, True])
def test_one_minute_of_records_is_written_to_single_file(spark, feed, spread_hours):
    records = [
        make_stream_record(second, make_raw_post("a"), at(seconds=second))
        for second in range(60)
    ]
    with overridden(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert (
            len(
                list_data_files(
                    feed(ingest.land_records, [[], records], spread_hours=spread_hours)
                )
            )
            == 1
        )
