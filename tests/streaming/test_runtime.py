from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from postlake.schemas import STREAM_RECORDS
from postlake.streaming.ingest import pass_posts_once
from postlake.streaming.runtime import DRAIN, read_records
from tests.samples import make_arrow_table, make_raw_post, make_stream_record


@pytest.fixture
def start(tmp_path):
    """Return a function that starts a streaming deduplication query over two input files."""
    (tmp_path / "records").mkdir()
    for seq_no in range(2):
        records = make_arrow_table(
            STREAM_RECORDS, [make_stream_record(seq_no, make_raw_post("a"))]
        )
        pq.write_table(records, tmp_path / f"records/{seq_no}.parquet")

    def start_query(spark, flush_seconds=DRAIN, **source_options):
        stream_df = read_records(spark, f"{tmp_path}/records", **source_options)
        return pass_posts_once(
            stream_df, f"{tmp_path}/output", f"{tmp_path}/checkpoint", flush_seconds
        )

    return start_query


def test_backlog_is_split_into_micro_batches_using_configured_shuffle_partitions(
    spark, start
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    query = start(session, batch_bytes=1)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3


def test_running_stream_defaults_to_rocksdb_with_one_state_partition_per_core(
    spark, start
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    query = start(session, flush_seconds=1)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    state_operator = query.recentProgress[0].stateOperators[0]
    assert state_operator.numShufflePartitions == spark.sparkContext.defaultParallelism
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
