from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlake import storage
from postlake.schemas import LONG, record
from postlake.streaming import batch_log
from tests.failures import stopped_at
from tests.samples import collect_sorted_tuples


@pytest.fixture
def log(spark, tmp_path):
    return batch_log.BatchLog(
        spark, str(tmp_path), record(n=LONG), lambda df: df.agg(F.sum("n").alias("n"))
    )


def test_batch_ranges_are_read_from_summaries(log, table, monkeypatch):
    monkeypatch.setattr(batch_log, "SUMMARY_SPANS", (4, 2))
    for batch_id in range(7):
        log.append(table("n long", (10**batch_id,)), batch_id)
    assert collect_sorted_tuples(log.changes()) == [(1111,), (110_000,), (1_000_000,)]
    assert collect_sorted_tuples(log.changes(before=3)) == [(11,), (100,)]
    assert collect_sorted_tuples(log.current()) == [(1_111_111,)]


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(log, table):
    log.append(table("n long", (1,)), 0)
    with stopped_at(storage, "write_note"):
        log.append(table("n long", (10,)), 1)
    assert collect_sorted_tuples(log.current()) == [(1,)]
    for _ in range(2):
        log.append(table("n long", (10,)), 1)
    assert collect_sorted_tuples(log.current()) == [(11,)]
