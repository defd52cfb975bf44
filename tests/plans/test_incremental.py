from __future__ import annotations

import json

from postlake import storage
from postlake.plans.incremental import IncrementalFileLoader
from postlake.schemas import LANDED_FILES
from postlake.sources.zones import staging_zone
from tests.failures import stopped_at
from tests.samples import at, day, make_raw_post, collect_sorted_tuples

FIRST_FILE = (
    "first",
    at(days=7),
    json.dumps([make_raw_post("a"), make_raw_post(None)]),
)
# Intentionally truncated JSON.
CORRUPT_FILE = (
    "damaged",
    at(days=8),
    json.dumps(make_raw_post("b", red_social="Reddit")) + '{"id"',
)
LATE_FILE = ("late", at(), json.dumps(make_raw_post("c")))


def test_stages_each_file_exactly_once_despite_failures_and_late_arrivals(
    spark, table, tmp_path
):
    loader = IncrementalFileLoader(spark, f"{tmp_path}/staging", f"{tmp_path}/ledger")
    assert loader.load(table(LANDED_FILES, FIRST_FILE)) == {
        "load_id": 0,
        "files": 1,
        "staged": 1,
    }
    with stopped_at(storage, "write_note"):
        loader.load(table(LANDED_FILES, FIRST_FILE, CORRUPT_FILE))

    all_files_df = table(LANDED_FILES, FIRST_FILE, CORRUPT_FILE, LATE_FILE)
    assert loader.load(all_files_df) == {"load_id": 1, "files": 2, "staged": 2}
    assert loader.load(all_files_df) == {"load_id": 2, "files": 0, "staged": 0}
    assert collect_sorted_tuples(loader.weekly_summary()) == [
        (day(0), 1, 1, 1),
        (day(7), 2, 3, 2),
    ]
    assert collect_sorted_tuples(loader.ledger().filter("damaged"), "file_path") == [
        ("damaged",)
    ]
    assert collect_sorted_tuples(
        staging_zone(spark, loader.staging_path).read(), "post_id"
    ) == [("a",), ("b",), ("c",)]


def test_records_load_with_only_an_empty_file(spark, table, tmp_path):
    loader = IncrementalFileLoader(spark, f"{tmp_path}/staging", f"{tmp_path}/ledger")
    assert loader.load(table(LANDED_FILES, ("empty", at(), ""))) == {
        "load_id": 0,
        "files": 1,
        "staged": 0,
    }
    assert collect_sorted_tuples(loader.weekly_summary()) == [(day(0), 1, 0, 0)]
