"""Check each built-in query that has a reference SQL statement against DuckDB's result."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from postlake.operators.quality import find_discarded_rows
from postlake.queries import all_queries
from postlake.sources.tables import Tables
from postlake.sql_statements import load_statements
from tests.comparison import assert_same_rows, run_sql
from tests.samples import get_physical_plan

QUERIES = all_queries()
STATEMENTS = load_statements()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]
# Jobs write lake zones and their runtime grows with the directory count, so only the main jobs also run on typical data.
MAIN_JOBS = [
    "lake_refresh",
    "canonical_to_features",
    "refresh_features_after_upsert",
    "stream_to_curated",
]
ANALYTICS_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if QUERIES[name].__module__.split(".")[1] not in ("plans", "streaming")
]

CASES = [
    *[(name, "odd_tables") for name in QUERIES_WITH_SQL],
    *[(name, "medium_tables") for name in ANALYTICS_QUERIES],
    *[
        (name, tables)
        for name in MAIN_JOBS
        for tables in ("small_tables", "empty_tables")
    ],
]


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        df = QUERIES[name](spark.newSession(), data_dir)
        return df, df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_equals_statement
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_equals_statement(request, runs, name, tables):
    df, result = runs[name, tables].result()
    assert_same_rows(result, run_sql(STATEMENTS[name], request.getfixturevalue(tables)))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("parse_event_times", {"id", "timestamp"}),
        ("hashtag_ranking", {"platform", "hashtags"}),
        ("report_hashtag_ranks", {"post_id", "platform", "hashtags"}),
        ("mention_graph", {"user_id", "mentions", "event_timestamp"}),
    ],
)
def test_query_prunes_unused_columns(spark, small_tables, name, columns):
    scans = re.findall(
        "ReadSchema: .*", get_physical_plan(QUERIES[name](spark, small_tables))
    )
    assert set(re.findall(r"[<,](\w+):", " ".join(scans))) == columns


@pytest.mark.parametrize(
    "name", ["user_history_at_post", "mention_answer_delay", "coordinated_posting"]
)
def test_timeline_is_materialized_before_lookup(spark, small_tables, name):
    assert "Window" not in get_physical_plan(QUERIES[name](spark, small_tables))


def test_full_raw_rows_are_shuffled_only_after_duplicate_id_filter(spark, small_tables):
    plan_tree = get_physical_plan(
        find_discarded_rows(Tables(spark, small_tables).read("raw_posts"))
    ).split("\n\n")[0]
    invalid_plan, duplicates_plan, _ids_plan, _ = plan_tree.split("Scan parquet")
    assert "Exchange" not in invalid_plan
    assert "Exchange" not in duplicates_plan.split("BroadcastHashJoin LeftSemi")[1]
