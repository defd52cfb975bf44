from __future__ import annotations

import json
from unittest.mock import Mock, call

import pytest

from postlake.learning.text_labels import SavedModels
from postlake.operators.lexicon import InlineLexicon
from postlake.operators.staging import ALL_NETWORK_RULES
from postlake.plans import jobs, refresh
from postlake.plans.refresh import Lake, RefreshFailed, refresh_lake
from postlake.schemas import CURATED, DETAILS
from postlake.sources.zones import features_zone
from tests.failures import stopped_at
from tests.samples import (
    MARKERS,
    TERMS,
    at,
    make_curated_post,
    make_raw_post,
    collect_sorted_tuples,
)

RAW_POSTS = [
    make_raw_post("a"),
    make_raw_post("a", at(days=1)),
    make_raw_post("b", red_social=None),
    make_raw_post(None),
]


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/posts.json").write_text("\n".join(map(json.dumps, RAW_POSTS)))
    return lambda **options: refresh_lake(
        spark, f"{tmp_path}/raw", f"{tmp_path}/lake", MARKERS, TERMS, **options
    )


@pytest.fixture
def steps(monkeypatch):
    """Mock the three pipeline jobs and the sleep between retries."""
    mock_steps = Mock()
    for job_name in ("stage", "curate", "derive_features"):
        monkeypatch.setattr(jobs, job_name, getattr(mock_steps, job_name))
    monkeypatch.setattr(refresh, "time", mock_steps)
    return mock_steps


def test_interrupted_refresh_resumes_and_ignores_partially_written_zone(
    spark, table, tmp_path, run
):
    lake = Lake.at(spark, f"{tmp_path}/lake")
    assert run(until="staging") == {"staging": {"read": 4, "kept": 3, "discarded": 1}}
    lake.curated.overwrite(table(CURATED, make_curated_post("left over", at(days=5))))

    assert run() == {"curated": {"written": 2}, "features": {"read": 2, "written": 2}}
    assert collect_sorted_tuples(
        lake.reconcile(), "zone", "platform", "row_count", "post_count"
    ) == [
        *[
            (zone, platform, 1, 1)
            for zone in ("curated", "features")
            for platform in (None, "x")
        ],
        ("staging", None, 1, 1),
        ("staging", "x", 2, 1),
    ]


def test_refresh_restarts_after_completion_or_argument_change(run, steps):
    assert list(run()) == list(run()) == ["staging", "curated", "features"]
    with stopped_at(jobs, "derive_features"):
        run()
    assert list(run(rules=ALL_NETWORK_RULES)) == ["staging", "curated", "features"]


def test_failed_job_is_retried_twice_with_backoff(run, steps):
    steps.curate.side_effect = [OSError, OSError, {"written": 0}]
    assert list(run()) == ["staging", "curated", "features"]
    assert steps.sleep.mock_calls == [call(30), call(60)]


def test_exhausted_retries_raise_and_skip_downstream_jobs(run, steps):
    steps.curate.side_effect = OSError
    with pytest.raises(RefreshFailed, match="curated job failed 3 times"):
        run()
    steps.derive_features.assert_not_called()

    steps.curate.side_effect = None
    assert list(run()) == ["curated", "features"]


def test_canonical_features_require_completed_curated_zone(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.derive_canonical_features(
            spark, str(tmp_path), f"{tmp_path}/features", TERMS
        )


def test_refresh_restarts_when_lexicon_changes(spark, tmp_path, run, steps):
    run(until="curated")
    results = refresh_lake(
        spark,
        f"{tmp_path}/raw",
        f"{tmp_path}/lake",
        InlineLexicon([("the", "xx")]),
        TERMS,
    )
    assert list(results) == ["staging", "curated", "features"]


def test_raw_text_metrics_and_flags_propagate_to_curated_zone(spark, tmp_path, run):
    post = make_raw_post(
        "c", texto="so  good!!! #a #b @c", is_verified=True, is_sponsored=False
    )
    (tmp_path / "raw/posts.json").write_text(json.dumps(post))
    run(until="curated")
    curated_df = Lake.at(spark, f"{tmp_path}/lake").curated.read()
    assert collect_sorted_tuples(curated_df, *DETAILS) == [
        (post["texto"], len("so good! #a #b @c"), 2, 1, True, False)
    ]


def test_current_and_legacy_partition_layouts_produce_same_features(
    spark, table, tmp_path
):
    posts_df = table(
        CURATED,
        make_curated_post("a"),
        make_curated_post("b", at(days=1), platform=None),
    )
    posts_df.write.partitionBy("event_date", "platform").parquet(f"{tmp_path}/new")
    posts_df.drop("event_date").write.partitionBy("platform").parquet(f"{tmp_path}/old")
    for layout in ("new", "old"):
        jobs.derive_features(
            spark, f"{tmp_path}/{layout}", f"{tmp_path}/{layout}-features", TERMS
        )
    current_df, legacy_df = (
        features_zone(spark, f"{tmp_path}/{layout}-features").read()
        for layout in ("new", "old")
    )
    assert collect_sorted_tuples(legacy_df) == collect_sorted_tuples(
        current_df
    ) and collect_sorted_tuples(legacy_df, "active_days") == [(2,), (2,)]


def test_refresh_restarts_when_model_is_retrained(tmp_path, run, steps):
    models = SavedModels(language=f"{tmp_path}/model")
    (tmp_path / "model").mkdir()
    (tmp_path / "model/part-1").touch()
    run(until="staging", models=models)
    assert list(run(until="curated", models=models)) == ["curated"]
    (tmp_path / "model/part-2").touch()
    assert list(run(models=models)) == ["staging", "curated", "features"]
