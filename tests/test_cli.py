from __future__ import annotations

import json

import pytest

from postlake import cli
from postlake.schemas import LABELED_TEXTS
from tests.samples import at, make_raw_post, collect_sorted_tuples


@pytest.fixture
def run(spark, odd_tables, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command, expanding ``~`` to ``tmp_path``, and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    lexicon_paths = {
        "MARKERS": f"{odd_tables}/language_markers.parquet",
        "TERMS": f"{odd_tables}/offensive_terms.parquet",
    }

    def run_command(command: str) -> str:
        cli.main(
            [
                lexicon_paths.get(arg, arg).replace("~", str(tmp_path))
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def raw(tmp_path):
    (tmp_path / "raw").mkdir()
    posts = [
        make_raw_post("a", likes=2, views=100),
        make_raw_post("b", at(days=1), red_social="Reddit", num_comentarios=1),
    ]
    (tmp_path / "raw/posts").write_text("\n".join(map(json.dumps, posts)))


def test_sql_command_queries_refreshed_lake(spark, run, raw, tmp_path):
    run(
        "refresh --input ~/raw --output ~/lake --markers MARKERS --terms TERMS --all-networks --threshold reddit=2"
    )
    (tmp_path / "question.sql").write_text(
        "SELECT post_id, is_trending FROM features_social_posts;\n"
    )
    run("sql ~/question.sql --input ~/lake/features --save ~/answer")
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/answer")) == [
        ("a", True),
        ("b", False),
    ]


def test_pipeline_jobs_run_individually(run, raw):
    assert (
        json.loads(run("stage --input ~/raw --output ~/staging --layout deliveries"))[
            "kept"
        ]
        == 2
    )
    assert (
        json.loads(
            run("curate --input ~/staging --output ~/curated --markers MARKERS")
        )["written"]
        == 2
    )
    common_args = "--input ~/curated --output ~/features --terms TERMS --threshold 0.5"
    assert json.loads(run(f"features {common_args}"))["written"] == 2
    assert (
        json.loads(run(f"update-features {common_args}"))["partitions_rewritten"] == 0
    )


def test_canonical_commands_curate_feed_and_write_features(run, tmp_path):
    (tmp_path / "feed.json").write_text(
        json.dumps({"post_id": "a", "content": "", "timestamp": "2024-03-04"})
    )
    run("canonical-curate --input ~/feed.json --output ~/curated --markers MARKERS")
    assert (
        json.loads(
            run(
                "canonical-features --input ~/curated --output ~/features --terms TERMS"
            )
        )["written"]
        == 1
    )


def test_incremental_load_upsert_and_compact_run_in_sequence(run, raw):
    assert (
        json.loads(
            run("load-files --input ~/raw --output ~/staging --ledger ~/ledger")
        )["staged"]
        == 2
    )
    upsert_command = (
        "upsert --input ~/staging --output ~/curated --markers MARKERS --from-load"
    )
    assert [
        json.loads(run(f"{upsert_command} {load_id}"))["inserted"] for load_id in (1, 0)
    ] == [0, 2]
    assert (
        json.loads(run("compact --input ~/curated --zone curated"))["files_replaced"]
        == 0
    )


def test_query_command_prints_rows(run, odd_tables):
    assert "reddit" in run(f"query compare_metric_versions --input {odd_tables}")


def test_stream_ingest_drains_input_and_alerts_require_terms(run, odd_tables, tmp_path):
    common_args = f"--input {odd_tables}/stream_records.parquet --output ~/out --checkpoint ~/progress --drain"
    run(f"stream ingest {common_args}")
    assert (tmp_path / "out/year=2024/month=03/day=04/hour=06").is_dir()
    with pytest.raises(SystemExit, match="--terms"):
        run(f"stream alerts {common_args}")


def test_trained_models_can_replace_lexicons(spark, table, run, raw, tmp_path):
    # The labels are synthetic.
    training_rows = [
        ("the cat and the hat", "cat", True),
        ("uno dos tres cuatro", "count", False),
    ] * 40
    table(
        LABELED_TEXTS, *[(n, *row) for n, row in enumerate(training_rows)]
    ).write.parquet(f"{tmp_path}/texts")
    for model in ("language", "toxicity"):
        run(f"learn {model} --input ~/texts --output ~/{model}")
    run("stage --input ~/raw --output ~/staging")
    run("curate --input ~/staging --output ~/curated --language-model ~/language")
    run("features --input ~/curated --output ~/features --toxicity-model ~/toxicity")
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/features"), "detected_language", "is_toxic"
        )
        == [("cat", True)] * 2
    )


def test_learn_trains_both_models_and_erase_preserves_predictions(
    spark, table, run, raw, tmp_path
):
    # The labels are synthetic.
    training_rows = [
        ("the cat and the hat", "en", True),
        ("uno dos tres cuatro", "es", False),
    ] * 40
    table(
        LABELED_TEXTS, *[(n, *row) for n, row in enumerate(training_rows)]
    ).write.parquet(f"{tmp_path}/texts")
    (tmp_path / "raw/more").write_text(json.dumps(make_raw_post("c", usuario="bo")))
    assert list(json.loads(run("learn --input ~/texts --output ~/models"))) == [
        "language",
        "toxicity",
    ]
    run("refresh --input ~/raw --output ~/lake --models ~/models --retry-waits")
    agreement = json.loads(
        run("agreement --input ~/lake --markers MARKERS --terms TERMS")
    )
    assert (agreement["language_agreement"], agreement["toxicity_agreement"]) == (1, 0)

    table("user_id string", ("bo",)).write.parquet(f"{tmp_path}/accounts")
    assert (
        json.loads(run("erase --lake ~/lake --accounts ~/accounts --models ~/models"))[
            "posts_removed"
        ]
        == 1
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/lake/features"), "post_id", "is_toxic"
    ) == [("a", True), ("b", True)]
    assert "hour_of_day" in run("drift --input ~/lake/features")
