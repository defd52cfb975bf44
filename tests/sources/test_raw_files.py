"""Tests for the raw zone readers. The corrupt files and payloads are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import isnull

from postlake.operators.decoding import decode_payloads
from postlake.plans import jobs
from postlake.schemas import LANDED_FILES, STREAM_RECORDS
from postlake.sources.deliveries import write_delivery_files
from postlake.sources.raw import RAW_READERS, SMALL_FILE_BYTES
from postlake.sources.unpacking import unpack_files, unpack_records
from tests.samples import (
    BASE_TIMESTAMP,
    get_physical_plan,
    make_raw_post,
    make_stream_record,
    collect_sorted_tuples,
    values,
)

RAW_POSTS = [
    make_raw_post("a", texto='}{"id": "fake"} \\'),
    make_raw_post("b", musica={"artista": "ñ"}),
    make_raw_post("c", likes="7"),
]
JSON_LAYOUTS = {
    "back to back": "".join(map(json.dumps, RAW_POSTS)),
    "lines": "\r\n".join(map(json.dumps, RAW_POSTS)) + "\n",
    "indented": "\n".join(json.dumps(post, indent=2) for post in RAW_POSTS),
    "array": "﻿ " + json.dumps(RAW_POSTS, indent=1),
}


def unpack_texts(table, tmp_path, file_contents: dict[str, str]):
    files_df = table(
        LANDED_FILES,
        *[(name, BASE_TIMESTAMP, text) for name, text in file_contents.items()],
    )
    return unpack_files(files_df, str(tmp_path), ["id"])


def test_unpack_files_supports_all_json_layouts(table, tmp_path):
    posts_df = unpack_texts(
        table, tmp_path, {**JSON_LAYOUTS, "empty": "", "empty array": "[ ]"}
    )
    assert collect_sorted_tuples(posts_df, "file_path", "position", "id") == [
        (name, position, post["id"])
        for name in sorted(JSON_LAYOUTS)
        for position, post in enumerate(RAW_POSTS, start=1)
    ]


def test_unpack_files_stops_at_first_parse_error_and_reports_file(
    spark, table, tmp_path
):
    file_contents = {
        "cut": JSON_LAYOUTS["back to back"][:-3],
        "cut array": JSON_LAYOUTS["array"][:-1],
        "garbage between": '{"id": "a"} oops {"id": "b"}',
        "no json": "<html>",
    }
    posts_df = unpack_texts(table, tmp_path, file_contents).filter("readable")
    assert collect_sorted_tuples(posts_df.groupBy("file_path").count()) == [
        ("cut", 2),
        ("cut array", 3),
        ("garbage between", 1),
    ]
    corrupt_df = spark.read.parquet(str(tmp_path / "readable=false"))
    assert collect_sorted_tuples(corrupt_df, "file_path", "position") == list(
        zip(file_contents, (3, 4, 2, 1))
    )


def test_corrupt_records_are_deduplicated_and_retain_payload(spark, table, tmp_path):
    records_df = table(
        STREAM_RECORDS,
        *[make_stream_record(1, RAW_POSTS[2]), make_stream_record(2, '{"id": ')] * 2,
    )
    decoded_df = unpack_records(records_df, str(tmp_path))
    assert collect_sorted_tuples(decoded_df, "seq_no", "readable", "likes") == [
        (1, True, 7),
        (2, False, None),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "readable=false")), "seq_no", "payload"
    ) == [(2, '{"id": ')]


@pytest.mark.parametrize(
    ("reader", "layout"),
    [("lines", "lines"), ("inferred", "lines"), ("deliveries", "indented")],
)
def test_readers_discover_files_recursively(spark, tmp_path, reader, layout):
    (tmp_path / "2024/03").mkdir(parents=True)
    (tmp_path / "2024/03/posts").write_text(JSON_LAYOUTS[layout], encoding="utf-8")
    posts_df = RAW_READERS[reader](spark, str(tmp_path))
    assert collect_sorted_tuples(
        posts_df, "id", "musica.artista", posts_df.likes.cast("long")
    ) == [
        ("a", None, None),
        ("b", "ñ", None),
        ("c", None, 7),
    ]


@pytest.mark.parametrize(
    ("options", "from_torn"), [({}, "d"), ({"layout": "salvage"}, "dfg")]
)
def test_staging_reads_all_layouts_and_reports_corrupt_files(
    spark, tmp_path, options, from_torn
):
    lines = list(map(json.dumps, [make_raw_post(post_id) for post_id in "defg"]))
    corrupt_files = {
        "cut": JSON_LAYOUTS["back to back"][:-3],
        "torn": "\n".join([lines[0], lines[1][:9], *lines[2:]]),
    }
    (tmp_path / "raw").mkdir()
    for name, text in {**JSON_LAYOUTS, **corrupt_files, "empty": ""}.items():
        (tmp_path / "raw" / name).write_text(text, encoding="utf-8")
    counts = jobs.stage(spark, f"{tmp_path}/raw", f"{tmp_path}/staging", **options)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/staging"), "post_id"
    ) == sorted(zip("abc" * 4 + "ab" + from_torn))
    assert (counts["discarded"], counts["damaged"]) == (2, 2)
    assert [path.rpartition("/")[2] for path in counts["damaged_files"]] == list(
        corrupt_files
    )
    assert (
        tmp_path / "staging" / jobs.CORRUPT_FILES_MANIFEST
    ).read_text().splitlines() == counts["damaged_files"]


def test_reading_by_the_line_finds_what_reading_whole_files_finds(
    spark, table, tmp_path
):
    a, b, c, d, e = (json.dumps({"id": post_id}) for post_id in "abcde")
    edge_cases = [
        '{"id": "x"}{"id": "y"}',
        '{"id": "x"}{"id": "y"',
        '{"id": oops}',
        '{"id":',
        '{"id": "x", "musica":\n{"id": "nested"}\n}',
        json.dumps({"id": "x"}, indent=2),
        '[{"id": "x"}]',
        '  {"id": "x"}\t',
        "oops",
    ]
    file_contents = [
        "\n".join(lines)
        for case in edge_cases
        for lines in ([a, b, case, c, d, e], [a, b, c, d, case], [case, a, b, c])
    ]
    files_df = table(
        LANDED_FILES,
        *[
            (f"2024/0 {n % 2}/_{n}%.json", BASE_TIMESTAMP, text)
            for n, text in enumerate(file_contents)
        ],
    )
    write_delivery_files(files_df, f"{tmp_path}/raw")
    by_line_df, whole_file_df = (
        RAW_READERS[name](spark, f"{tmp_path}/raw", ["id"])
        for name in ("any", "deliveries")
    )
    assert collect_sorted_tuples(
        by_line_df, "id", isnull("damaged_file")
    ) == collect_sorted_tuples(whole_file_df, "id", isnull("damaged_file"))


@pytest.mark.parametrize("small_bytes", [0, 60])
def test_readers_stop_at_same_parse_error_in_large_jsonl_files(
    spark, table, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr("postlake.sources.raw.SMALL_FILE_BYTES", small_bytes)
    test_reading_by_the_line_finds_what_reading_whole_files_finds(
        spark, table, tmp_path
    )


@pytest.mark.parametrize(
    ("reader", "from_torn"), [("any", "abc"), ("salvage", "abcabc")]
)
def test_small_and_large_files_yield_same_records(spark, tmp_path, reader, from_torn):
    file_contents = {
        **JSON_LAYOUTS,
        "torn": "\ufeff" + JSON_LAYOUTS["lines"] + '{"id":\r' + JSON_LAYOUTS["lines"],
    }
    for name, text in file_contents.items():
        (tmp_path / f"small {name}").write_text(text, encoding="utf-8")
        (tmp_path / f"large {name}").write_text(
            text + " " * SMALL_FILE_BYTES, encoding="utf-8"
        )
    rows = RAW_READERS[reader](spark, str(tmp_path), ["id"]).collect()
    assert sorted(row.id for row in rows if row.id) == sorted(
        2 * ("abc" * len(JSON_LAYOUTS) + from_torn)
    )
    assert sorted(
        row.damaged_file.rpartition("/")[2] for row in rows if not row.id
    ) == ["large%20torn", "small%20torn"]


@pytest.mark.parametrize("reader", ["any", "salvage"])
def test_small_files_are_coalesced_and_not_listed_in_plan(spark, tmp_path, reader):
    cores = spark.sparkContext.defaultParallelism
    (tmp_path / "raw").mkdir()
    for n in range(100 * cores):
        (tmp_path / "raw" / f"delivery-{n}").write_text(
            json.dumps(make_raw_post(str(n)), indent=1)
        )
    assert (
        jobs.stage(spark, f"{tmp_path}/raw", f"{tmp_path}/staging", layout=reader)[
            "kept"
        ]
        == 100 * cores
    )
    assert len(list((tmp_path / "staging").rglob("*.parquet"))) <= cores + 1
    assert "delivery-" not in get_physical_plan(
        RAW_READERS[reader](spark, f"{tmp_path}/raw", ["id"])
    )


def test_deliveries_are_written_as_visible_files_without_extra_directories(
    spark, table, tmp_path
):
    paths = [
        "a/one",
        "a/one",
        "a/_hidden",
        "a/.hidden",
        "a/packed.gz",
        "a/",
        "a/" + "ñ" * 120,
        "../../out:side",
    ]
    files_df = table(
        LANDED_FILES,
        *[
            (path, BASE_TIMESTAMP, json.dumps({"id": str(n)}))
            for n, path in enumerate(paths)
        ],
    )
    write_delivery_files(files_df.coalesce(1), f"{tmp_path}/raw")
    assert sum(entry.is_dir() for entry in (tmp_path / "raw").rglob("*")) == 2
    assert collect_sorted_tuples(
        RAW_READERS["any"](spark, f"{tmp_path}/raw", ["id"]), "id"
    ) == list(zip("01234567"))
    with pytest.raises(FileExistsError):
        write_delivery_files(files_df, f"{tmp_path}/raw")


def test_non_boolean_flags_decode_to_null(table):
    raw_values = [True, False, "true", 1, None, {"is_verified": True}]
    records_df = table(
        STREAM_RECORDS,
        *[
            make_stream_record(n, {"is_verified": value})
            for n, value in enumerate(raw_values)
        ],
    )
    assert values(decode_payloads(records_df, ["is_verified"]), "is_verified") == [
        True,
        False,
        *[None] * 4,
    ]
