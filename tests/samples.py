"""Builders for small inputs, and readers for results. All posts, accounts and insults are made up for the tests."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from postlake.operators.lexicon import InlineLexicon
from postlake.sources.tables import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2024, 3, 4, tzinfo=UTC)

LANGUAGE_MARKER_ROWS = [
    ("the", "en"),
    ("and", "en"),
    ("el", "es"),
    ("de", "es"),
    ("de", "fr"),
    ("à", "fr"),
]
MARKERS = InlineLexicon(LANGUAGE_MARKER_ROWS)
TERMS = InlineLexicon([("zork", "offensive"), ("drök", "offensive")])


def at(**offset: float) -> datetime:
    """An instant after the start of a Monday."""
    return BASE_TIMESTAMP + timedelta(**offset)


def day(number: int) -> date:
    """A date, counted from that Monday."""
    return at(days=number).date()


def make_raw_post(
    post_id: str | None, time: datetime = BASE_TIMESTAMP, **fields: object
) -> dict:
    """A valid post as X sends it."""
    usual = {
        "red_social": "X",
        "usuario": "ana",
        "timestamp": f"{time:%FT%T}",
        "texto": "the cat and the hat",
    }
    return {"id": post_id, **usual, **fields}


def make_staged_post(
    post_id: str, time: datetime | None = BASE_TIMESTAMP, **fields: object
) -> dict:
    """A row of the staging zone."""
    usual = {
        "platform": "x",
        "user_id": "ana",
        "content_clean": "the cat and the hat",
        "timestamp": time,
    }
    return {"post_id": post_id, **usual, **fields}


def make_curated_post(
    post_id: str, time: datetime = BASE_TIMESTAMP, **fields: object
) -> dict:
    """A row of the curated zone."""
    usual = {
        "platform": "x",
        "user_id": "ana",
        "content": "the cat and the hat",
        "detected_language": "en",
    }
    times = {
        "event_timestamp": time,
        "event_date": time.date(),
        "ingestion_timestamp": time + timedelta(days=1),
    }
    return {"post_id": post_id, **usual, **times, **fields}


def make_stream_record(
    seq_no: int,
    payload: dict | str,
    arrived_at: datetime = BASE_TIMESTAMP,
    key: str = "ana",
) -> dict:
    """A record of the stream."""
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return {
        "seq_no": seq_no,
        "arrived_at": arrived_at,
        "partition_key": key,
        "payload": text,
    }


def make_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    """Rows as an Arrow table."""
    named = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(row.keys() <= set(schema.names) for row in named)
    return pa.Table.from_pylist(named, to_arrow_schema(schema))


def write_tables(folder: Path, tables: Mapping[str, Iterable[tuple | dict]]) -> str:
    """Make ``folder`` a data folder. The tables that are not given are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def values(rows: DataFrame, column: Column | str) -> list:
    """The values of one column, in row order."""
    return rows.select(column).toArrow().column(0).to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: Column | str) -> list[tuple]:
    """Some or all columns as sorted tuples, nulls first."""
    arrow = (rows.select(*columns) if columns else rows).toArrow()
    found = zip(*(column.to_pylist() for column in arrow.columns))
    return sorted(found, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(folder: Path | str) -> set[str]:
    """The Parquet files that a reader sees below a folder, by their relative paths."""
    paths = (file.relative_to(folder) for file in Path(folder).rglob("*.parquet"))
    return {
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def get_physical_plan(rows: DataFrame) -> str:
    """The text that ``explain`` prints."""
    with redirect_stdout(StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()
