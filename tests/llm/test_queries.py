"""Tests that run the predefined corpus queries on a data directory and compare with SQL and reference libraries."""

from __future__ import annotations

import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from postlake.llm import queries
from postlake.sql_statements import load_statements
from tests.comparison import assert_same_rows, run_sql
from tests.samples import collect_sorted_tuples


def read(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "nearest_vectors", "repeated_substrings"]
)
def test_query_matches_reference_sql(spark, medium_tables, name):
    result = getattr(queries, name)(spark, medium_tables).toArrow()
    assert_same_rows(result, run_sql(load_statements()[name], medium_tables))


def test_digests_and_offsets_match_reference_tokenizer(
    spark, medium_tables, tokenizers
):
    reference = tokenizers()[1]
    digests = []
    offsets = []
    start = 0
    for doc_id, text in read(medium_tables, "documents", "doc_id", "text"):
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        digests.append(
            (
                doc_id,
                len(ids),
                sha256(np.array(ids, "<u4")).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
        offsets.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert (
        collect_sorted_tuples(queries.bpe_round_trip(spark, medium_tables)) == digests
    )
    assert (
        collect_sorted_tuples(queries.token_file_offsets(spark, medium_tables))
        == offsets
    )


def test_page_texts_match_article_content(spark, medium_tables):
    expected = []
    for page_id, url, markup in read(medium_tables, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", markup, re.S)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(queries.page_texts(spark, medium_tables)) == expected
