"""Round-trip tests for Elias-Fano encoding and token files."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from postlake.llm.elias_fano import EliasFano, encode
from postlake.llm.token_files import TokenShard, read_token_files, write_token_files
from postlake.session import overridden
from tests.llm.corpora import DOC_SCHEMA, sort_rows, edge_case_documents
from tests.samples import collect_sorted_tuples


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 5), max_size=600))
def test_elias_fano_round_trip(values):
    encoded = encode(np.array(sorted(values), np.uint64))
    sequence = EliasFano(encoded + b"whatever follows")
    assert sequence.select(np.arange(len(sequence))[::-1]).tolist() == sorted(
        values, reverse=True
    )
    assert sequence.nbytes == len(encoded)


def test_elias_fano_size_is_near_optimal_with_large_gap():
    gaps = np.random.default_rng(0).integers(1, 2000, 20_000)
    gaps[7000] = 10**7
    values = np.cumsum(gaps)
    sequence = EliasFano(encode(values))
    assert (sequence.select(np.arange(len(values))) == values).all()
    assert 8 * sequence.nbytes / len(values) < 2.4 + math.log2(gaps.mean())
    with pytest.raises(IndexError):
        sequence.select([len(values)])
    with pytest.raises(ValueError):
        encode([2, 1])


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, odd_docs, tokenizers, tmp_path, end_id
):
    (shared_tokenizer, reference_tokenizer), path = tokenizers(), str(
        tmp_path / "token files"
    )
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with overridden(spark, spark_conf):
        write_token_files(odd_docs, shared_tokenizer, path, end_id, shard_tokens=500)
    stored_df = read_token_files(spark, path)
    starts, doc_ids, lengths, token_buffers = zip(
        *collect_sorted_tuples(stored_df, "start", "doc_id", "n_tokens", "token_ids")
    )

    expected = [
        (
            i,
            [
                *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
                end_id,
            ],
        )
        for i, text in edge_case_documents()
    ]
    assert sort_rows(
        zip(
            doc_ids, [np.frombuffer(buffer, "<u4").tolist() for buffer in token_buffers]
        )
    ) == sort_rows(expected)
    assert list(doc_ids) == [
        *sorted(i for i, _ in expected if i is not None),
        None,
        None,
    ]
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]] and list(lengths) == [
        len(buffer) // 4 for buffer in token_buffers
    ]


def test_shard_supports_random_access_and_detects_truncation(
    spark, table, tokenizers, tmp_path
):
    (shared_tokenizer, reference_tokenizer), docs_df = tokenizers(), table(
        DOC_SCHEMA, (9, "last one"), (4, "first")
    )
    write_token_files(docs_df, shared_tokenizer, str(tmp_path), 2)
    (ids_file,) = tmp_path.glob("shards/*.ids")
    shard = TokenShard(str(ids_file.with_suffix("")))
    assert shard.doc_ids().to_pylist() == [4, 9] and shard[1].tolist() == [
        *reference_tokenizer.encode("last one").ids,
        2,
    ]

    (tmp_path / "shards" / "0000000-00000-lost.ids").write_bytes(b"left by a lost task")
    assert read_token_files(spark, str(tmp_path)).count() == 2
    with pytest.raises(AnalysisException):
        write_token_files(docs_df, shared_tokenizer, str(tmp_path), 2)
    ids_file.write_bytes(ids_file.read_bytes()[:-2])
    with pytest.raises(OSError):
        shard[1]


def test_empty_input_round_trip(spark, table, tokenizers, tmp_path):
    write_token_files(table(DOC_SCHEMA), tokenizers()[0], str(tmp_path), 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
