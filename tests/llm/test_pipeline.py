"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from postlake.storage import materialize
from tests.llm.corpora import DOC_SCHEMA, random_text
from tests.samples import collect_sorted_tuples

QUESTION = random_text(90, 30)


@pytest.fixture
def data_dir(table, tmp_path) -> str:
    table("item_id long, text string", (1, QUESTION)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def as_documents(docs_df):
    return docs_df.withColumns(
        {
            "lang": when(col("doc_id") != 2, "xx"),
            "source": lit(None).cast("string"),
            "n_chars": lit(-1),
        }
    )


def test_pipeline_applies_every_stage(spark, table, tokenizers, data_dir):
    long_text = random_text(1, 3000)
    passage = random_text(2, 60)
    expected_docs = {
        1: long_text,
        2: f"{random_text(3, 200)}\n{passage}",
        6: random_text(4, 200),
        8: f"{random_text(5, 900)} {random_text(90, 14)}",
    }
    docs = {
        **expected_docs,
        3: "1234 5678",
        4: long_text,
        5: f"{long_text} end",
        6: f"{passage} {random_text(4, 200)}",
        7: QUESTION,
    }
    as_documents(table(DOC_SCHEMA, *docs.items())).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    encoded = collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir), "doc_id", "token_ids"
    )
    assert {doc_id: np.frombuffer(ids, "<u4").tolist() for doc_id, ids in encoded} == {
        doc_id: tokenizers()[1].encode(text).ids
        for doc_id, text in expected_docs.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, data_dir, name, stage
):
    docs_df = as_documents(odd_docs)
    result_df = materialize(stage(spark, docs_df, data_dir))
    expected_counts = {
        "language_id": 13,
        "simhash_near_dedup": 11,
        "substring_dedup": 15,
    }
    assert result_df.count() == expected_counts.get(name, 17)
    if name != "bpe_encoding":
        assert result_df.columns == docs_df.columns
        assert set(collect_sorted_tuples(result_df, "row", "n_words", "score")) == {
            ("own row", "own n_words", "own score")
        }
    assert stage(spark, docs_df.limit(0), data_dir).count() == 0
