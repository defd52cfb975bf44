"""Tests that BPE encoding with chunk reuse produces the same token ids as the tokenizers library."""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm.chunked_bpe import (
    decode_documents,
    encode_documents,
    merge_encodings,
    encode_shared_chunks,
    split_chunks,
)
from postlake.llm.corpus import document_key
from postlake.llm.tokenizer import Codec
from tests.llm.corpora import DOC_SCHEMA, sort_rows, edge_case_documents, random_text
from tests.samples import collect_sorted_tuples

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *" \n\t'sé́ \u0085 \x1c￿Σİ1.中😀",
    "  ",
    "the",
    " The",
    "<|endoftext|>",
    "'ll",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


def packed(tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(texts=st.lists(TEXTS | st.text(max_size=20), max_size=4))
def test_codec_matches_reference_tokenizer(tokenizers, name, texts):
    tokenizer, reference = tokenizers(name)
    encoded = tokenizer.codec().encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [packed(reference, text) for text in texts]
    token_ids = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.codec().decode(encoded).to_pylist() == reference.decode_batch(
        token_ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(text=TEXTS, split_points=st.sets(st.integers(1, 120), max_size=8))
def test_merge_encodings_handles_arbitrary_chunk_boundaries(
    tokenizers, name, text, split_points
):
    tokenizer, reference = tokenizers(name)
    chunks = [
        text[start:end]
        for start, end in pairwise([0, *sorted(split_points), 1000])
        if text[start:end]
    ]
    encoded = [(len(chunk.encode()), packed(reference, chunk)) for chunk in chunks]
    assert merge_encodings(tokenizer.codec(), text.encode(), encoded) == packed(
        reference, text
    )


def test_texts_are_not_split_when_tokenizer_adds_prefix_space(tokenizers):
    config = json.loads(tokenizers("byte_bpe_50k.json")[1].to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    codec = Codec(json.dumps(config))
    text = "first line\nsecond line"
    assert codec.encode(pa.array([text])).to_pylist() == codec.encode_each([text])


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = random_text(1, 2000).encode()
    chunks = split_chunks(passage, 128)
    shifted_chunks = split_chunks(b"a new beginning " + passage, 128)
    assert b"".join(chunks) == passage
    assert len(chunks) > 30 and len(set(chunks) - set(shifted_chunks)) == 1


def test_only_documents_with_shared_passages_reuse_encodings(table, tokenizers):
    passage = random_text(0, 400)
    docs_df = table(
        DOC_SCHEMA,
        (1, random_text(1, 99) + passage),
        (2, passage + random_text(2, 99)),
        (3, random_text(3, 400)),
    )
    encodings_df = encode_shared_chunks(
        docs_df.select(*document_key(), "text"), tokenizers()[0], 128
    )
    reused = {row.key_id: sorted(row.reused) for row in encodings_df.collect()}
    assert reused.keys() == {1, 2} and reused[1] == reused[2] and len(reused[1]) > 5


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_rows_round_trip(odd_docs, tokenizers, name):
    tokenizer, reference = tokenizers(name)
    expected = []
    for doc_id, text in edge_case_documents():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                packed(reference, text),
                reference.decode(ids, skip_special_tokens=False),
            )
        )
    assert collect_sorted_tuples(
        decode_documents(
            encode_documents(odd_docs, tokenizer, chunk_bytes=64), tokenizer
        )
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(table, tokenizers):
    assert encode_documents(table(DOC_SCHEMA), tokenizers()[0]).count() == 0
