"""Tests that token ledger totals match a full recount after any sequence of changes."""

from __future__ import annotations

from collections import Counter

import pytest

from postlake import storage
from postlake.llm.token_ledger import TokenLedger
from tests.llm.corpora import sort_rows, edge_case_documents, with_conflicting_columns
from tests.samples import collect_sorted_tuples

LABELLED_SCHEMA = "doc_id long, text string, source string, lang string"


def compute_expected_totals(
    rows: list[tuple], shared_tokenizer, reference_tokenizer
) -> list[tuple]:
    doc_counts, token_counts = Counter(), Counter()
    for _, text, source, lang in rows:
        doc_counts[source, lang] += 1
        token_counts[source, lang] += len(
            reference_tokenizer.encode(text or "", add_special_tokens=False)
        )
    return sort_rows(
        (*group, shared_tokenizer.version, doc_counts[group], token_counts[group])
        for group in doc_counts
    )


@pytest.fixture
def ledger(spark, tmp_path) -> TokenLedger:
    return TokenLedger(spark, str(tmp_path))


def test_inserts_updates_and_deletes_with_two_tokenizers(table, tokenizers, ledger):
    word_tokenizers = tokenizers()
    byte_tokenizers = tokenizers("byte_bpe_50k.json")
    initial_rows = [
        (1, "one two", "web", "en"),
        (2, "deux", "web", "en"),
        (3, "tres", "books", "es"),
    ]
    upsert_rows = [(2, "deux ou trois", "web", "fr"), (4, "four", "web", "en")]
    ledger.commit(1, word_tokenizers[0], table(LABELLED_SCHEMA, *initial_rows))
    ledger.commit(2, byte_tokenizers[0], table(LABELLED_SCHEMA, *initial_rows))
    ledger.commit(
        3,
        word_tokenizers[0],
        table(LABELLED_SCHEMA, *upsert_rows),
        table("doc_id long", (3,), (3,), (4,), (99,), (None,)),
    )
    assert collect_sorted_tuples(ledger.totals()) == sort_rows(
        compute_expected_totals([initial_rows[0], *upsert_rows], *word_tokenizers)
        + compute_expected_totals(initial_rows[:2], *byte_tokenizers)
    )
    assert collect_sorted_tuples(ledger.entries().filter("doc_id = 3"), "n_docs") == [
        (-1,),
        (-1,),
        (1,),
        (1,),
    ]


def test_commit_is_idempotent_across_retries(table, tokenizers, ledger, monkeypatch):
    rows = [(None, "no id to revise", "web", "en")]

    def fail_write(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "write_note", fail_write)
        ledger.commit("day/1", tokenizers()[0], table(LABELLED_SCHEMA, *rows))
    assert ledger.totals().count() == 0
    assert [
        ledger.commit("day/1", tokenizers()[0], table(LABELLED_SCHEMA, *rows))
        for _ in range(2)
    ] == [True, False]
    assert collect_sorted_tuples(ledger.totals()) == compute_expected_totals(
        rows, *tokenizers()
    )


def test_handles_edge_case_rows_and_empty_batches(table, tokenizers, ledger):
    rows = [
        (*doc, [None, "web"][i % 2], [None, "en", ""][i % 3])
        for i, doc in enumerate(edge_case_documents())
    ]
    assert ledger.commit(1, tokenizers()[0], table(LABELLED_SCHEMA))
    ledger.commit(
        2, tokenizers()[0], with_conflicting_columns(table(LABELLED_SCHEMA, *rows))
    )
    assert collect_sorted_tuples(ledger.totals()) == compute_expected_totals(
        rows, *tokenizers()
    )
    ledger.commit(3, tokenizers()[0], deletes=table(LABELLED_SCHEMA, *rows))
    assert collect_sorted_tuples(ledger.totals()) == compute_expected_totals(
        [row for row in rows if row[0] is None], *tokenizers()
    )
