"""Tests that suffix automaton deduplication removes exactly the words in windows with an earlier occurrence."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm import hash_matching, substring_dedup
from postlake.llm.substring_dedup import (
    remove_duplicate_substrings,
    duplicate_substring_report,
)
from postlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    DOC_SCHEMA,
    sort_rows,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.samples import collect_sorted_tuples


def brute_force(docs: list[tuple], window_size: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        dict.fromkeys(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            [
                w
                for position, w in enumerate(words)
                if position not in removed_positions
            ],
        )
    return sort_rows(results[doc] for doc in docs)


def outcome(report_df) -> list[tuple]:
    rows = collect_sorted_tuples(report_df, "doc_id", "n_words", "n_removed", "text")
    return sort_rows((*fields, (text or "").encode().split()) for *fields, text in rows)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.text("ab", max_size=12), min_size=3, max_size=3), st.booleans())
def test_matching_statistics_use_only_earlier_occurrences(texts, is_indexed):
    earlier, current, later = texts
    automaton = SuffixAutomaton(
        [(3, later), (1, earlier), *[(2, current)] * is_indexed]
    )
    expected = [
        max(
            n
            for n in range(end + 1)
            if current[end - n : end] in f"{earlier}|{current[: end - 1] * is_indexed}"
        )
        for end in range(1, len(current) + 1)
    ]
    assert automaton.matching_statistics(2, current) == expected


@pytest.mark.parametrize(
    ("window", "max_broadcast_bytes"),
    [(20, 1 << 20), (20, 1500), (20, 0), (5, 0), (1, 0)],
)
def test_matches_brute_force_on_overlapping_documents(
    table, monkeypatch, window, max_broadcast_bytes
):
    for name, size in {
        "PASSAGE_WINDOWS": 16,
        "SHARD_PASSAGES": 4,
        "LANE_PASSAGES": 8,
    }.items():
        monkeypatch.setattr(substring_dedup, name, size)
    for name, size in {"BUCKET_ENTRIES": 200, "HOT_ENTRIES": 2}.items():
        monkeypatch.setattr(hash_matching, name, size)
    rng = random.Random(0)
    source_words = (
        random_text(0, 400) + " " + random_text(1, 200, vocabulary=2)
    ).split()

    def sample_passage() -> str:
        start = rng.randrange(len(source_words))
        return (
            " ".join(source_words[start : start + rng.choice([8, 19, 20, 21, 70])])
            + " "
            + random_text(start, start % 3)
        )

    docs = [
        (doc_id, "\n".join(sample_passage() for _ in range(4)))
        for doc_id in rng.sample(range(-50, 50), 60)
    ]
    assert outcome(
        duplicate_substring_report(
            table(DOC_SCHEMA, *docs), window, max_broadcast_bytes
        )
    ) == brute_force(docs, window)


def test_handles_edge_case_rows_and_empty_input(table, odd_docs):
    assert outcome(duplicate_substring_report(odd_docs)) == brute_force(
        edge_case_documents(), 20
    )
    assert duplicate_substring_report(table(DOC_SCHEMA)).count() == 0


def test_preserves_whitespace_and_extra_columns(table):
    docs = [
        (1, " a  b\tc d\n"),
        (2, "x\n\ny a b c z  z\na b c\n"),
        (3, "b c d"),
        (4, None),
        (5, ""),
    ]
    expected = [docs[0], (2, "x\n\ny z  z"), *docs[3:]]
    deduplicated_df = remove_duplicate_substrings(
        with_conflicting_columns(table(DOC_SCHEMA, *docs)), min_words=3
    )
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        with_conflicting_columns(table(DOC_SCHEMA, *expected))
    )


def test_normalizes_whitespace_when_keep_spacing_is_false(table):
    docs_df = table(
        DOC_SCHEMA,
        (1, " a  b\tc d\n"),
        (2, " x\n\ny a b c z  z\n"),
        (3, "b c d"),
        (4, None),
        (5, " "),
    )
    report_df = duplicate_substring_report(docs_df, min_words=3, keep_spacing=False)
    assert collect_sorted_tuples(report_df, "doc_id", "text") == [
        (1, "a b c d"),
        (2, "x y z z"),
        (3, ""),
        (4, ""),
        (5, ""),
    ]
