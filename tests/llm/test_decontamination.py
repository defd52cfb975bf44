"""Tests that the prefix-filtered join matches a brute-force comparison of every window at every position."""

from __future__ import annotations

import math
import re

import pytest

from postlake.llm.decontamination import (
    SEGMENT_WORDS,
    MatchRule,
    measure_contamination,
    drop_contaminated,
)
from tests.llm.corpora import DOC_SCHEMA, sort_rows, edge_case_documents, random_text
from tests.samples import get_physical_plan, collect_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(
    docs: list[tuple], items: list[tuple], rule: MatchRule = MatchRule()
) -> list[tuple]:
    def is_match(window: list, candidate: list) -> bool:
        if rule.min_containment == 1:
            return window == candidate
        positions = range(max(len(window) - 2, 1))
        overlap = sum(window[i : i + 3] == candidate[i : i + 3] for i in positions)
        return overlap >= math.ceil(rule.min_containment * len(positions))

    windows = [
        (item_id, words[start : start + rule.window_words])
        for item_id, text in items
        if (words := split_words(text))
        for start in range(max(len(words) - rule.window_words + 1, 1))
    ]
    rows = []
    for doc_id, text in docs:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if is_match(window, words[start : start + len(window)]):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        item_ids = sorted(map(str, matched_ids - {None}))
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                item_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return sort_rows(rows)


def test_handles_edge_case_rows_in_both_tables(table, odd_docs):
    cross_segment_text = " ".join(
        random_text(1, 40_000).split()[SEGMENT_WORDS - 9 : SEGMENT_WORDS + 9]
    )
    items = [
        *[(10, random_text(2, 20).replace("t", "T").replace(" ", ", "))] * 2,
        (9, random_text(2, 14)),
        (3, cross_segment_text),
        (4, "ONE!"),
        (5, "École école"),
        (6, "école école"),
        (None, "ha ha"),
        (7, None),
        (8, "?!"),
    ]
    report_df = measure_contamination(odd_docs, table(ITEM_SCHEMA, *items))
    assert collect_sorted_tuples(report_df, *RESULT_COLUMNS) == brute_force(
        edge_case_documents(), items
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(report_df)
    )


@pytest.mark.parametrize(
    ("rule", "block_bytes"),
    [(MatchRule(window_words=6), 4000), (MatchRule(10, min_containment=0.5), 1 << 20)],
)
def test_blocking_and_partial_containment_with_small_vocabulary(
    table, rule, block_bytes
):
    docs = [(doc_id, random_text(doc_id, 60, vocabulary=4)) for doc_id in range(40)]
    items = [
        (item_id, random_text(100 + item_id, 4 + item_id, vocabulary=4))
        for item_id in range(11)
    ]
    report_df = measure_contamination(
        table(DOC_SCHEMA, *docs), table(ITEM_SCHEMA, *items), rule, block_bytes
    )
    expected = brute_force(docs, items, rule)
    assert collect_sorted_tuples(report_df, *RESULT_COLUMNS) == expected
    assert {row[-1] for row in expected} == {True, False}


def test_drops_documents_at_five_percent_contamination_threshold(table):
    item = random_text(0, 13)
    docs_df = table(
        DOC_SCHEMA,
        (1, f"{item} {random_text(1, 247)}"),
        (2, f"{item} {random_text(1, 248)}"),
        (3, random_text(0, 12)),
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, table(ITEM_SCHEMA, (1, item))), "doc_id"
    ) == [(2,), (3,)]


def test_empty_tables(table, odd_docs):
    assert collect_sorted_tuples(
        drop_contaminated(odd_docs, table(ITEM_SCHEMA))
    ) == collect_sorted_tuples(odd_docs)
    assert (
        measure_contamination(
            table(DOC_SCHEMA), table(ITEM_SCHEMA, (1, "a b c"))
        ).count()
        == 0
    )
