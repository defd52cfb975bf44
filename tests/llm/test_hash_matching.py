"""Tests that all but the lowest-ranked entry per hash match an earlier one, and that hot keys span multiple buckets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from postlake.llm import hash_matching
from postlake.llm.hash_matching import match_hashes
from postlake.storage import materialize
from tests.samples import collect_sorted_tuples

MATCH_SCHEMA = "hash long, rank long, partner_hash long, partner_rank long, held long"


@pytest.fixture
def matches(table, monkeypatch):
    """Return a matcher for (hash, rank) pairs that uses small buckets. ``held`` is the task's entry count at match time."""
    monkeypatch.setattr(hash_matching, "BUCKET_ENTRIES", 50)

    def extract_entries(batch):
        return [batch[name].to_numpy() for name in ("hash", "rank", "hash")]

    def build_match_columns(entries, matched, partners):
        return (
            *entries[matched, :0:-1].T,
            *entries[partners, :0:-1].T,
            np.full(len(matched), len(entries)),
        )

    def run(entries: list[tuple[int, int]]) -> list[tuple]:
        entries_df = materialize(table("hash long, rank long", *entries).repartition(8))
        return collect_sorted_tuples(
            match_hashes(
                entries_df,
                extract_entries,
                len(entries),
                build_match_columns,
                MATCH_SCHEMA,
            )
        )

    return run


def test_matches_all_but_min_rank_per_hash_under_key_skew(matches):
    rng = random.Random(0)
    hashes = [
        -(2**63),
        -1,
        0,
        2**63 - 1,
        *[rng.randrange(-(2**63), 2**63) for _ in range(2000)],
    ]
    entries = [
        (rng.choice(hashes) if rank % 3 else 7, rank) for rank in range(-3000, 3000)
    ]
    min_rank_by_hash = dict(reversed(entries))

    actual = matches(entries)
    assert [row[:2] for row in actual] == sorted(
        entry for entry in entries if min_rank_by_hash[entry[0]] != entry[1]
    )
    assert all(
        entry_hash == partner_hash and partner_rank < rank
        for entry_hash, rank, partner_hash, partner_rank, _ in actual
    )
    assert max(entry_count for *_, entry_count in actual) < len(entries) / 3


def test_handles_ties_unique_hashes_and_empty_input(matches):
    assert [row[:4] for row in matches([(1, 5), (1, 5), (2, 5)])] == [(1, 5, 1, 5)]
    assert matches([]) == []
