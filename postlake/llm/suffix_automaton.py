"""Word-level suffix automaton (Blumer et al., 1985) over one shard of passages."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every word substring of the given passages and records where its first occurrence ends."""

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]):
        self._numbers: list[int] = []
        self._offsets = [0]
        symbols: list[Hashable] = []
        for passage_id, words in sorted(passages):
            # None is a sentinel that equals no word, so matches cannot cross passage boundaries.
            symbols += [*words, None]
            self._numbers.append(passage_id)
            self._offsets.append(len(symbols))
        self._build(symbols)

    def matching_statistics(
        self, passage_id: int, words: Sequence[Hashable]
    ) -> list[int]:
        """Return, for each word, the length of the longest substring that ends there and also occurs earlier.

        An occurrence is earlier if it is in one of the shard's passages with an id below ``passage_id`` or,
        if the shard contains this passage, at an earlier position within it.
        """
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        first_ends = self._first_ends
        index = bisect_left(self._numbers, passage_id)
        limit = self._offsets[index]
        is_in_shard = self._numbers[index : index + 1] == [passage_id]
        state = match_length = 0
        statistics = []
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            if state := transitions[state].get(word, 0):
                match_length += 1
            while first_ends[state] >= limit:
                state = suffix_links[state]
                match_length = lengths[state]
            statistics.append(match_length)
            limit += is_in_shard
        return statistics

    def maximal_matches(
        self, passage_id: int, words: Sequence[Hashable], min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for each maximal substring of at least ``min_length`` words that occurs earlier."""
        statistics = self.matching_statistics(passage_id, words)
        for end, (length, next_length) in enumerate(
            zip(statistics, [*statistics[1:], 0]), 1
        ):
            if next_length <= length >= min_length:
                yield end - length, end

    def _build(self, symbols: list[Hashable]) -> None:
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        first_ends = [-1]
        last = 0
        for end, symbol in enumerate(symbols):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(end + 1)
            first_ends.append(end)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = transitions[state][symbol]
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            first_ends.append(first_ends[target])
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
            suffix_links[target] = suffix_links[last] = clone
        self._moves, self._links, self._lengths, self._first_ends = (
            transitions,
            suffix_links,
            lengths,
            first_ends,
        )
