"""Tests that word splitting and hashing do not depend on a word's position in the batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm.arrays import HashedWords

# Synthetic fragments covering word lengths around the 8- and 16-byte boundaries, all separators and some non-separators.
TEXT_FRAGMENTS = [*"ab\x00\x08\x0e\x1f\xa0é \t\n\x0b\x0c\r", "a" * 7, "a" * 8, "a" * 15]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    )
)
def test_words_map_one_to_one_to_hashes(texts):
    words_per_text = [(text or "").encode().split() for text in texts * 2]
    hashed = HashedWords.of(pa.array(texts * 2, pa.string()))
    assert np.diff(hashed.bounds).tolist() == list(map(len, words_per_text))
    words = [word for text_words in words_per_text for word in text_words]
    hashes = hashed.hashes.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))
