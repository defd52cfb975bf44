"""Tests for language detection and toxicity scoring with inline and joined lexicons. Offensive terms are fictional."""

from __future__ import annotations

import pytest

from postlake.operators.language import with_language
from postlake.operators.lexicon import (
    InlineLexicon,
    JoinedLexicon,
    build_marker_lexicon,
    build_offensive_lexicon,
)
from postlake.operators.toxicity import with_toxicity
from tests.samples import LANGUAGE_MARKER_ROWS, collect_sorted_tuples

PARAMETRIZE_LEXICONS = pytest.mark.parametrize(
    ("max_inline", "kind"), [(100, InlineLexicon), (1, JoinedLexicon)]
)


@PARAMETRIZE_LEXICONS
def test_detects_language_with_most_markers(table, max_inline, kind):
    expected = [
        (None, "unknown", 0),
        ("  the and de\u00a0", "unknown", 0),
        ("THE cat AND the2", "en", 3),
        ("a la casa de", "es", 1),
        ("a la casa de", "es", 1),
        ("nothing theatrical", "unknown", 0),
        ("À la maison de", "fr", 2),
    ]
    markers = build_marker_lexicon(
        table("word string, lang string", *LANGUAGE_MARKER_ROWS, ("The", "en")),
        max_inline,
    )
    assert isinstance(markers, kind)
    assert (
        collect_sorted_tuples(
            with_language(
                table("text string", *[row[:1] for row in expected]), "text", markers
            )
        )
        == expected
    )


@PARAMETRIZE_LEXICONS
def test_toxicity_is_fraction_of_offensive_words(table, max_inline, kind):
    expected = [
        (None, 0, 0, 0.0, False),
        (" \t", 0, 0, 0.0, False),
        ("ZORK!\u00a0zork-drök 2zork zorkish drok", 5, 3, pytest.approx(0.6), True),
        ("a " * 9 + "zork", 10, 1, pytest.approx(0.1), True),
        ("b " * 31 + "zork", 32, 1, pytest.approx(0.0312), False),
    ]
    terms = build_offensive_lexicon(
        table("term string", ("Zork",), ("zork",), ("drök",)), max_inline
    )
    assert isinstance(terms, kind)
    assert (
        collect_sorted_tuples(
            with_toxicity(
                table("text string", *[row[:1] for row in expected]), "text", terms
            )
        )
        == expected
    )


def test_empty_lexicon_matches_nothing(table):
    texts_df = table("text string", ("the zork and the hat",))
    empty_lexicon = InlineLexicon([])
    scored_df = with_toxicity(
        with_language(texts_df, "text", empty_lexicon), "text", empty_lexicon
    )
    assert collect_sorted_tuples(scored_df, "detected_language", "is_toxic") == [
        ("unknown", False)
    ]
