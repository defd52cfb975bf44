from __future__ import annotations

import random
import re
import unicodedata

from pyspark.sql.functions import col

from postlake.functions import text
from tests.samples import values


def evaluate_by_text(table, expression, texts) -> dict:
    return dict(
        zip(
            texts,
            values(table("text string", *[(value,) for value in texts]), expression),
        )
    )


def reference_clean_text(raw: str) -> str | None:
    def clean_character(character: str) -> str:
        if (
            ord(character) > 0xFFFF
            or 0x2600 <= ord(character) <= 0x27BF
            or 0xFE00 <= ord(character) <= 0xFE0F
        ):
            return ""
        is_allowed = (
            unicodedata.category(character)[0] in "LN"
            or character.isspace()
            or character in "_.,;:-'\"?!#@"
        )
        return character if is_allowed else " "

    cleaned = re.sub(r"(?<=[!?.])[!?.]", "", "".join(map(clean_character, raw)))
    return re.sub(r"\s\s+", " ", cleaned).strip() or None


def test_clean_text_normalizes_symbols_punctuation_and_whitespace(table):
    expected = {
        "  ¡¡Hola!!  **mundo**?! ": "Hola! mundo ?",
        "a🙂b !🙂! ☀\ufe0f": "ab !",
        "one\ttab\nline \n run": "one\ttab\nline run",
        "\u00a0cafe\u0301 #año_2 @Bo\x1f": "cafe #año_2 @Bo",
        "日本語。テスト": "日本語 テスト",
        "🙂 *": None,
        "": None,
        None: None,
    }
    assert evaluate_by_text(table, text.clean_text(col("text")), expected) == expected


def test_clean_text_matches_reference_on_random_input(table):
    # Synthetic strings for fuzz testing.
    rng, alphabet = (
        random.Random(1),
        "aÑ7²_ \t\n\x1c\x85\u00a0\u2028\u200b\u0301!?.,*#@¿…🙂𝐀❶☀\ufe0f\\$",
    )
    samples = {"".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(5000)}
    assert evaluate_by_text(table, text.clean_text(col("text")), samples) == {
        raw: reference_clean_text(raw) for raw in samples
    }


def test_clean_text_fully_collapses_long_runs(table):
    expected = {"a" + " *" * 200_000 + "b" + "!" * 200_000: "a b!"}
    assert evaluate_by_text(table, text.clean_text(col("text")), expected) == expected


def test_collapse_whitespace_only_affects_ascii_whitespace(table):
    expected = {
        " a \t\n b! ": "a b!",
        "a\u00a0\u00a0🙂": "a\u00a0\u00a0🙂",
        " ": "",
        None: None,
    }
    assert (
        evaluate_by_text(table, text.collapse_whitespace(col("text")), expected)
        == expected
    )


def test_post_text_uses_first_non_null_field(table):
    posts = table(
        "caption string, text string, title string, body string",
        ("", "x", None, None),
        (None, "x", "t", "b"),
        (None, None, "t", None),
        (None, None, None, None),
    )
    assert values(posts, text.post_text(*map(col, posts.columns))) == [
        "",
        "x",
        "t ",
        " ",
    ]


def test_is_longer_than_counts_code_points_after_trimming(table):
    expected = {
        "\u2003 1234567890\n": False,
        "12345\n\n8901": True,
        "🙂" * 10: False,
        "🙂" * 11: True,
        None: False,
    }
    assert (
        evaluate_by_text(table, text.is_longer_than(col("text"), 10), expected)
        == expected
    )


def test_extract_prose_words_excludes_hashtags_mentions_and_short_words(table):
    expected = {"#tag Hello, to @you-all\na#inner w0rld": ["hello", "inner", "rld"]}
    assert (
        evaluate_by_text(table, text.extract_prose_words(col("text")), expected)
        == expected
    )


def test_might_contain_has_no_false_negatives_for_case_variants(table):
    words = ["zork", "drök", "straße", "i\u0307zmir"]
    expected = {
        "a ZORK": True,
        "zor\u212a": True,
        "DRÖK!": True,
        "STRAẞE": True,
        "İZMIR": True,
        "a nice day": False,
    }
    assert (
        evaluate_by_text(table, text.might_contain(col("text"), words), expected)
        == expected
    )
