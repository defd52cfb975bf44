"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOC_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key_id key_text row cut spans words place start first hash chunk fingerprint leader n_words n_hit n_tokens "
    "host template tokens vector block score lang_pred origin uses n_docs"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate space-separated random words, deterministic for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "etaoinshré")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, a very long text, duplicate texts, rows and ids, and int64 boundary ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (
            5,
            "ÉCOLE école İi ΟΔΟΣ é ́x a b c\x1fd\x00e 中文 😀 it's <|endoftext|> ￿ 1234",
        ),
        (6, random_text(1, 40_000)),
        (7, random_text(2, 300)),
        (7, random_text(2, 300)),
        (8, random_text(2, 300)),
        (9, random_text(3, 50)),
        (9, random_text(4, 50)),
        (10, "x" * 20_000),
        (11, "ha " * 3000),
        (None, random_text(2, 300)),
        (None, None),
        (-(2**63), random_text(5, 30)),
        (2**63 - 1, random_text(6, 30)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching :func:`tests.samples.collect_sorted_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
