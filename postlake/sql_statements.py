"""DuckDB reference SQL, stored alongside each query's code so that tests can compare results.

``<package>/sql/<name>.sql`` refers to input tables by name. A ``${other}`` placeholder expands to the
statement ``other`` as a parenthesized subquery, so each rule is defined once.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load the SQL statements in this package and ``extra_dirs``, keyed by name, with placeholders expanded."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    templates = {
        file.stem: file.read_text(encoding="utf-8")
        for root in search_dirs
        for file in root.rglob("*.sql")
    }

    def render(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{render(match[1])})", templates[name]
        )

    return {name: render(name) for name in templates}
