"""Membership tests against a list of strings known when the query is built.

``Column.isin`` makes several JVM calls per value. These functions pass the entire list as a single SQL
expression, which Catalyst optimizes into the same hash set.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr


def filter_in_list(items: Column, values: Iterable[str]) -> Column:
    """Return the elements of ``items`` that are in ``values``, preserving duplicates."""
    return call_function("filter", items, _membership_predicate(values))


def is_in_list(item: Column, values: Iterable[str]) -> Column:
    """Check whether ``item`` is in ``values``."""
    return call_function("exists", array(item), _membership_predicate(values))


def _membership_predicate(values: Iterable[str]) -> Column:
    # Encode non-alphanumeric values as binary literals to prevent SQL injection.
    literals = ", ".join(
        f"'{value}'" if value.isalnum() else f"string(X'{value.encode().hex()}')"
        for value in values
    )
    return expr(f"item -> item IN ({literals})" if literals else "item -> false")
