"""Normalization of platform names, handles, hashtags and mentions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    trim,
    when,
)

from postlake.functions.text import lowercase_all


def null_if_empty(col: Column | str) -> Column:
    """Convert empty strings to null. Partition directories cannot distinguish them, so zones treat them alike."""
    return nullif(col, lit(""))


def normalize_platform(platform: Column | str) -> Column:
    """Trim and lowercase a platform name, returning null if it is empty."""
    return null_if_empty(lower(trim(platform)))


def resolve_platform_alias(platform: Column) -> Column:
    """Map 'twitter' to 'x' for cross-platform comparisons."""
    return when(platform == "twitter", "x").otherwise(platform)


def normalize_handle(handle: Column | str) -> Column:
    """Strip a handle's platform prefix, then trim and lowercase it. Null becomes an empty string."""
    return lower(trim(regexp_replace(coalesce(handle, lit("")), r"\A(u/|@)", "")))


def supplied_or_extracted(supplied: Column, text: Column, prefix: str) -> Column:
    """Normalize the platform-supplied array or, if it is null, extract distinct names after ``prefix`` in the text."""
    normalized = transform(supplied, lambda name: lower(trim(name)))
    extracted = regexp_extract_all(text, lit(prefix + r"([\p{L}\p{N}_]+)"), 1)
    return coalesce(normalized, sort_array(array_distinct(lowercase_all(extracted))))


def normalize_name(name: Column, prefix: str) -> Column:
    """Strip leading ``prefix`` characters from a name and lowercase it."""
    return lower(ltrim(name, lit(prefix)))


def normalize_names(names: Column | str, prefix: str) -> Column:
    """Lowercase each name and strip leading ``prefix`` characters, then drop empty names and duplicates."""
    normalized = transform(names, lambda name: normalize_name(name, prefix))
    return array_distinct(F.filter(normalized, lambda name: name != ""))


def normalized_hashtags() -> Column:
    """Return a post's ``hashtags``, normalized and deduplicated."""
    return normalize_names("hashtags", "#")


def mention_targets() -> Column:
    """Return a post's normalized ``mentions``, excluding its own ``user_id``."""
    return array_remove(normalize_names("mentions", "@"), F.col("user_id"))


def has_author() -> Column:
    """Check whether a post has a non-empty ``user_id``."""
    return F.col("user_id") != ""
