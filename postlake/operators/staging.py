"""Normalize platform-specific raw records to the staging schema. None of these transformations shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, size, sort_array, when
from pyspark.sql.types import DataType

from postlake.functions.names import (
    normalize_handle,
    normalize_names,
    normalize_platform,
    supplied_or_extracted,
)
from postlake.functions.text import clean_text, post_text
from postlake.functions.times import parse_time
from postlake.operators.columns import with_columns_evaluated_once
from postlake.schemas import (
    ATTRIBUTES,
    COMMON_FIELDS,
    COUNTERS,
    LONG,
    OPTIONAL_FLAGS,
    RAW,
    STAGING,
    STRING,
    STRINGS,
)

MIN_TEXT_LENGTH = 3

# Raw fields that may contain a post's text, in ``post_text`` argument order.
TEXT_FIELDS = ("caption", "texto", "titulo", "body")


@dataclass(frozen=True)
class StagingRules:
    """Rules for normalizing counters and tags.

    ``counter_sources`` lists each counter's raw source columns in priority order. With ``choose_per_row``,
    each row uses its first valid value; otherwise the first column present in the load is used for all rows.
    ``bare_tags`` strips the ``#`` and ``@`` prefixes from hashtags and mentions and deduplicates them.
    """

    counter_sources: Mapping[str, Sequence[str]]
    choose_per_row: bool = False
    bare_tags: bool = False

    def raw_fields(self) -> list[str]:
        """Return the declared raw fields that staging reads under these rules."""
        counter_fields = [
            name for sources in self.counter_sources.values() for name in sources
        ]
        used_fields = {
            *COMMON_FIELDS,
            "nombre_completo",
            "hashtags",
            "menciones",
            *TEXT_FIELDS,
            *ATTRIBUTES,
            *counter_fields,
        }
        return [*(name for name in RAW.names if name in used_fields), *OPTIONAL_FLAGS]


PER_LOAD_RULES = StagingRules(
    {
        "likes": ("likes", "upvotes"),
        "comments": ("comentarios", "num_comentarios", "comments"),
        "followers": ("seguidores", "followers"),
        "impressions": ("impresiones", "impressions"),
        "reach": ("alcance", "reach"),
        "saves": ("guardados", "saves"),
    }
)

ALL_NETWORK_RULES = StagingRules(
    {
        "likes": ("likes", "upvotes"),
        "comments": ("comentarios", "num_comentarios", "replies"),
        "followers": ("seguidores", "seguidores_cuenta"),
        "impressions": ("impresiones", "views"),
        "reach": ("alcance",),
        "saves": ("guardados",),
    },
    choose_per_row=True,
    bare_tags=True,
)


def normalize_posts(
    raw_df: DataFrame, rules: StagingRules = PER_LOAD_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Map every raw row to the staging columns, preceded by the passthrough columns in ``keep``.

    Any raw field may be missing from the input. Column pruning applies to the result, so Spark only
    reads and computes what the selected columns need.
    """
    available_cols = set(raw_df.columns)

    def resolve_column(data_type: DataType, *candidates: str) -> Column:
        return next(
            (col(name) for name in candidates if name in available_cols), lit(None)
        ).try_cast(data_type)

    def resolve_counter(name: str) -> Column:
        sources = [
            resolve_column(LONG, field)
            for field in rules.counter_sources.get(name, ())
            if field in available_cols
        ]
        valid_values = [
            when(value >= 0, value)
            for value in (sources if rules.choose_per_row else sources[:1])
        ]
        return coalesce(*valid_values, resolve_column(LONG))

    text = post_text(*[resolve_column(STRING, name) for name in TEXT_FIELDS])

    def resolve_tags(field: str, prefix: str) -> Column:
        tags = supplied_or_extracted(resolve_column(STRINGS, field), text, prefix)
        return sort_array(normalize_names(tags, prefix)) if rules.bare_tags else tags

    columns = {
        "post_id": resolve_column(STRING, "id", "post_id"),
        "platform": normalize_platform(
            resolve_column(STRING, "red_social", "platform")
        ),
        "user_id": normalize_handle(resolve_column(STRING, "usuario")),
        "display_name": resolve_column(STRING, "nombre_completo"),
        "content_raw": text,
        **{name: resolve_counter(name) for name in COUNTERS},
        "hashtags": resolve_tags("hashtags", "#"),
        "mentions": resolve_tags("menciones", "@"),
        "timestamp": parse_time(resolve_column(STRING, "timestamp")),
        **{
            name: resolve_column(data_type, name)
            for name, data_type in (ATTRIBUTES | OPTIONAL_FLAGS).items()
        },
    }
    normalized = raw_df.select(
        *keep, *[value.alias(name) for name, value in columns.items()]
    )
    enriched = normalized.withColumn(
        "content_clean", clean_text(col("content_raw"))
    ).withColumns(
        {
            "text_length": length("content_clean"),
            "hashtag_count": size("hashtags"),
            "mention_count": size("mentions"),
        }
    )
    return enriched.select(*keep, *STAGING.names)


def normalize_loads(
    loads: Mapping[str, DataFrame], rules: StagingRules = PER_LOAD_RULES
) -> DataFrame:
    """Normalize each load according to its own schema, add ``load_name``, and union the results."""
    normalized_dfs = (
        normalize_posts(df, rules).withColumn("load_name", lit(name))
        for name, df in loads.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        normalized_dfs,
    )


def is_stageable() -> Column:
    """Check that a normalized row has a ``post_id`` and meets the minimum text length."""
    return col("post_id").isNotNull() & (
        coalesce("text_length", lit(0)) >= MIN_TEXT_LENGTH
    )


def stage_posts(
    raw_df: DataFrame, rules: StagingRules = PER_LOAD_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean and validate raw posts for staging. Duplicates and rows with unparseable timestamps are retained."""
    posts = normalize_posts(raw_df, rules, keep)
    validation_cols = {
        name: col(name) for name in ("content_clean", "text_length", "timestamp")
    }
    return (
        with_columns_evaluated_once(posts, **validation_cols)
        .filter(is_stageable())
        .select(posts.columns)
    )
