"""Infer each host's page template from equivalence classes of tokens.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A token's occurrence vector
holds its count in each page of its host. Tokens generated by the same part of a template share a vector and form
an equivalence class. A class is valid if it is frequent, has the same order in every page, and does not partially
overlap a higher-priority class. The nested valid classes form the template, and the remaining text fills its slots.

Vectors are never materialized. Each is aggregated into a hash, so even a very large host is spread across all tasks.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    bit_xor,
    bool_and,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    get,
    isnotnull,
    lit,
    lower,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)

from postlake.llm.corpus import Workspace, map_rows, sanitized_text
from postlake.llm.html_tokens import END, START, TEXT, Page
from postlake.operators.joins import join_lookup

# Per-host lookup tables are broadcast up to this size; larger ones use a salted join.
MAX_BROADCAST_BYTES = 32 << 20
# A text-only class could be a duplicated article, so it must appear in at least this fraction of the host's pages.
MIN_SHARE_WITHOUT_MARKUP = 0.9

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_SEQUENCES_SCHEMA = (
    "host string, tokens array<long>, weights array<long>, counts map<long, int>"
)
_OBSERVATIONS_SCHEMA = "host string, class long, tokens array<long>, is_sound boolean, around array<long>, slots array<long>"


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return nullif(regexp_extract(lower(url), _HOST, 1), lit(""))


def infer_templates(
    pages: DataFrame,
    min_pages: int = 4,
    min_share: float = 0.5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Infer per-host templates from pages with ``url`` and ``html`` columns.

    Returns ``host``, ``template`` and the host's row count (``rows``) for each host that has a template.

    A class must appear in at least ``min_pages`` distinct pages and ``min_share`` of its host's pages, which caps
    a template at ``1 / min_share`` times the average page's token count. A template is a JSON list of classes,
    outermost first, each with an ``id``, a ``parent``, ordered ``tokens``, and ``slots``: for each start token, the
    mean amount of variable text in its element. Identical pages are deduplicated; pages without a host are ignored.
    """
    spark = pages.sparkSession
    host_pages_df = pages.select(
        extract_host("url").alias("host"), sanitized_text("html")
    ).filter(isnotnull("host"))
    with Workspace(spark, "page-tokens") as scratch:
        tokenized_df = map_rows(host_pages_df, _tokenize_page, _SEQUENCES_SCHEMA)
        page_groups = tokenized_df.groupBy(
            "host", xxhash64("tokens", "weights").alias("page")
        )
        first_value_aggs = [
            first(name).alias(name) for name in ("tokens", "weights", "counts")
        ]
        sequences_df = scratch.save(
            page_groups.agg(count("*").alias("copies"), *first_value_aggs)
        )
        candidates_df = scratch.save(
            _candidate_classes(sequences_df, min_pages, min_share)
        )
        joined_df = join_templates(
            sequences_df, candidates_df, "page", max_broadcast_bytes
        ).filter(isnotnull("template"))
        observations_df = map_rows(
            joined_df.select("host", "tokens", "weights", "template"),
            _observe_classes,
            _OBSERVATIONS_SCHEMA,
        )
        templates_df = _build_templates(scratch.save(observations_df)).join(
            candidates_df.select("host", "rows"), "host"
        )
        return Workspace(spark, "templates").save(templates_df)


def join_templates(
    df: DataFrame,
    templates: DataFrame,
    salt_col: Column | str,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Left-join each row to the ``template`` of its ``host``, broadcasting a small template table to avoid a shuffle."""
    (estimated_bytes,) = templates.select(
        zeroifnull(F.sum(octet_length(concat("host", "template")) + 64))
    ).first()
    if estimated_bytes <= max_broadcast_bytes:
        return df.join(broadcast(templates), "host", "left")
    # Null hosts never match a template. Give them synthetic join keys so they do not skew a single partition.
    keyed_df = df.withColumn(
        "host", coalesce("host", concat(lit("/"), F.hash(salt_col)))
    )
    return join_lookup(
        keyed_df, templates, ["host"], weight="rows", spread_by=[salt_col]
    )


def is_repetition_of(sequence: Sequence[int], tokens: Sequence[int]) -> bool:
    """Return whether ``sequence`` consists of ``tokens`` repeated one or more times."""
    return len(sequence) >= len(tokens) and list(sequence) == list(tokens) * (
        len(sequence) // len(tokens)
    )


def _tokenize_page(host: str, markup: str) -> Iterator[tuple]:
    page = Page(markup)
    weights = [
        0 if block.element.is_furniture else block.weight for block in page.blocks
    ]
    if page.blocks:
        yield host, page.tokens, weights, list(Counter(page.tokens).items())


def _candidate_classes(
    sequences_df: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each host's frequent classes as JSON, in priority order: descending token count, then page share."""
    host_stats_df = sequences_df.groupBy("host").agg(
        count("*").alias("pages"), F.sum("copies").alias("rows")
    )
    vector_hashes_df = (
        sequences_df.select("host", "page", explode("counts").alias("token", "times"))
        .groupBy("host", "token")
        .agg(
            bit_xor(xxhash64("page", "times")).alias("id"), count("*").alias("support")
        )
        .filter(col("support") >= min_pages)
    )
    shares_df = join_lookup(
        vector_hashes_df, host_stats_df, ["host"], weight="pages", spread_by=["token"]
    )
    shares_df = shares_df.withColumn("share", col("support") / col("pages")).filter(
        col("share") >= min_share
    )
    classes_df = shares_df.groupBy("host", "rows", "id", "share").agg(
        collect_list("token").alias("tokens"),
        bool_or(col("token") % 4 != TEXT).alias("has_markup"),
    )
    candidates_df = classes_df.filter(
        col("has_markup") | (col("share") >= MIN_SHARE_WITHOUT_MARKUP)
    )
    sorted_classes = sort_array(
        collect_list(struct(size("tokens").alias("size"), "share", "id", "tokens")),
        False,
    )
    return candidates_df.groupBy("host", "rows").agg(
        to_json(sorted_classes).alias("template")
    )


def _observe_classes(
    host: str, tokens: list[int], weights: list[int], candidates: str
) -> Iterator[tuple]:
    """Yield the token order, nesting validity, ancestors and slot sizes of each candidate class found in a page."""
    classes = json.loads(candidates)
    rank_by_token = {
        token: rank
        for rank, token_class in enumerate(classes)
        for token in token_class["tokens"]
    }
    sequences = defaultdict(list)
    for token in tokens:
        if token in rank_by_token:
            sequences[rank_by_token[token]].append(token)
    token_orders = {
        rank: list(dict.fromkeys(sequence)) for rank, sequence in sequences.items()
    }
    ancestors = _find_class_ancestors(
        tokens,
        rank_by_token,
        {
            rank: order
            for rank, order in token_orders.items()
            if is_repetition_of(sequences[rank], order)
        },
    )
    slot_sizes = _slot_sizes(tokens, weights, rank_by_token)
    for rank, order in token_orders.items():
        ancestor_ids = [
            classes[ancestor_rank]["id"] for ancestor_rank in ancestors.get(rank, ())
        ]
        yield host, classes[rank]["id"], order, rank in ancestors, ancestor_ids, [
            slot_sizes[token] for token in order
        ]


def _find_class_ancestors(
    tokens: list[int],
    rank_by_token: Mapping[int, int],
    token_orders: dict[int, list[int]],
) -> dict[int, list[int]]:
    """Return the ancestors of each ordered, properly nested class, innermost first.

    When two classes partially overlap, the lower-priority one is dropped.
    """
    ancestors, open_classes, rejected = {}, [], set()
    for token in tokens:
        rank = rank_by_token.get(token)
        if rank not in token_orders or rank in rejected:
            continue
        if token == token_orders[rank][0]:
            ancestors.setdefault(rank, open_classes[::-1])
            open_classes.append(rank)
        elif inner_classes := open_classes[open_classes.index(rank) + 1 :]:
            rejected.update(inner_classes if rank < min(inner_classes) else [rank])
            open_classes = [
                open_rank for open_rank in open_classes if open_rank not in rejected
            ]
        if token == token_orders[rank][-1] and rank not in rejected:
            open_classes.pop()
    return {
        rank: ancestor_ranks
        for rank, ancestor_ranks in ancestors.items()
        if rank not in rejected
    }


def _slot_sizes(
    tokens: list[int], weights: list[int], rank_by_token: Mapping[int, int]
) -> Counter[int]:
    """Return, per element role, the total weight of the enclosed text that belongs to no class."""
    sizes = Counter()
    cumulative_weight = 0
    weights = iter(weights)
    for token in tokens:
        if token % 4 == TEXT:
            cumulative_weight += next(weights) * (token not in rank_by_token)
        elif token % 4 == START:
            sizes[token] -= cumulative_weight
        else:
            sizes[token - END] += cumulative_weight
    return sizes


def _build_templates(observations_df: DataFrame) -> DataFrame:
    """Build each host's ``template`` from classes that are properly nested and consistently ordered across pages.

    Each class's parent is its nearest valid ancestor.
    """
    class_validity_df = observations_df.groupBy("host", "class").agg(
        (bool_and("is_sound") & (F.min("tokens") == F.max("tokens"))).alias("is_valid"),
        F.min("tokens").alias("tokens"),
        F.min("around").alias("around"),
    )
    slots_df = (
        observations_df.select(
            "host", "class", posexplode("slots").alias("place", "size")
        )
        .groupBy("host", "class", "place")
        .agg(ceil(avg("size")).alias("size"))
        .groupBy("host", "class")
        .agg(sort_array(collect_list(struct("place", "size")))["size"].alias("slots"))
    )
    valid_df = class_validity_df.filter("is_valid").join(slots_df, ["host", "class"])
    class_struct = struct(
        size("around").alias("depth"),
        col("class").alias("id"),
        "around",
        "tokens",
        "slots",
    )
    classes_df = valid_df.groupBy("host").agg(
        sort_array(collect_list(class_struct)).alias("classes")
    )

    def resolve_parent(token_class: Column) -> Column:
        parent = get(array_intersect(token_class["around"], col("classes.id")), 0)
        return token_class.withField("parent", parent).dropFields("depth", "around")

    return classes_df.select(
        "host", to_json(transform("classes", resolve_parent)).alias("template")
    )
