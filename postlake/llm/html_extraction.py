"""Extract the main text of web pages: the variable text in the main content slot of each host's template."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from postlake.llm.corpus import map_rows, sanitized_text
from postlake.llm.html_templates import (
    MAX_BROADCAST_BYTES,
    infer_templates,
    extract_host,
    is_repetition_of,
    join_templates,
)
from postlake.llm.html_tokens import CONTAINERS, PROSE, Block, Element, Page

# The main slot search descends into a child that holds more than this fraction of its parent's variable text.
DOMINANT_SHARE = 2 / 3


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``, one block per line.

    ``templates`` is the output of :func:`infer_templates` and is inferred from ``pages`` by default. Template text
    is removed, along with elements marked up as boilerplate, such as menus, ads, forms and comments. If a page has
    no host, or its host has too few pages for a template, extraction falls back to the page's own markup.

    Null or empty HTML produces empty text. Each input row produces one output row, even if its id is null or
    duplicated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if templates is None:
        templates = infer_templates(pages, max_broadcast_bytes=max_broadcast_bytes)
    url = make_valid_utf8("url").alias("url")
    input_df = pages.select(
        col("page_id").cast("long"),
        url,
        extract_host("url").alias("host"),
        sanitized_text("html"),
    )
    joined_df = join_templates(
        input_df, templates, xxhash64("page_id", "url"), max_broadcast_bytes
    )

    def extract_row(
        page_id: int, url: str, markup: str, template: str | None
    ) -> Iterator[tuple]:
        yield page_id, url, extract_page_text(
            Page(markup), json.loads(template or "[]")
        )

    schema = "page_id long, url string, text string"
    return map_rows(
        joined_df.select("page_id", "url", "html", "template"), extract_row, schema
    )


def extract_page_text(page: Page, template: list[dict]) -> str:
    """Return the text blocks in the page's main slot, joined by newlines."""
    slot_sizes = _matched_tokens(page, template)
    content_blocks = [block for block in page.blocks if not block.element.is_furniture]
    variable_blocks = [
        block for block in content_blocks if block.token not in slot_sizes
    ]
    weights = _element_weights(page, variable_blocks)

    articles = [
        element
        for element in page.elements
        if element.tag == "article" and not element.is_furniture
    ]
    if len(articles) == 1:
        main_slot = articles[0]
    else:
        main_slot = _find_main_slot(
            page.elements[0],
            lambda element: slot_sizes.get(element.role, weights[element]),
        )
    subtree = {main_slot}
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)

    blocks = [block for block in variable_blocks if block.element in subtree]
    if main_slot.tag == "article":
        article_blocks = [block for block in content_blocks if block.element in subtree]
        # If template text outweighs variable text, the host's pages are duplicates of one article, so keep all of it.
        if _weight(article_blocks) - _weight(blocks) > slot_sizes.get(
            main_slot.role, weights[main_slot]
        ):
            blocks = article_blocks
    else:
        headline = [block for block in variable_blocks if block.element.tag == "h1"][:1]
        prose = [
            block for block in blocks if block.weight or block.element.tag in PROSE
        ]
        selected_ids = set(
            map(
                id,
                (
                    prose
                    if any(block.element.tag == "h1" for block in prose)
                    else headline + prose
                ),
            )
        )
        blocks = [block for block in variable_blocks if id(block) in selected_ids]
    return "\n".join(block.text for block in blocks)


def _matched_tokens(page: Page, template: list[dict]) -> dict[int, int]:
    """Map matched template tokens to slot sizes. A class matches if it appears in order and any parent is present."""
    class_id_by_token = {
        token: token_class["id"]
        for token_class in template
        for token in token_class["tokens"]
    }
    sequences = defaultdict(list)
    for token in page.tokens:
        sequences[class_id_by_token.get(token)].append(token)
    slot_sizes = {}
    for token_class in template:
        if is_repetition_of(sequences[token_class["id"]], token_class["tokens"]) and (
            "parent" not in token_class or sequences[token_class["parent"]]
        ):
            slot_sizes.update(zip(token_class["tokens"], token_class["slots"]))
    return slot_sizes


def _find_main_slot(element: Element, get_size: Callable[[Element], int]) -> Element:
    """Descend through dominant containers, stopping at an article or an element with its own paragraphs or sections."""
    while element.tag != "article" and element.children:
        nonempty_tags = [child.tag for child in element.children if get_size(child)]
        largest = max(
            element.children, key=lambda child: (child.tag == "main", get_size(child))
        )
        if element.parent and (
            nonempty_tags.count("section") > 1
            or (PROSE - {"h1"}).intersection(nonempty_tags)
        ):
            break
        if largest.tag != "main" and (
            largest.tag not in CONTAINERS
            or get_size(largest) <= DOMINANT_SHARE * get_size(element)
        ):
            break
        element = largest
    return element


def _element_weights(page: Page, blocks: list[Block]) -> Counter[Element]:
    """Return the total weight of the given blocks in each element's subtree."""
    weights = Counter()
    for block in blocks:
        weights[block.element] += block.weight
    for element in reversed(page.elements[1:]):
        weights[element.parent] += weights[element]
    return weights


def _weight(blocks: list[Block]) -> int:
    return sum(block.weight for block in blocks)
