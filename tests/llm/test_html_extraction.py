"""Tests for per-host template inference and extraction of non-template content. All pages are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm.html_extraction import extract_main_text, extract_page_text
from postlake.llm.html_templates import infer_templates
from postlake.llm.html_tokens import Page
from tests.llm.corpora import sort_rows, random_text, with_conflicting_columns
from tests.samples import collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(page_id: int) -> tuple[str, str]:
    """Return the HTML of a page without semantic markup, and its expected article text."""
    words_per_paragraph = 3 if page_id == 1 else 60
    lines = [
        random_text(page_id, 5),
        *[
            random_text(100 * page_id + i, words_per_paragraph)
            for i in range(1 + page_id % 3)
        ],
    ]
    paragraphs = "".join(f"<p>{line}</p>" for line in lines[1:])
    teasers = "".join(
        f"<li>{random_text(-100 * page_id - i, 6)}</li>" for i in range(2 + page_id % 2)
    )
    markup = (
        f"<div><p>Daily Example</p><p>{random_text(9999, 200)}</p></div>"
        f"<div><h1>{lines[0]}</h1>{paragraphs}<p>Tell your friends.</p></div>"
        f"<div><ul>{teasers}</ul></div><div><p>All rights reserved.</p></div>"
    )
    return markup, "\n".join(lines)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_template_removes_boilerplate_without_semantic_markup(
    table, max_broadcast_bytes
):
    pages_df = table(
        PAGE_SCHEMA,
        *[
            (n, f"https://News.example.org:8{n}/{n}", make_non_semantic_page(n)[0])
            for n in range(1, 9)
        ],
    )
    texts_df = extract_main_text(pages_df, max_broadcast_bytes=max_broadcast_bytes)
    assert collect_sorted_tuples(texts_df, "page_id", "text") == [
        (n, make_non_semantic_page(n)[1]) for n in range(1, 9)
    ]


def test_equivalence_classes_nest_and_apply_to_unseen_pages(table):
    pages_df = table(
        PAGE_SCHEMA,
        *[
            (n, "http://example.org/", make_non_semantic_page(n)[0])
            for n in range(1, 9)
        ],
    )
    (row,) = infer_templates(pages_df).collect()
    root, *nested_classes = json.loads(row.template)
    page = Page(make_non_semantic_page(20)[0])
    list_item_role = next(
        element.role for element in page.elements if element.tag == "li"
    )
    assert "parent" not in root and [
        eq_class["parent"]
        for eq_class in nested_classes
        if list_item_role in eq_class["tokens"]
    ] == [root["id"]]
    assert (
        extract_page_text(page, [root, *nested_classes])
        == make_non_semantic_page(20)[1]
        != extract_page_text(page, [])
    )


def test_rejects_equivalence_class_with_inconsistent_order(table):
    fragments = ["<blockquote>Said once.</blockquote>", "<pre>Shown once.</pre>"]
    suffixes = ["", *["".join(fragments), "".join(reversed(fragments))] * 3]
    pages_df = table(
        PAGE_SCHEMA,
        *[
            (n, "http://example.org/", f"<p>{random_text(n, 9)}</p>{suffix}")
            for n, suffix in enumerate(suffixes)
        ],
    )
    assert all(
        "Said once." in text
        for (text,) in collect_sorted_tuples(
            extract_main_text(pages_df).filter("page_id > 0"), "text"
        )
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(table):
    rows = [
        (
            n,
            "http://example.org/",
            f"<nav>{n}</nav><article><h1>Title</h1><p>Body.</article>",
        )
        for n in range(6)
    ]
    assert (
        collect_sorted_tuples(extract_main_text(table(PAGE_SCHEMA, *rows)), "text")
        == [("Title\nBody.",)] * 6
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;amp;\n b&#33; <b>c</b>d&nbsp;e<br>f<p>g < h",
            "a &amp; b! cd e\nf\ng < h",
        ),
        (
            "<title>t</title><script>s='</p><p>x'</script><style>p{}</style><!-- <p>c --><P a='>'>kept",
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><aside>a</aside><p>kept</p><form>f</form><footer>f</footer>",
            "kept",
        ),
        (
            "<div id=cookieBar>c</div><div class='x ad-slot'>a</div><p hidden>h<p>kept<ul class=comments><li>c",
            "kept",
        ),
        (
            "<p>one <span class=ad><span>buy</span> now</span>two<button>press</button>",
            "one two",
        ),
        (
            "<div>x</div><article><header><h1>Title</h1></header><ul><li>a<li>b</ul><footer>f</article>",
            "Title\na\nb",
        ),
        (
            "<form><div class=with-sidebar><main><p>kept</p></main><div>a longer remark</div></div></form>",
            "kept",
        ),
        ("<div><a href=/>Home</a> | <a href=/a>About</a></div><p>kept", "kept"),
        ("<article></article><footer>f</footer>", ""),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", "deep �"),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_text_without_template(markup, text):
    assert extract_page_text(Page(markup), []) == text


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &x",
                "<p>",
                "</p>",
                "<div",
                "</div>",
                "</body>",
                "<td>",
                "<!--",
                "<svg>",
            ]
        )
    )
)
def test_handles_malformed_markup(fragments):
    text = extract_page_text(Page("".join(fragments)), [])
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows_and_empty_input(table):
    long_text = random_text(1, 50_000)
    cases = [
        (1, "http://example.org/", None, ""),
        (2, "http://example.org/", "", ""),
        *[(3, "http://example.org/", "<p>twice", "twice")] * 5,
        (None, None, "<p>no host", "no host"),
        (5, "not a URL", f"<p>{long_text}", long_text),
    ]
    pages_df = with_conflicting_columns(
        table(PAGE_SCHEMA, *[case[:3] for case in cases])
    )
    assert collect_sorted_tuples(extract_main_text(pages_df)) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(table(PAGE_SCHEMA)).count() == 0
