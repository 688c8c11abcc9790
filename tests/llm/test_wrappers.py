"""Tests for main-text extraction on synthetic sites with known article text."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelane.llm.dom import parse
from farelane.llm.tree_matching import match_shapes, compute_shape, assign_slots
from farelane.llm.wrappers import extract_main_text
from tests.llm.corpus import collect_in_input_order, generate_text, table

PAGES_SCHEMA = "url string, html string, text string"


def make_plain_div_page(rng: random.Random, page_id: int) -> tuple:
    """Build a page of plain divs whose boilerplate is only detectable by comparing pages."""
    title, *paragraphs = [
        generate_text(rng, num_words) for num_words in [4, *[30] * rng.randint(1, 5)]
    ]
    html = f"""
        <div class="a">Welcome to the town paper</div>
        {"<div class='flash'>Storm warning</div>" if page_id % 3 == 0 else ""}
        <h1>{title}</h1>
        <div class="b">
          <div class="c">{"".join(f"<p>{paragraph}" for paragraph in paragraphs)}<p>Thanks for reading</p></div>
          <div class="d">{generate_text(rng, 8)}</div>
        </div>
        <div class="e">{"All rights reserved. " * 100}</div>"""
    return (
        f"https://Paper.example:8080/{page_id}",
        html,
        "\n".join([title, *paragraphs]),
    )


def make_marked_boilerplate_page(rng: random.Random, url: str | None) -> tuple:
    """Build a page whose boilerplate varies as much as its article but has semantic markup."""
    title, body, *noise = [generate_text(rng, 12) for _ in range(8)]
    html = f"""<!DOCTYPE html><title>{title}</title><script>write("</p>{noise[0]}")</script>
        <header>{noise[1]}</header><div class="top-ad">{noise[2]}</div>
        <article><header><h1>{title}</h1></header><p><b>{body}<br><form>{noise[3]}</form>
        <section id="comments"><p>{noise[4]}</section></article><footer>{noise[5]}"""
    return url, html, f"{title}\n{body}"


def test_extracts_articles_from_all_host_types(spark, as_if_large):
    rng = random.Random(3)
    long_text = generate_text(rng, 400_000)
    pages = [
        *(make_plain_div_page(rng, page_id) for page_id in range(12)),
        *(
            make_marked_boilerplate_page(rng, f"http://blog.example/{page_id}?x=1")
            for page_id in range(6)
        ),
        *[make_marked_boilerplate_page(rng, "https://mirror.example/same")] * 8,
        *(
            make_marked_boilerplate_page(rng, url)
            for url in ("https://single.example", None, "", "not a url")
        ),
        ("https://odd.example/1", None, ""),
        ("https://odd.example/2", "", ""),
        ("https://odd.example/3", "bare text", "bare text"),
        ("https://deep.example", "<div>" * 5_000 + "deep", "deep"),
        ("https://long.example", f"<p>{long_text}", long_text),
        (None, None, ""),
    ]
    extracted = collect_in_input_order(
        extract_main_text(
            table(spark, [(*page[:2], "old") for page in pages], PAGES_SCHEMA)
        )
    )
    assert [row.text for row in extracted] == [text for _, _, text in pages]


def test_extracts_article_after_many_boilerplate_nodes(spark):
    rng = random.Random(4)
    prefixes_by_host = {
        "menu": f"<nav>{'<div>Section</div>' * 500}</nav>",
        "index": f"<div class='index'>{'<div>Section</div>' * 3_000}</div>",
    }
    pages = [
        (f"https://{host}.example/{page_id}", prefix + html, text)
        for host, prefix in prefixes_by_host.items()
        for page_id in range(6)
        for _, html, text in [make_plain_div_page(rng, page_id)]
    ]
    extracted = collect_in_input_order(
        extract_main_text(
            table(spark, [(*page[:2], "old") for page in pages], PAGES_SCHEMA)
        )
    )
    assert sum(row.text == text for row, (_, _, text) in zip(extracted, pages)) == len(
        pages
    )


def test_compute_shape_collapses_subtrees_without_text_to_leaves():
    root, _ = parse(
        "<nav><ul><li>Home</ul></nav><div><div></div></div><div><p>text</div>"
    )
    assert compute_shape(root, {}) == (
        "body",
        (("nav", ()), ("div", ()), ("div", (("p", ()),))),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_in_input_order(extract_main_text(table(spark, [], PAGES_SCHEMA))) == []
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x41;\n  c</p>", ["a &lt; b A c"]),
        ("<P>in<B>line</b> 1 < 2<!-- <p>no --><p>next", ["inline 1 < 2", "next"]),
        ("<a title='a > b'>link</a><style>p {}</style><div hidden>no</div>", ["link"]),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c",
            ["one", "two", "a", "b", "c"],
        ),
        ("one<br>two</div></p><script>never closed", ["one", "two"]),
        ('<div class="has-sidebar">kept</div><div class="sidebar">no</div>', ["kept"]),
        ("<p>&#" + "9" * 5_000 + ";<a href=", ["�"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [block.text for block in parse(markup)[1]] == blocks


def test_match_shapes_preserves_order_and_prefers_larger_subtree():
    leaf = ("p", ())
    branch = ("div", (("p", ()), ("ul", ())))
    page = ("body", (leaf, ("div", ()), branch))
    template = ("body", (branch, leaf))
    assert match_shapes(page, template) == {
        (): (),
        (2,): (0,),
        (2, 0): (0, 0),
        (2, 1): (0, 1),
    }


TAGS = ["p", "div", "li", "td", "tr", "a", "b", "article", "nav", "script"]


@given(
    st.lists(
        st.sampled_from(
            [*(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")), "x", "<"]
        )
    )
)
def test_arbitrary_markup_aligns_with_its_own_shape(tokens):
    root, blocks = parse("".join(tokens) * 20)
    slots = assign_slots(root, compute_shape(root, {}))
    assert all(set(slots[block.node]) <= set("/0123456789") for block in blocks)
