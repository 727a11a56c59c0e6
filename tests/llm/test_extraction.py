"""Test main-text extraction on synthetic sites with known article content."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.extraction import extract_main_text
from reelmart.llm.wrappers import (
    SubtreeShape,
    WrapperNode,
    extract_main_texts,
    match_children,
)
from reelmart.session import create_local_df
from tests.llm.corpus import to_multiset, generate_prose, with_conflicting_columns

MARKUP_PARTS = "< </ > p div li a nav svg / = ' & ; x <!-- -->".split()


def make_blocks(n: int) -> list[str]:
    return [
        " ".join(generate_prose(100 * n + i, 25 if i else 4).split())
        for i in range(2 + n % 4)
    ]


def article(n: int) -> str:
    title, *paragraphs = make_blocks(n)
    return f"<h1>{title}</h1>" + "".join(f"<p>{text}" for text in paragraphs)


def make_page_without_hints(n: int, site: str = "one") -> str:
    """Build a page with no tags or attributes that identify its boilerplate."""
    offer = f"<section>Offer of the week at {site}</section>" * (n % 2)
    return (
        f"<div>Welcome to {site}, the home of fine made-up prose</div>{offer}"
        f"<div><div>{article(n)}</div><div><a href=/{n}>Read {generate_prose(-n, 5)}</a></div></div>"
        f"<div>All rights reserved by {site}</div>"
    )


def test_tree_matching_preserves_order_and_prefers_larger_subtrees():
    subtree = WrapperNode("div", [WrapperNode("h1"), WrapperNode("p")])
    leaf = WrapperNode("div")
    shape = SubtreeShape(
        "div", (SubtreeShape("h1"), SubtreeShape("ul"), SubtreeShape("p"))
    )
    assert match_children(
        [WrapperNode("nav"), leaf, subtree], [shape, SubtreeShape("nav")]
    ) == (3, [(shape, subtree)])


def test_tree_matching_pairs_siblings_at_any_distance():
    nodes = [WrapperNode(f"div {n}") for n in range(5000)]
    shapes = [SubtreeShape(node.label) for node in nodes[100:]]
    n_matched, pairs = match_children(nodes, shapes)
    assert n_matched == 4900 and dict(pairs) == dict(
        zip(shapes, nodes[100:], strict=True)
    )
    subtree = WrapperNode("div", [WrapperNode("p")])
    shape = SubtreeShape("div", (SubtreeShape("p"),))
    assert match_children([*(WrapperNode("div") for _ in range(99)), subtree], [shape])[
        1
    ] == [(shape, subtree)]


def test_detects_template_after_hundreds_of_sibling_nodes():
    def make_slugs(n: int) -> list[str]:
        return [f"{'a' * (n + 1)}-{letter}" for letter in "bcdefghijklmnopqrstu"]

    def make_page(n: int) -> str:
        headings = "".join(f"<h2 id={slug}>{slug}</h2>" for slug in make_slugs(n))
        return f"<article>{article(n)}{headings}<div class=cta>Join our club</div></article>"

    expected = [" ".join(make_blocks(n) + make_slugs(n)) for n in range(32)]
    assert extract_main_texts([make_page(n) for n in range(32)]) == expected


def test_learns_template_without_markup_hints():
    assert extract_main_texts([make_page_without_hints(n) for n in range(6)]) == [
        " ".join(make_blocks(n)) for n in range(6)
    ]
    assert "Welcome" in extract_main_texts([make_page_without_hints(0)])[0]


def test_removes_tagged_boilerplate_even_when_content_varies():
    def make_page(n: int) -> str:
        noise = generate_prose(-n, 30)
        return (
            f"<title>{noise}</title><body class=has-sidebar><form><header>{noise}</header>"
            f"<nav>{noise}</nav><div id=cookie-notice>{noise}</div><article>{article(n)}"
            f"<div class='ad slot'>{noise}</div><p>Sign up for our letter</p>"
            f"<span hidden>{noise}</span><script>x = '</p>{noise}'</script><!-- <p>{noise} -->"
            f"<section id=comments><article>{noise}</article></section></article>"
            f"<aside>{noise}</aside><div>{noise}</div><footer>{noise}</footer></form>"
        )

    assert extract_main_texts([make_page(n) for n in range(6)]) == [
        " ".join(make_blocks(n)) for n in range(6)
    ]


@pytest.mark.parametrize("tag", ["main", "div"])
@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_teaser_does_not_replace_main_content(tag, heading):
    def make_page(n: int, teaser: str) -> str:
        card = f"<article class=card><{heading}>{teaser}</{heading}></article>"
        return f"<{tag}>{article(n)}</{tag}>{card}"

    bodies = [" ".join(make_blocks(n)) for n in range(6)]
    assert (
        extract_main_texts([make_page(n, "Pick of the week") for n in range(6)])
        == bodies
    )
    assert extract_main_texts([make_page(0, "Pick of the week")])[0].startswith(
        bodies[0]
    )
    for n_words in (8, 300):
        actual = extract_main_texts(
            [make_page(n, generate_prose(-n - 1, n_words)) for n in range(6)]
        )
        assert all(map(str.startswith, actual, bodies))


def test_preserves_duplicate_articles_with_varying_boilerplate():
    pages = [
        f"<article>{article(3)}</article><div>{generate_prose(-n, 70)}</div>"
        for n in range(7)
    ]
    assert extract_main_texts(pages) == [" ".join(make_blocks(3))] * 7


@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_duplicate_articles_and_shared_lines(tag):
    def extract_texts(bodies: list[str]) -> list[str]:
        return extract_main_texts(
            [f"<nav>Home</nav><{tag}>{body}</{tag}>" for body in bodies]
        )

    full_text = " ".join(make_blocks(3))
    assert extract_texts([article(3)] * 7) == [full_text] * 7
    edited_bodies = [f"{article(3)}<p>edit {n}" for n in range(7)]
    assert extract_texts(edited_bodies) == [f"{full_text} edit {n}" for n in range(7)]
    shared_line_bodies = [f"{article(n)}<p>A common saying." for n in range(3)]
    assert extract_texts(shared_line_bodies) == [
        " ".join([*make_blocks(n), "A common saying."]) for n in range(3)
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<P>a&amp;b &lt;i&gt; &#233;&#x1F3AC; &amp;amp;</P>", "a&b <i> é🎬 &amp;"),
        ("<p>un<b>bro</b>ken<br>line\n\t two<p><b>open", "unbroken line two open"),
        ("<p title='a > b'>1 < 2 <3", "1 < 2 <3"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f", "a b c d e f"),
        (
            "<p>see <a href=x>this</a> for more</p></div></p>end<p",
            "see this for more end",
        ),
        ("<div>" * 5000 + "deep" + "</div>" * 5000 + "after", "deep after"),
        ("<p>kept<script>never closed", "kept"),
        (
            "<div id=sidebar-wrap><article class=comments-open><h1><a href=/>A</a></h1>b",
            "A b",
        ),
    ],
    ids=range(8),
)
def test_html_parsing_matches_browser_behavior(page, text):
    assert extract_main_texts([page]) == [text]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(MARKUP_PARTS))))
def test_parser_handles_malformed_html(pages):
    assert len(extract_main_texts(["".join(parts) for parts in pages])) == len(pages)


def test_extracts_text_for_every_row_including_large_hosts(spark):
    long_text = " ".join(generate_prose(1, 200_000).split())
    rows = [
        (n, f"https://One.example/{n}", make_page_without_hints(n)) for n in range(150)
    ]
    rows += [
        (n, f"two.example:80/{n}?a=b", make_page_without_hints(n, "two"))
        for n in range(150, 156)
    ]
    expected = [(n, url, " ".join(make_blocks(n))) for n, url, _ in rows]
    edge_cases = [
        ((None, None, "<p>Same"), "Same"),
        ((900, None, "<p>Same<p>other"), "Same other"),
        ((901, "http://one.example", None), ""),
        ((902, "::", ""), ""),
        ((903, "http://long.example", f"<p>{long_text}"), long_text),
        (rows[0], expected[0][2]),
    ]
    rows += [row for row, _ in edge_cases]
    pages = create_local_df(spark, rows, "page_id long, url string, html string")
    result_df = extract_main_text(with_conflicting_columns(pages))
    assert to_multiset(result_df) == to_multiset(
        expected + [(*row[:2], text) for row, text in edge_cases]
    )
