"""Boilerplate removal tests. All sites and pages are synthetic."""

import time

import pytest

from tests.llm.corpus import generate_prose
from tests.support import assert_rows_equal, create_df
from tillsight.llm.page_outline import Outline
from tillsight.llm.site_templates import extract_main_text, find_templates

PAGES_SCHEMA = "page_id long, url string, html string"


def make_article(page_id: int) -> list[str]:
    return [f"Title {page_id}", *generate_prose(page_id, 60).split("\n")]


def make_unmarked_page(page_id: int, blocks: list[str]) -> str:
    """Build a page without semantic markup, so its template is detectable only by repetition across pages."""
    body = "".join(f"<p>{block}" for block in blocks)
    return (
        f'<div class="c{page_id}"><div>The Daily Example</div><ul><li>World<li>Sport</ul></div>'
        f"<div>{body}<div>Tell your friends about this story.</div></div><div>Printed on recycled pixels.</div>"
    )


def extract_texts(spark, rows: list[tuple]) -> dict:
    return dict(
        extract_main_text(create_df(spark, PAGES_SCHEMA, rows).repartition(3))
        .select("page_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t word<p>next<br>line", ["a bold word", "next", "line"]),
        (
            "<P>&lt;b&gt; &amp;amp; &#x1F600;&nbsp;&bogus;</P>",
            ["<b> &amp; \N{GRINNING FACE} &bogus;"],
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><title>no</title>yes',
            ["yes"],
        ),
        (
            "<p title='a > b' hidden>no</p><p style=\"display: none\">no<p>1 < 2 > 0",
            ["1 < 2 > 0"],
        ),
        (
            "</div><table><tr><td>a<td>b<tr><td>c</table>d<svg/>e<button>no</button>",
            ["a", "b", "c", "de"],
        ),
        ("<p>kept<script>never closed<p>no", ["kept"]),
        ('<p>kept<a href="never closed', ["kept"]),
    ],
)
def test_blocks_match_visible_text(html, blocks):
    assert Outline(html).blocks == blocks


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<", '<a b="', "<!--", "</b>", "<script>", "<span hidden>", "&#"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start = time.process_time()
    Outline(piece * 100_000)
    assert time.process_time() - start < 10


def test_boilerplate_removal_is_scoped_to_host(spark, as_if_large):
    rows = [
        (n, f"https://News.example:8{n}/{n}", make_unmarked_page(n, make_article(n)))
        for n in range(8)
    ]
    rows.append(
        (
            8,
            "https://other.example/",
            "<div>Printed on recycled pixels.</div><p>Is a slogan.",
        )
    )
    expected = {page_id: "\n".join(make_article(page_id)) for page_id in range(8)}
    assert extract_texts(spark, rows) == expected | {
        8: "Printed on recycled pixels.\nIs a slogan."
    }


def test_supports_multiple_templates_per_host(spark):
    rows = [
        (n, "http://news.example", f"<div>Section {n % 3}</div><p>Story {n}.")
        for n in range(12)
    ]
    assert extract_texts(spark, rows) == {
        page_id: f"Story {page_id}." for page_id in range(12)
    }


def test_removes_per_section_templates_on_large_host(spark, as_if_large):
    def make_page(page_id: int) -> str:
        return f"<div>Section {page_id % 5}</div><p>Story {page_id}.<p>Write to desk {page_id % 5}."

    rows = [
        (n, "http://news.example", make_page(n) + "<p>A quote." * (n < 99))
        for n in range(500)
    ]
    rows += [
        (500, "http://news.example", f"<article>{make_page(500)}</article>"),
        (505, "http://other.example", make_page(505)),
    ]
    rows += [
        (600, "http://news.example", None),
        (601, "http://news.example", "<div>Section 1</div>"),
    ]
    expected = {n: f"Story {n}." + "\nA quote." * (n < 99) for n in range(500)}
    unchanged = {n: f"Section 0\nStory {n}.\nWrite to desk 0." for n in (500, 505)}
    assert extract_texts(spark, rows) == expected | unchanged | {
        600: "",
        601: "Section 1",
    }


def test_duplicate_articles_and_shared_quotes_are_not_boilerplate(spark):
    articles = [make_article(0)] * 30 + [
        make_article(n) + ["A famous quote."] * (n < 4) for n in range(1, 10)
    ]
    rows = [
        (n, f"//news.example/{n}", make_unmarked_page(n, blocks))
        for n, blocks in enumerate(articles)
    ]
    assert extract_texts(spark, rows) == {
        page_id: "\n".join(blocks) for page_id, blocks in enumerate(articles)
    }


def test_removes_only_high_frequency_lines_inside_article_element(spark):
    def make_page_row(page_id: int, host: str) -> tuple:
        return (
            page_id,
            f"http://{host}/{page_id}",
            f"<article><p>Story {page_id}.<p>Thanks for reading.</article>",
        )

    actual = extract_texts(
        spark,
        [
            make_page_row(page_id, "small" if page_id < 4 else "large")
            for page_id in range(30)
        ],
    )
    assert actual == {
        n: f"Story {n}." + "\nThanks for reading." * (n < 4) for n in range(30)
    }


def test_removes_boilerplate_from_single_page_using_markup(spark):
    page_template = (
        '<header>Site</header><nav><a href="/">Home</a></nav><div id="cookieNotice">We use cookies.</div>{}'
        '<aside><article>Teaser</article></aside><section class="comments"><article>First!</article></section>'
        "<form>Your name<input></form><footer>Small print</footer>"
    )
    article = f'<h1>Title</h1><p>{"Long text. " * 20}<span class="ad">Buy!</span></p><div class="ad-slot">Buy!</div>'
    layouts = [
        page_template.format(f"<article>{article}</article><p>Elsewhere</p>"),
        page_template.format(
            f'<div>{article}</div><div><a href="/a">One link</a> <a href="/b">Another</a></div>'
        ),
        f'<form><div class="has-sidebar">{page_template.format(f"<main>{article}</main>")}</div></form>',
        page_template.format(
            f"<div>An offer.</div><div>{article}</div><div><div>Jo: nice.</div><div>Al: no.</div></div>"
        ),
        f'<article class="has-comments">{article}<article>A reply.</article></article><article>Next story</article>',
        "<header><h1>Site</h1></header><article><header>"
        + article.replace("</h1>", "</h1></header>"),
        f'<div>{article}</div><div id="comments"><article>{"A long reply. " * 90}</article></div>',
        f"<div><article>A teaser</article><article>Another</article></div>{article}",
        f'<header><h1>Site</h1></header><div class="with-sidebar"><article>{article.replace("h1", "h2")}</div>',
    ]
    actual = extract_texts(
        spark, [(n, f"http://host{n}/", html) for n, html in enumerate(layouts)]
    )
    assert actual == dict.fromkeys(
        range(len(layouts)), "Title\n" + " ".join(["Long text."] * 20)
    )


def test_handles_edge_case_pages(spark):
    rows = [
        (1, None, "<p>a"),
        (2, "no host", None),
        (None, "http://h/", ""),
        *[(3, "http://h/", "b " * 500_000)] * 4,
    ]
    expected = [(1, "a"), (2, ""), (None, ""), *[(3, " ".join("b" * 500_000))] * 4]
    assert_rows_equal(
        extract_main_text(create_df(spark, PAGES_SCHEMA, rows)).select(
            "page_id", "text"
        ),
        expected,
    )


def test_templates_from_previous_crawl_apply_to_new_page(spark):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (n, "http://news.example", make_unmarked_page(n, make_article(n)))
            for n in range(6)
        ],
    )
    extracted_df = extract_main_text(
        pages_df.filter("page_id = 5"), find_templates(pages_df.filter("page_id < 5"))
    )
    assert extracted_df.first().text == "\n".join(make_article(5))
