"""Tests for main-text extraction on synthetic pages, with and without semantic markup."""

import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callsift.llm import queries
from callsift.llm.dom import parse
from callsift.llm.main_text import composite_density, extract, main_text
from tests.llm.corpora import VERY_LONG_TEXT, generate_text
from tests.support import dataset_path, collect_sorted_tuples

PARAGRAPHS = [generate_text(60, seed) for seed in range(6)]
TEXT = " ".join(PARAGRAPHS)
NOISE = generate_text(25, 1, "or")
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">link {n}</a>' for n in range(8)) + "</ul>"
)


def blocks(paragraphs: list[str]) -> str:
    return "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)


BODY_HTML = blocks(PARAGRAPHS)
LAYOUTS = {
    "no hints": f"<div>{MENU_HTML}</div><div>{NOISE}</div><div>{BODY_HTML}</div><div>{NOISE}{MENU_HTML}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td>{NOISE}<tr><td>{MENU_HTML}</table>",
    "two regions": (
        f"<div>{blocks(PARAGRAPHS[:3])}</div><div>{MENU_HTML}{NOISE}</div>"
        f"<div>{blocks(PARAGRAPHS[3:])}</div><div>{MENU_HTML}</div>"
    ),
    "longer comments": (
        f"<div>{BODY_HTML}</div><section id='readerComments'>"
        + f"<article>{blocks([NOISE] * 30)}</article>" * 3
    ),
    "furniture inside": (
        f"<article>{blocks(PARAGRAPHS[:2])}<div class='ad-slot'>{NOISE}</div>{MENU_HTML}"
        f"<p hidden>{NOISE}</p><span class=promo>{NOISE}</span><button><div>Buy</div></button>"
        f"{blocks(PARAGRAPHS[2:])}<form>{NOISE}</form><aside>{NOISE}</aside></article>"
    ),
    "unmarked comments": f"<main>{BODY_HTML}</main><div class=x1>{blocks([NOISE] * 30)}</div>",
    "short last part": (
        f"{MENU_HTML}<div class=part>{blocks(PARAGRAPHS[:5])}</div><div class=x2>{NOISE}</div>"
        f"<div class=part>{blocks(PARAGRAPHS[5:])}</div>"
    ),
    "wrapped": f"<form><div class='left-sidebar'><nav>{MENU_HTML}</nav><main>{BODY_HTML}</main></div></form>",
    "main with a layout class": f"{MENU_HTML}<main class=sidebar-left>{BODY_HTML}</main><p>{NOISE}",
    "main by role": (
        f"<div class=menu-open><div role=main>{BODY_HTML}</div><div>{blocks([NOISE] * 30)}</div></div>"
    ),
    "hidden second main": f"<main hidden>{blocks([NOISE] * 30)}</main><main>{BODY_HTML}</main>",
    "descriptive class": f"<div class='post has-comments tag-social'>{BODY_HTML}</div>{MENU_HTML}",
    "unclosed": f"<title>t</title><nav>{MENU_HTML}</nav><div><p><b>"
    + "<br><p>".join(PARAGRAPHS),
    "furniture by role": (
        f"<article>{BODY_HTML}<div role=search>{NOISE}</div><div role=alertdialog>{NOISE}</div>"
        f"<section id=social-share>{NOISE}</section><section id=reader-comments>{NOISE}</section>"
        f"<h2 id=comments>Comments</h2><noframes>{NOISE}</noframes></article>"
    ),
    "cut off in a tag": f"<article>{BODY_HTML}<a href='/next",
    "cut off in a comment": f"<article>{BODY_HTML}<!-- <p>{NOISE}",
    "only breaks": f"{MENU_HTML}<div>{'<br><br>'.join(PARAGRAPHS)}</div><footer>{NOISE}</footer>",
}


@pytest.mark.parametrize("page", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_only_article_text(page):
    assert extract(page) == TEXT


def test_keeps_article_headline_and_short_sections():
    page = f"""<header>Site</header><article><header><h1>Title</h1></header>
        <section>{BODY_HTML}</section><section><h2>End</h2><ul><li>one<li>two</ul></section></article>
        <div>{NOISE}</div>"""
    assert extract(page) == f"Title {TEXT} End one two"


@pytest.mark.parametrize(
    ("part", "text"),
    [
        (
            "<section id=side-effects><h2>Side effects</h2><p>few</section>",
            "Side effects few",
        ),
        ("<h2 id=related-work>Related work</h2>", "Related work"),
        ("<pre>x = 1 <span class=comment># why</span></pre>", "x = 1 # why"),
        ("<table><tr class=header><th>Name<tr><td>x</table>", "Name x"),
        ("<p>un<tool-tip>bro</tool-tip>ken", "unbroken"),
    ],
)
def test_article_content_is_not_classified_as_boilerplate(part, text):
    assert (
        extract(f"{MENU_HTML}<article>{BODY_HTML}{part}</article>") == f"{TEXT} {text}"
    )


@pytest.mark.parametrize(
    "opening",
    [
        "<main><header><h1>Title</h1>lead</header>",
        f"<main><h1>Title</h1>{MENU_HTML}<div class=ad>{NOISE}</div><p>lead</p>",
        "<div><div class=entry-header><h1>Title</h1>lead</div>",
    ],
    ids=["header of main", "lead in main", "header of an entry"],
)
def test_keeps_headline_and_lead(opening):
    assert (
        extract(f"<header><h1>Site</h1></header>{opening}<div>{BODY_HTML}")
        == f"Title lead {TEXT}"
    )


@pytest.mark.parametrize(
    "wrapper", ["div class=sidebar-right", "article class=comments-open"]
)
def test_keeps_text_in_wrapper_with_boilerplate_class(wrapper):
    page = f"""<div class=header><h1>Site</h1></div><{wrapper}><h1>Title</h1><div>{BODY_HTML}</div>
        <div class=sidebar>{NOISE}</div>"""
    assert extract(page) == f"Title {TEXT}"


def test_decodes_entities_once_and_joins_blocks():
    page = """<style>p{}</style><script>x = "</p>";</script><div><p>a &amp;amp; &#233;&lt;b&gt;
        <!-- no --> un<b>bro</b>ken <a href=x>link</a>, 1 < 2</p><p>next&nbsp; one</div>"""
    assert extract(page) == "a &amp; é<b> unbroken link, 1 < 2 next one"


def test_composite_density_matches_manual_calculation():
    _, block, *_ = parse(f"<div><p>{'x' * 90}</p><a href=y>{'y' * 10}</a></div>")
    assert (block.chars, block.tags, block.link_chars, block.link_tags) == (
        100,
        3,
        10,
        1,
    )
    base = math.log(100 / 90 * 10 + 0.2 * 100 + math.e)
    assert composite_density(block, 0.2) == pytest.approx(
        100 / 3 * math.log(10 * 3, base)
    )


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <b> </b> <li> <td> <tr> <svg> <nav> <![ <!-- < & x".split()
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, "<a href>", "</a>", "<i hidden>", "&#99999999999;"]
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    text = extract("".join(fragments))
    assert text == " ".join(text.split())


def test_edge_case_pages(frame):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        ("no markup", "no markup"),
        ("no markup", "no markup"),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        (f"<p>{VERY_LONG_TEXT}", VERY_LONG_TEXT),
    ]
    pages = frame(
        [(n, *case) for n, case in enumerate(cases)], "n int, html string, text string"
    )
    assert collect_sorted_tuples(
        pages.withColumn("text", main_text()), "n", "text"
    ) == collect_sorted_tuples(pages, "n", "text")
    assert pages.limit(0).select(main_text()).isEmpty()


def test_query_extracts_full_text_of_every_article(spark):
    expected = []
    for page in pq.read_table(f"{dataset_path('sf0.01')}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(
        queries.page_texts(spark, dataset_path("sf0.01"))
    ) == sorted(expected)
