"""Pages made up for the tests, with the text that a reader would call the article."""

import time

import pytest

from memberflow.llm import html_extraction
from memberflow.llm.html_extraction import extract_pages, extract_text

WORDS = "A paragraph of running text that goes on for a while, as articles do. "
MENU = "<nav><ul>" + "".join(f'<li><a href="/{i}">Menu {i}</a></li>' for i in range(9)) + "</ul></nav>"


def page(article, before="", after=""):
    return (f"<!DOCTYPE html><html><head><title>Title</title><style>p{{margin:0}}</style><script>var t='</p>';</script></head>"
            f"<body>{MENU}{before}{article}{after}<footer>&copy; Footer text that is long enough to look like an article.</footer></body></html>")


def test_keeps_the_whole_article_only():
    html = page("<article><h1>Head &amp; line</h1><p><b>Bold<br>Next &lt;\n\n  line&nbsp;x</b>tail<p>Yes.<p>" + WORDS * 5 + "</p><p>No.</p></article>",
                '<header>Site</header><div class="ad">' + WORDS * 3 + "</div>",
                '<div id="comments"><p>' + WORDS * 9 + "</p></div><aside>" + WORDS + "</aside><form>Send<input></form>")
    assert extract_text(html) == "Head & line Bold Next < line xtail Yes. " + (WORDS * 5).strip() + " No."


def test_short_article_beside_long_advert():
    assert extract_text(page("<article><h1>Von.</h1><p><b>Von.<br></article>", '<div class="ad">' + WORDS * 3 + "</div>")) == "Von. Von."


def test_finds_the_region_without_article_element():
    body = "<div id='story'><h2>Head</h2>" + f"<p>{WORDS * 3}</p><p>Short.</p>" * 4 + "</div>"
    links = "<div>" + "".join(f"<a href='/{i}'>More {i}</a> " for i in range(20)) + "</div>"
    assert extract_text(page(body, links, links)) == "Head " + " ".join([(WORDS * 3).strip(), "Short."] * 4)


def test_keeps_what_stands_around_the_longest_block():
    long = (WORDS * 30).strip()
    for block in (f'<div class="content"><p>{long}</p></div>', f"<table><tr><td>{long}</td></tr></table>", f"<ul><li>{long}</ul>",
                  f"<blockquote>{long}</blockquote>"):
        inner = f"<h1>Title</h1><p>Lead</p>{block}<p>End</p>"
        for kind in ("article", "main", "div", "section"):
            assert extract_text(page(f"<{kind}>{inner}</{kind}>")) == f"Title Lead {long} End", (kind, block)
    assert extract_text(page(f"<main><h1>Title</h1><article>{long}</article></main>")) == f"Title {long}"
    # Without an element around the article, only links and marked elements are left out.
    links = "<ul>" + "".join(f"<li><a href='/{i}'>More {i}</a>" for i in range(5)) + "</ul>"
    html = page(f"<h1>Title</h1><div>{long}</div><div class='share'>Share</div><p>By <a href='/jo'>Jo Example</a></p>", links, links)
    assert extract_text(html) == f"Title {long} By Jo Example"


def test_names_only_decide_about_smaller_parts():
    long = (WORDS * 9).strip()
    text = f"<h1>Title</h1><p>{long}</p><div class='share-buttons'>Share</div>"
    for start, end in (("<div class='layout has-sidebar'>", "</div>"), ("<div class='sidebar'><div class='widget'>", "</div></div>"),
                       ("<main class='no-sidebar'>", "</main>"), ("<main class='sidebar'>", "</main>"), ("<article class='promo'>", "</article>"),
                       ("<main><div class='menu'><article>", "</article></div></main>"), ("<article><div id='banner'>", "</div></article>")):
        assert extract_text(page(start + text + end)) == f"Title {long}", start
    parts = "<section id='social-history'>Past.</section><section id='history-of-advertising'>Adverts.</section>"
    assert extract_text(page(f"<article><p>{long}</p>{parts}</article>")) == f"{long} Past. Adverts."
    # Comments may be longer than what they are about.
    comments = f"<div id='comments'><article class='comment-body'>{long * 2}</article></div>"
    for kind in ("article", "main", "div"):
        assert extract_text(page(f"<{kind}><p>{long}</p></{kind}>", after=comments)) == long, kind
    assert extract_text("<div class='comments'>Only this.</div>") == "Only this."


def test_odd_pages(spark):
    assert extract_text("just text") == "just text"
    assert extract_text("<article><p>cut off <b>here") == "cut off here"
    assert extract_text('<div class="ad">open<article>text</article>') == "text"
    long = extract_text("<article>" + f"<p>{WORDS}" * 20_000)
    assert long == " ".join([WORDS.strip()] * 20_000)
    assert extract_text("<div>" * 3000 + "deep") == "deep"
    rows = [(1, None, None, 0), (2, "u", "", 0), (2, "u", "", 0), (3, "u", "<p>é😀</p>", 0), (4, "u", "<nav>x</nav>", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    assert [tuple(r) for r in extract_pages(pages).collect()] == [
        (1, None, "", 0), (2, "u", "", 0), (2, "u", "", 0), (3, "u", "é😀", 2), (4, "u", "", 0)]
    assert extract_pages(pages.limit(0)).collect() == []


SENTENCE = "The harbour was rebuilt after the storm, and ships have called there every week since then. "

# Made-up pages without article or main elements or telling names, and their article text.
PLAIN_PAGES = [
    ("<div><span>Home</span><br><span>Prices</span><br><span>Contact</span></div><div><h1>Harbour</h1>"
     f"<p>{SENTENCE * 3}</p><p>Yes.</p><p>{SENTENCE * 2}</p></div><div><b>Call</b> <i>us</i><br><b>Mon</b> <i>8-5</i></div>",
     f"Harbour {SENTENCE * 3}Yes. {SENTENCE * 2}".strip()),
    (f"<table><tr><td><b>News</b><br><b>Maps</b><br><b>Shop</b><td><p>{SENTENCE * 4}<p>{SENTENCE}</table>",
     (SENTENCE * 5).strip()),
]


@pytest.mark.parametrize("html,text", PLAIN_PAGES)
def test_density_finds_the_article_of_plain_pages(html, text, monkeypatch):
    assert extract_text(html) == text
    monkeypatch.setattr(html_extraction, "_threshold", lambda ratios: -1.0)
    assert extract_text(html) != text


def test_open_cells_end_with_the_next_one():
    assert extract_text('<table><tr><td class="ad">Buy<td>Row one value<tr><td>Row two</table>') == "Row one value Row two"
    page = f'<table><tr><td class="sidebar">Side links<td><h1>Title</h1><p>{SENTENCE}</table>'
    assert extract_text(page) == f"Title {SENTENCE}".strip()
    nested = f'<table><tr><td>{SENTENCE}<table><tr><td class="ad">Buy</table>{SENTENCE}<td>End of it</table>'
    assert extract_text(nested) == f"{SENTENCE}{SENTENCE}End of it"


def test_time_is_linear_in_open_elements():
    start = time.process_time()
    assert len(extract_text("<table>" + "<tr><td>cell<td>more" * 50_000)) == 50_000 * 10 - 1
    assert len(extract_text("<article><div>part</section>" * 50_000)) > 0
    assert time.process_time() - start < 60
