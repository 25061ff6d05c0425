"""Main text of web pages, by the text-to-tag ratio of their lines.

Parser events cut a page into lines at block elements.  Lines of running text
hold many characters per tag, menus and link lists few.  The ratios are
smoothed with a Gaussian so that a short sentence between paragraphs keeps
their company, and a threshold between the two clusters of ratios picks the
dense lines.  The innermost element that holds nearly all of them leads to the
article: the whole article or main element around it or, without one, the page
but for boxes beside that element whose lines are not dense.  Every line of that is kept,
however short, unless it stands in an element that marks other matter or belongs
to a list of links beside the text.  Tags and
roles mark any element; names in class and id only decide about smaller parts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from memberflow.llm.wordhash import text_slices

SMOOTHING_LINES = 1.0
# The body of the text is the innermost element that holds this share of the dense text.
REGION_SHARE = 0.9
_FEED = 1 << 16

_HIDDEN = {"script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "title", "textarea"}
_OTHER = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "fieldset"} | _HIDDEN
_REGIONS = {"article", "main"}
_CELLS = {"td", "th"}
# A new cell or row ends the open ones of its table, which need no end tag.
_ENDED_BY = dict.fromkeys(_CELLS, _CELLS) | {"tr": _CELLS | {"tr"}} | dict.fromkeys(
    ("thead", "tbody", "tfoot"), _CELLS | {"tr", "thead", "tbody", "tfoot"})
_NESTED = {"html", "body", "head", "div", "section", "header", "table", *_ENDED_BY, "ul", "ol", "dl",
           "blockquote", "figure", "details"} | _OTHER | _REGIONS
_LINES = {"p", "br", "hr", "li", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "caption", "figcaption",
          "summary", "address", "center", "legend", "option"} | _NESTED
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
# Words in class and id that mark matter beside the article: by its place on the page, by what it is, and as answers to it.
_PLACES = set("banner menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead topbar notice notices notification alert "
              "popup modal overlay widget widgets pagination pager skip".split())
_REPLIES = set("comment comments commentlist replies respond disqus".split())
_MARKS = _PLACES | _REPLIES | set(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promos promotion promotions cookie cookies "
    "consent gdpr newsletter subscribe subscription signup login share sharing social related recommended".split())
# Words that may follow a mark without changing what the name is about, as in share-buttons but not in share-price.
_BOXES = set("area articles bar block body bottom box button buttons center col column container content desktop facebook form frame google "
             "group header holder icon icons inner item items label large leaderboard left link links list main media message mobile module "
             "news outer panel placement posts primary rectangle right row secondary section slot small space sticky stories text title top "
             "twitter unit wrap wrapper zone".split())
# Words of phrases and of settings, such as history-of-advertising or has-sidebar.
_PHRASES = set("a and for has hide in is no not of on or the to with without".split())


@lru_cache(4096)
def _mark(names: str) -> str:
    """The word that marks an element with these names, or nothing; one for a place only if there is no other."""
    found = ""
    for name in names.lower().replace("side-bar", "sidebar").split():
        words = re.split("[_-]+", name)
        last = next((w for w in reversed(words) if w and not w.isdigit() and w not in _BOXES), "")
        if last in _MARKS and _PHRASES.isdisjoint(words) and (not found or found in _PLACES):
            found = last
    return found


def _word_chars(text: str) -> int:
    return sum(map(str.isalnum, text))


class _Lines(HTMLParser):
    """Collects lines: text pieces, number of tags, the open element they stand in, links and their letters and digits."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("", 0)]
        # Where in that list the open elements of each tag stand.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.parents = [0]
        self.names = [""]
        # Per element: whether its tag or role marks it, the word that does, and whether it ends the marks around it.
        self.marks: list[tuple[bool, str, bool]] = [(False, "", True)]
        self.lines: list[tuple[str, int, int]] = []
        self.links: list[tuple[int, int]] = []
        self.text: list[str] = []
        self.tags = self.n_links = self.linked = 0
        self.in_link = False

    def end_line(self):
        text = " ".join("".join(self.text).split())
        if text or self.tags:
            self.lines.append((text, self.tags, self.open[-1][1]))
            self.links.append((self.n_links, self.linked))
        self.text, self.tags = [], 0
        # A link that is never closed ends with its line.
        self.n_links, self.linked, self.in_link = 0, 0, False

    def last(self, tags) -> int:
        """Place of the innermost open element with one of these tags; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def close_from(self, place: int):
        for tag, _ in reversed(self.open[place:]):
            self.places[tag].pop()
        del self.open[place:]

    def handle_starttag(self, tag, attrs):
        if tag in _LINES:
            self.end_line()
        if tag in _ENDED_BY:
            table = self.last(("table",))
            while (place := self.last(_ENDED_BY[tag])) > table:
                self.close_from(place)
        self.tags += 1
        if tag == "a":
            self.in_link = any(k == "href" for k, _ in attrs)
            self.n_links += self.in_link
        if tag in _NESTED:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id"))
            role = dict(attrs).get("role")
            in_article = self.last(_REGIONS) > 0
            word = _mark(names) if names and tag != "body" else ""
            if tag in _REGIONS and word not in _REPLIES:
                word = ""
            # An article ends whatever unclosed element stands before it.
            ends = tag == "body" or tag in _REGIONS and not in_article
            self.marks.append((tag in _OTHER or role in _ROLES or tag == "header" and not in_article, word, ends))
            self.parents.append(self.open[-1][1])
            self.names.append(tag)
            self.places[tag].append(len(self.open))
            self.open.append((tag, len(self.parents) - 1))

    def handle_startendtag(self, tag, attrs):
        if tag in _LINES:
            self.end_line()
        self.tags += 1

    def handle_endtag(self, tag):
        if tag in _LINES:
            self.end_line()
        self.tags += 1
        if tag == "a":
            self.in_link = False
        place = self.last((tag,))
        # An end tag inside an article can't end what stands around it.
        if place and (tag in ("body", "html") or place >= self.last(_REGIONS)):
            self.end_line()
            self.close_from(place)

    def handle_data(self, data):
        self.text.append(data)
        if self.in_link:
            self.linked += _word_chars(data)


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(3 * sigma + 0.5)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), weights / weights.sum(), "valid")


def _threshold(values: np.ndarray) -> float:
    """Midway between the means of the two clusters that it separates."""
    limit = float(values.mean())
    for _ in range(50):
        low, high = values[values < limit], values[values >= limit]
        if not len(low) or not len(high):
            break
        new = (low.mean() + high.mean()) / 2
        if abs(new - limit) < 1e-9:
            break
        limit = new
    return limit


def _link_lists(parser: _Lines) -> set[int]:
    """Numbers of the lines whose words are all links, if they hold several or stand next to another such line."""
    filled = [i for i, line in enumerate(parser.lines) if line[0]]
    only = [False, *(parser.links[i][0] > 0 and parser.links[i][1] == _word_chars(parser.lines[i][0]) for i in filled), False]
    return {i for n, i in enumerate(filled, 1) if only[n] and (parser.links[i][0] > 1 or only[n - 1] or only[n + 1])}


def _subtree(parents: list[int], top: int) -> np.ndarray:
    inside = np.zeros(len(parents), bool)
    inside[top] = True
    for element in range(top + 1, len(parents)):
        inside[element] = inside[parents[element]]
    return inside


def _other(parser: _Lines, ignored: set[int]) -> list[bool]:
    """Whether each element stands in other matter, without the names of the ``ignored`` elements."""
    other: list[bool] = []
    for element, (marked, word, ends) in enumerate(parser.marks):
        other.append(marked or bool(word) and element not in ignored or not ends and other[parser.parents[element]])
    return other


def _other_matter(parser: _Lines) -> list[bool]:
    """Whether each element stands in other matter.

    The name of an element that holds most of the text does not count.  One that
    says what the element is, such as comments, counts until nearly all is in it.
    """
    named = {element for element, (_, word, _) in enumerate(parser.marks) if word}
    if not named:
        return _other(parser, named)
    blind = _other(parser, named)
    sizes = [0] * len(blind)
    for text, _, element in parser.lines:
        sizes[element] += 0 if blind[element] else len(text)
    # Where there are articles, only their text counts; else that of the main element, or all.
    for kind in ("article", "main", ""):
        tops = [0] * len(blind)
        for element in range(len(blind)):
            above = tops[parser.parents[element]]
            tops[element] = above or (element if parser.names[element] == kind and element not in named else 0)
        held = [size if top or not kind else 0 for size, top in zip(sizes, tops)]
        if any(held):
            break
    whole = sum(held)
    for element in range(len(held) - 1, 0, -1):
        # What ends the marks around it is safe from their names.
        if not parser.marks[element][2]:
            held[parser.parents[element]] += held[element]
    large = {e for e in named if held[e] > (held[tops[e]] if tops[e] else whole) * (0.5 if parser.marks[e][1] in _PLACES else REGION_SHARE)}
    other = _other(parser, large)
    return other if any(text and not other[element] for text, _, element in parser.lines) else blind


def extract_text(html: str | None) -> str:
    """The article of a page as one line of text; empty for a null or empty page."""
    parser = _Lines()
    for start in range(0, len(html or ""), _FEED):
        parser.feed(html[start:start + _FEED])
    parser.close()
    parser.end_line()
    other = _other_matter(parser)
    size = np.array([0 if other[element] else len(text) for text, _, element in parser.lines], float)
    if not size.any():
        return ""
    ratio = _smooth(np.log1p(size / np.maximum(1, [tags for _, tags, _ in parser.lines])), SMOOTHING_LINES)
    dense = np.where(ratio >= _threshold(ratio), size, 0)
    if not dense.any():
        dense = size
    # Elements are numbered as they open, so a sum from the last to the first gathers each subtree.
    held = np.bincount([element for _, _, element in parser.lines], dense, minlength=len(parser.parents))
    for element in range(len(held) - 1, 0, -1):
        held[parser.parents[element]] += held[element]
    around = [int(max(np.flatnonzero(held >= REGION_SHARE * held[0])))]
    while around[-1]:
        around.append(parser.parents[around[-1]])
    regions = [e for e in around if parser.names[e] in _REGIONS]
    articles = [e for e in regions if parser.names[e] == "article"]
    whole = regions[-1] if regions else 0
    body = (articles or regions or around[:1])[-1]
    inside, in_body = _subtree(parser.parents, whole), _subtree(parser.parents, body)
    beside = _link_lists(parser) if whole != body else set()
    if not regions:
        # Nothing says where the article is, so boxes beside the body have to hold running text.
        beside |= {i for i in np.flatnonzero(dense == 0).tolist() if parser.lines[i][2] not in around}
    return " ".join(text for i, (text, _, element) in enumerate(parser.lines)
                    if text and not other[element] and inside[element] and (in_body[element] or i not in beside))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        texts = [extract_text(h) for h in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the article of every page.

    ``pages`` has page_id, url and html; other columns are ignored.  Returns
    page_id, url, text and n_chars (code points).  White space within a line
    becomes one space, and lines are joined by one.  A page that is null, empty
    or has no article text gives an empty text; repeated rows stay.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
