"""Main text of web pages.

The page is read as a stream of parser events.  Text between block tags forms
a line; scripts, forms, menus, notices, adverts and reader comments are passed
over by their tags and attributes.  Prose has much text for few tags, so each
line gets its ratio of text to tags, the ratios are smoothed by a Gaussian over
neighbouring lines, and lines above a threshold form the content region.  The
article is the innermost element that holds most of that region's text, with all
its lines: short paragraphs and headings belong to it as well.  What the region
has outside that element stays too, unless the page marks its article by a tag.

Names are weak evidence: a wrapper may be named after the sidebar beside it.  So
an element is passed over by its name only if it doesn't hold the article.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import frames

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
SKIPPED = frozenset(
    "applet audio aside button canvas datalist dialog footer form frameset head iframe map menu nav noframes noscript "
    "object script select style svg template textarea title video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SECTIONS = frozenset("article blockquote body center div main section table tbody td tr".split())
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
#: Sections that are a part of an article, never the whole.
PARTS = frozenset("blockquote table tbody td tr".split())
#: Parts of class names and ids that mark an element as no part of the article.
SKIPPED_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices outbrain pagination paywall "
    "popup promo related reply replies respond share sharing sidebar social sponsor sponsored subscribe taboola toolbar "
    "widget".split()
)
#: Those of them that hold what readers wrote, however long it is.
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
#: Tags before which an open paragraph ends, though its end tag may be left out.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p "
    "pre section table ul".split()
)
#: Elements whose end tag may be left out before the next of their kind: (kinds, what holds them).
ENDS_ITEM = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
}
#: A name that begins so tells what a page has or lacks, not what an element is.
ABOUT_PAGE = ("has", "no", "with", "without")

SIGMA = 2.0
#: Lines count as content from this multiple of the ratios' standard deviation.
THRESHOLD = 0.5
#: Share of the content region's text that the article's element holds.
MOST = 0.75


def names_of(attrs: list[tuple[str, str | None]]) -> list[str]:
    """Class names and id of an element."""
    given = dict(attrs)
    return f"{given.get('class') or ''} {given.get('id') or ''}".lower().split()


def name_parts(attrs: list[tuple[str, str | None]]) -> set[str]:
    parts = [re.split(r"[^a-z0-9]+", n) for n in names_of(attrs)]
    return {x for p in parts if p[0] not in ABOUT_PAGE for x in p}


class PageReader(HTMLParser):
    """Collects the lines of a page, with their tag counts and enclosing elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []  # tag, passed over, section and named element it stands in
        self.counts: dict[str, int] = {}
        self.sections: list[tuple[int, str]] = [(-1, "")]  # parent and tag of each
        # Parent of each, which of article and main it holds, and whether it is named for comments.
        self.named: list[tuple[int, set[str], bool]] = [(-1, set(), False)]
        self.lines: list[tuple[list[tuple[str, int]], int, int]] = []  # texts with their named elements, tags, section
        self.text: list[tuple[str, int]] = []
        self.tags = 0

    def end_line(self) -> None:
        if self.text:
            if any(text.strip() for text, _ in self.text):
                self.lines.append((self.text, self.tags, self.open[-1][2] if self.open else 0))
                self.tags = 0
            self.text = []

    def passed_over(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED:
            return True
        in_article = self.counts.get("article", 0) + self.counts.get("main", 0) > 0
        if self.counts.get("header") and in_article and tag not in HEADINGS and tag not in INLINE | SECTIONS:
            return True  # of an article's own header, its headings stay
        if tag == "header":
            return not in_article
        given = dict(attrs)
        if "hidden" in given or given.get("aria-hidden") == "true" or re.search(r"display:\s*none", given.get("style") or ""):
            return True
        if tag in ("html", "body", "main"):
            return False
        if given.get("role") in SKIPPED_ROLES:
            return True
        return tag == "article" and "comment" in names_of(attrs)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if tag in ENDS_PARAGRAPH and self.counts.get("p"):
            self.end_open({"p"}, {"table", "td", "th", "button"})
        if tag in ENDS_ITEM:
            self.end_open(*ENDS_ITEM[tag])
        if tag in VOID:
            return
        _, over, section, named = self.open[-1] if self.open else ("", False, 0, 0)
        over = over or self.passed_over(tag, attrs)
        if not over and tag not in ("html", "body", "header"):
            parts = name_parts(attrs)
            if tag in ("article", "main"):
                if tag == "main" or parts.isdisjoint(("comment", "comments")):
                    self.note(named, tag)
            elif not SKIPPED_NAMES.isdisjoint(parts):
                self.named.append((named, set(), not COMMENT_NAMES.isdisjoint(parts)))
                named = len(self.named) - 1
        if tag in SECTIONS - PARTS and not over:
            self.sections.append((section, tag))
            section = len(self.sections) - 1
        self.open.append((tag, over, section, named))
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def end_open(self, tags: set[str], holders: set[str]) -> None:
        """End the innermost open element of ``tags``, if it is in the same holder."""
        for i in range(len(self.open) - 1, -1, -1):
            tag = self.open[i][0]
            if tag in tags:
                for name, *_ in self.open[i:]:
                    self.counts[name] -= 1
                del self.open[i:]
            if tag in tags or tag in holders:
                return

    def note(self, named: int, tag: str) -> None:
        while named >= 0 and tag not in self.named[named][1]:
            self.named[named][1].add(tag)
            named = self.named[named][0]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path", "g", "use"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        while self.counts.get(tag):
            name = self.open.pop()[0]
            self.counts[name] -= 1
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][1]:
            self.text.append((data, self.open[-1][3] if self.open else 0))

    def lines_in(self, kept: list[bool]) -> list[tuple[str, int, int]]:
        """Text, tags and section of each line; tags of lines that go count for the next."""
        found, before = [], 0
        for texts, tags, section in self.lines:
            before += tags
            if line := " ".join("".join(text for text, named in texts if kept[named]).split()):
                found.append((line, before, section))
                before = 0
        return found

    def article_lines(self) -> list[tuple[str, int, int]]:
        """The lines without those of named elements that don't hold the article.

        An element holds it if there is a main element within, most of the
        text in regions with few tags, or an article with more such text than
        all that stands outside named elements.  However long, comments aren't it.
        """
        whole = self.lines_in([True] * len(self.named))
        if len(self.named) == 1 or not whole:
            return whole
        held = [0] * len(self.named)
        for (texts, _, _), chosen in zip(self.lines, content_lines(whole)):
            for text, named in texts:
                held[named] += len(text.strip()) * bool(chosen)
        total, outside = sum(held), held[0]
        for i in range(len(held) - 1, 0, -1):  # children come after their parents
            held[self.named[i][0]] += held[i]
        kept = [True]
        for (parent, tags, comments), h in zip(self.named[1:], held[1:]):
            most = h >= MOST * total and not comments
            kept.append(kept[parent] and ("main" in tags or most or "article" in tags and h > outside))
        if lines := self.lines_in(kept):
            return lines
        others = [True]
        for parent, _, comments in self.named[1:]:
            others.append(others[parent] and not comments)
        return self.lines_in(others)


def content_lines(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """Which lines lie in regions with much text for few tags."""
    ratio = np.array([len(text) / max(tags, 1) for text, tags, _ in lines])
    reach = int(3 * SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    smooth = np.convolve(np.pad(ratio, reach, mode="edge"), kernel / kernel.sum(), "valid")
    return smooth >= min(THRESHOLD * ratio.std(), smooth.max())


def main_text(html: str) -> str:
    """The article of a page; empty if there is no text."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_line()
    if not (lines := reader.article_lines()):
        return ""
    content = content_lines(lines)
    held = [0] * len(reader.sections)
    for (text, _, section), chosen in zip(lines, content):
        held[section] += len(text) * bool(chosen)
    total = sum(held)
    for i in range(len(held) - 1, 0, -1):  # children come after their parents
        held[reader.sections[i][0]] += held[i]
    # Elements that hold most of the text lie within each other; the last is innermost.
    article = max(i for i, h in enumerate(held) if h >= MOST * total)
    outer = article
    while outer > 0:
        if reader.sections[outer][1] in ("article", "main"):
            article = outer
            break
        outer = reader.sections[outer][0]
    inside = [False] * len(reader.sections)
    for i, (parent, _) in enumerate(reader.sections):
        inside[i] = i == article or (parent >= 0 and inside[parent])
    marked = reader.sections[article][1] in ("article", "main")
    return " ".join(text for (text, _, section), chosen in zip(lines, content) if inside[section] or chosen and not marked)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, its main text, in place of ``html``.

    NULL and empty pages have an empty text; an input column named ``text`` is
    replaced.
    """
    pages = pages.select(*[c for c in pages.columns if c.lower() != "text" or c == html])
    return frames.map_texts(
        pages, html, lambda found: [pa.array([main_text(h.decode("utf-8", "replace")) for h in found], pa.string())], "text string"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    found = extract(frames.pages(spark, root).select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
