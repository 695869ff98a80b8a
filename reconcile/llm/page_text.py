"""The main text of web pages, found by composite text density.

A page is read into a tree of elements.  What can never be article text
(scripts, menus, forms, page headers and footers, and elements whose class or
id names an advert, a notice or comments) is cut off first.  Every element
left has a density: its characters per tag, raised where little of the text
is links and lowered where much is.  The element whose children have the
largest total density holds the article.  The lowest density on the way from
there up to the body is the threshold for what stands beside it, such as a
headline.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcile.llm.frames import map_batches

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text runs on in that of their parent.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of an article.
NOISE = frozenset(
    "aside audio button canvas datalist dialog embed footer form head iframe input menu nav noscript object script select style svg template textarea title video".split()
)
#: Words in a class, id or role that mark an element as noise.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer disqus "
    "footer form gdpr login menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo promotion related respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Marks of a page header, which do not count inside an article.
HEADER_WORDS = frozenset({"header", "masthead"})
ARTICLES = ("article", "main")
#: Which open elements a start tag ends, and which element it looks no further than.
_LISTS, _TABLES = frozenset({"ul", "ol", "menu"}), frozenset({"table"})
IMPLIED_ENDS = {
    "li": (frozenset({"li"}), _LISTS),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "tr": (frozenset({"tr"}), _TABLES),
    "td": (frozenset({"td", "th"}), _TABLES),
    "th": (frozenset({"td", "th"}), _TABLES),
}
_PARAGRAPH, _PARAGRAPH_SCOPE = frozenset({"p"}), frozenset({"table", "button", "object"})
_MARK_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names such as "with-sidebar" tell of a layout, not of what the element is.
_LAYOUT = re.compile(r"\b(?:with|without|has|no)[-_]\w+", re.IGNORECASE)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Page(HTMLParser):
    """The elements of a page in page order, with their parents, and its text piece by piece.

    ``pieces`` holds (element, text); a text of None ends a block.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.noise = ["html"], [-1], [False]
        self.pieces: list[tuple[int, str | None]] = []
        self.open = [0]
        self.open_tags: dict[str, int] = {}
        self.feed(html)
        self.close()

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def _end(self, depth: int) -> None:
        """Close all open elements from ``depth`` on."""
        for node in reversed(self.open[depth:]):
            tag = self.tags[node]
            self.open_tags[tag] -= 1
            if tag not in INLINE:
                self.pieces.append((node, None))
        del self.open[depth:]

    def _end_last(self, tags: frozenset[str], barrier: frozenset[str]) -> None:
        """Close the innermost open element of ``tags`` unless one of ``barrier`` is inside it."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                return self._end(depth)
            if tag in barrier:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in IMPLIED_ENDS and any(map(self.open_tags.get, IMPLIED_ENDS[tag][0])):
            self._end_last(*IMPLIED_ENDS[tag])
        if tag not in INLINE and self.open_tags.get("p"):
            self._end_last(_PARAGRAPH, _PARAGRAPH_SCOPE)
        node = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.noise.append(tag in NOISE or self._is_noise(tag, attrs))
        if tag not in INLINE:
            self.pieces.append((node, None))
        elif tag == "br":
            self.pieces.append((node, " "))
        if tag not in VOID:
            self.open.append(node)
            self.open_tags[tag] = self.open_tags.get(tag, 0) + 1

    def _is_noise(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag != "header" and not attrs:
            return False
        in_article = any(self.open_tags.get(a) for a in ARTICLES)
        if tag == "header" and not in_article:
            return True
        for name, value in attrs:
            if name == "hidden" or (name == "style" and value and _HIDDEN.search(value)):
                return True
            if name in ("class", "id", "role") and value:
                words = {w.lower() for w in _MARK_WORD.findall(_LAYOUT.sub("", value))}
                if words & NOISE_WORDS or (words & HEADER_WORDS and not in_article):
                    return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags.get(tag):
            self._end_last(frozenset({tag}), frozenset())
        elif tag == "p":
            self.pieces.append((self.open[-1], None))

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))


def _densities(page: Page, cut: list[bool]) -> list[float]:
    """The composite text density of each element; 0 for those cut off."""
    n = len(page.tags)
    chars, tags, link_chars, link_tags = ([0] * n for _ in range(4))
    linked = [False] * n
    for k in range(1, n):
        linked[k] = page.tags[k] == "a" or linked[page.parents[k]]
    for k, text in page.pieces:
        if text and not cut[k]:
            size = len(text) - text.count(" ")
            chars[k] += size
            link_chars[k] += size * linked[k]
    for k in range(n - 1, 0, -1):
        if not cut[k]:
            up = page.parents[k]
            tags[up] += tags[k] + 1
            link_tags[up] += link_tags[k] + linked[k]
            chars[up] += chars[k]
            link_chars[up] += link_chars[k]
    share = link_chars[0] / max(chars[0], 1)
    found = [0.0] * n
    for k in range(n):
        if chars[k]:
            c, t, lc, lt = chars[k], max(tags[k], 1), max(link_chars[k], 1), max(link_tags[k], 1)
            base = math.log(c / max(c - link_chars[k], 1) * link_chars[k] + share * c + math.e)
            found[k] = c / t * max(math.log(c / lc * t / lt), 0.0) / math.log(max(base, math.e))
    return found


def main_text(html: str) -> str:
    """The text of a page's article, one line for each block; empty if there is none."""
    page = Page(html)
    n = len(page.tags)
    held = [0] * n
    for k in range(n - 1, 0, -1):
        held[page.parents[k]] += held[k] + (page.tags[k] in ARTICLES and not page.noise[k])
    cut = [False] * n
    articles = [-1] * n
    for k in range(1, n):
        up = page.parents[k]
        # A name such as "search-results" does not cut off an element that holds every article.
        cut[k] = cut[up] or (page.noise[k] and (page.tags[k] in NOISE or not held[k] or held[k] < held[0]))
        articles[k] = k if page.tags[k] in ARTICLES else articles[up]
    density = _densities(page, cut)
    total = [0.0] * n
    for k in range(1, n):
        total[page.parents[k]] += density[k]
    within = [k for k in range(n) if articles[k] >= 0 and density[k]] or [k for k in range(n) if density[k]]
    if not within:
        return ""
    best = max(within, key=lambda k: (total[k], density[k], -k))
    chosen = [False] * n
    if articles[best] >= 0:
        # All that is left of a marked article belongs to it, its shortest paragraph too.
        chosen[articles[best]] = True
    else:
        path, up = {best}, best
        while up:
            up = page.parents[up]
            path.add(up)
        threshold = min(density[k] for k in path)
        for k in range(1, n):
            chosen[k] = k not in path and page.parents[k] in path and density[k] >= threshold
        chosen[best] = True
    for k in range(1, n):
        chosen[k] |= chosen[page.parents[k]]
    lines, line = [], []
    for k, text in page.pieces:
        if text is None:
            lines.append("".join(line))
            line = []
        elif chosen[k] and not cut[k]:
            line.append(text)
    lines.append("".join(line))
    return "\n".join(filter(None, (" ".join(x.split()) for x in lines)))


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the html column replaced by text (the main text) and n_chars (its code points).

    A null page is an empty one and has an empty text.  Pages are independent
    of each other, so repeated rows and null ids stay as they are.  A page of
    any length is read whole, in time that grows with its length.  Columns
    that are called text or n_chars already are replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [main_text(html or "") for html in batch.column("_html").to_pylist()]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.string())], names=[*kept, "text"])

    source = pages.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{html_col}`").alias("_html"))
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "_html"), "text string"])
    return map_batches(source, run, fields).withColumn("n_chars", F.length("text").cast("long"))
