"""The main text of web pages by line-block distribution.

Markup is stripped so that every block element gives one line. The text lengths
of a few neighbouring lines are summed into blocks; where the sums surge the
main text begins, and where they dive to nothing it ends. Menus, footers and the
ends of articles leave a gap of empty lines, which forces a dive. Elements that
only look like adverts, forms or comments are left out, unless they hold what
would be the page's main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines summed into a block.
BLOCK_LINES = 3
#: Text length at which a block counts as a surge.
SURGE = 80
#: How many times as long as all articles another stretch must be to hold the main text in their stead.
OUTWEIGHS = 4

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S)
#: Elements whose content is no markup.
_RAW = {"script", "style", "textarea", "title", "xmp", "noembed", "noframes"}
#: Elements without main text.
_APART = {
    "head", "nav", "aside", "footer", "noscript", "template", "iframe", "object", "svg", "canvas",
    "button", "select", "dialog", "menu", "audio", "video", "map",
}
#: Those of them that text flows around.
_BESIDE = _APART - {"head", "nav", "footer", "menu"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr",
}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words in class, id or role that mark menus, adverts, notices, comments and the like.
_MARKED = re.compile(
    r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I
)
_SIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo", "promotion",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "aside", "widget", "footer", "complementary", "contentinfo",
    "comment", "comments", "disqus", "replies", "respond", "cookie", "cookies", "consent", "notice", "notices", "alert", "popup", "modal",
    "newsletter", "subscribe", "share", "sharing", "social", "related", "recommended", "search", "login", "signup", "pagination", "pager", "gdpr", "privacy",
}
#: Words that say nothing beside one of those.
_PLAIN_WORDS = {"area", "bar", "block", "body", "box", "container", "inner", "item", "list", "panel", "section", "site", "thread", "top", "bottom", "wrap", "wrapper"}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _doubtful(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element looks as if it held no main text; all words of a name count, so ``no-sidebar`` is no sidebar."""
    if name == "form" or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "main") or not attributes:
        return False
    names = " ".join("".join(m) for m in _MARKED.findall(attributes)).split()
    words = [{w.lower() for w in _WORD.findall(n)} - _PLAIN_WORDS for n in names]
    return any(w and w <= _SIDE_WORDS for w in words)


@dataclass
class Page:
    """A page's text by block elements, gaps as empty lines."""

    lines: list[str] = field(default_factory=list)
    #: The article (or main element) each line stands in, counted from 1; 0: none.
    articles: list[int] = field(default_factory=list)
    #: Whether each line is the page's title, an ``h1``.
    titles: list[bool] = field(default_factory=list)
    #: First line, line after the last, and number of articles begun before, of each doubtful element.
    doubtful: list[list[int]] = field(default_factory=list)


def parse(page: str) -> Page:
    """Cut a page into lines; elements end where HTML ends them, with or without an end tag."""
    out = Page()
    text: list[str] = []
    # Open elements with what they began: an article, a doubtful element (by its place in the list), or a part without text.
    opened: list[tuple[str, str, int]] = []
    count: Counter[str] = Counter()
    within = begun = at = 0

    def close(gap: int = 0) -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        new = [line] * bool(line) + [""] * gap
        out.lines.extend(new)
        out.articles.extend([begun if within else 0] * len(new))
        out.titles.extend([bool(line) and count["h1"] > 0] + [False] * (len(new) - 1) if new else [])

    def end(name: str, through: set[str] | None = None) -> None:
        """End the innermost element of a name and all in it, if only elements of ``through`` stand between."""
        nonlocal within
        if not count[name]:
            return
        k = len(opened) - 1
        while opened[k][0] != name:
            if through is not None and opened[k][0] not in through:
                return
            k -= 1
        while len(opened) > k:
            last, kind, place = opened.pop()
            count[last] -= 1
            if kind:
                count[kind] -= 1
                close(0 if kind == "?doubtful" else BLOCK_LINES)
            if kind == "?doubtful":
                out.doubtful[place][1] = len(out.lines)
            elif kind == "?article":
                within -= 1

    while found := _TOKEN.search(page, at):
        if not count["?apart"]:
            text.append(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        name, ends = found[2].lower(), bool(found[1])
        if name in _RAW and not ends:
            stop = re.compile(rf"</{name}[^>]*>", re.I).search(page, at)
            at = stop.end() if stop else len(page)
            continue
        if name == "br" and not count["?apart"]:
            text.append(" ")
        elif name not in _INLINE and not count["?apart"]:
            close()
        if ends:
            end(name, _INLINE if name in _INLINE else None)
            continue
        if name not in _INLINE:
            end("p", _INLINE)
        if name == "li":
            end("li", _INLINE | {"p", "div", "address"})
        if name in _EMPTY:
            continue
        kind = ""
        if count["?apart"]:
            pass
        elif name in _APART:
            close(0 if name in _BESIDE else BLOCK_LINES)
            kind = "?apart"
        elif _doubtful(name, found[3], within > 0):
            close()
            kind = "?doubtful"
            out.doubtful.append([len(out.lines), -1, begun])
        elif name in ("article", "main"):
            close(BLOCK_LINES)
            kind, begun, within = "?article", begun + (not within), within + 1
        opened.append((name, kind, len(out.doubtful) - 1))
        count[name] += 1
        if kind:
            count[kind] += 1
    if not count["?apart"]:
        text.append(page[at:])
    close()
    return out


def _without_doubtful(page: Page) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The lines, their articles and whether they are titles, without doubtful elements that the page's main text can do without."""
    lengths, articles = np.array([len(line) for line in page.lines], np.int64), np.array(page.articles, np.int64)
    marked = np.where(articles > 0, lengths, 0)
    weights = marked if marked.any() else lengths
    before = np.concatenate(([0], np.cumsum(weights)))
    keep, done = np.ones(len(lengths), bool), 0
    for begin, end, begun in page.doubtful:
        end = len(lengths) if end < 0 else end
        if begin < done:
            continue
        held = before[end] - before[begin]
        new = marked[begin:end][articles[begin:end] > begun].sum()
        if 2 * new <= marked.sum() and not (held >= SURGE and before[-1] - held < max(SURGE, held / 4)) or not held:
            keep[begin:end], done = False, end
    return [line for line, k in zip(page.lines, keep, strict=True) if k], articles[keep], np.array(page.titles, bool)[keep]


def main_text(page: str | None) -> str:
    """The main text of a page, one line per block; empty if it has none.

    It runs from the first stretch with a surge to the end of the last one, with
    all short stretches between, and from the title on if that comes before. A
    marked article (or main element) is evidence: all of it counts as a surge if a
    part of it surges, or if articles hold half of the page's text. Text outside
    such articles, say comments and notices, is then left out, however long,
    unless one stretch of it outweighs them all. A page without any surge is kept whole.
    """
    if not page:
        return ""
    found, articles, titles = _without_doubtful(parse(page))
    lengths = np.array([len(line) for line in found] + [0] * BLOCK_LINES)
    total = np.concatenate(([0], np.cumsum(lengths)))
    blocks = total[BLOCK_LINES:] - total[:-BLOCK_LINES]
    filled = np.concatenate(([False], blocks > 0, [False]))
    edges = np.flatnonzero(filled[1:] != filled[:-1])
    # A block that begins in a gap reaches into the stretch after it, so a stretch belongs to the article of its last line.
    stretches = [(begin, end, articles[end - 1], blocks[begin:end].max() >= SURGE) for begin, end in zip(edges[::2], edges[1::2], strict=True)]
    trusted = {article for _, _, article, surge in stretches if article and surge}
    if 2 * lengths[: len(found)][articles > 0].sum() >= total[-1]:
        trusted |= set(articles[articles > 0].tolist())
    inside = np.isin(articles, list(trusted))
    outside = [total[end] - total[begin] for begin, end, article, _ in stretches if article not in trusted]
    if trusted and max(outside, default=0) <= OUTWEIGHS * lengths[: len(found)][inside].sum():
        return "\n".join(line for line, within in zip(found, inside, strict=True) if line and within)
    high = [s for s in stretches if s[3] or s[2] in trusted] or stretches
    if not high:
        return ""
    begin = min([high[0][0], *np.flatnonzero(titles)[-1:]])
    return "\n".join(line for line in found[begin : high[-1][1]] if line)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page its id, url, main ``text`` and the text's length ``n_chars``; null and empty html give an empty text."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(extracted, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars bigint")
