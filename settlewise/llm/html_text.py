"""Extracting the main text of web pages.

The standard library's parser streams a page as events, which give one line for each
block of text. A line's text-to-tag ratio is its characters over its tags. Smoothed with
a Gaussian over neighbouring lines and cut at one standard deviation, the ratios mark
the lines of running text. The article or main element around them is the content region,
and every line in it is kept, however short. On a page without one, the innermost element
around these lines is kept with all that surrounds it, except for elements of nothing but links.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from settlewise.llm.frames import add_text_columns

# Elements that are never part of the main text.
_LEFT_OUT = frozenset("""aside button dialog footer form head header iframe menu nav noscript object
    script select style svg template textarea title""".split())
# Words that say the same of any element if a class, id or role consists of them, alone or with _PLAIN words.
_LEFT_OUT_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer header menu nav navbar navigation newsletter
    notice popup promo related replies share sharing sidebar social sponsored subscribe""".split())
_PLAIN = frozenset("""area block body bottom box container content div global inner left link links list main outer page
    primary right secondary section site top widget wrap wrapper""".split())
# Elements that begin and end a block of text.
_BLOCKS = frozenset("""address article blockquote body caption dd details div dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that may hold a page's whole content; the others close by themselves when these do.
_HOLDERS = frozenset("article body div html main section table ul ol".split()) | _LEFT_OUT
_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
_GAUSSIAN = np.exp(-0.5 * np.arange(-2, 3) ** 2)


def _named_out(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a whole class, id or role names something beside the main text; ``has-sidebar`` does not."""
    for key, value in attrs:
        if key in ("class", "id", "role") and value:
            for name in value.lower().split():
                words = set(_NAME.findall(name))
                if words & _LEFT_OUT_NAMES and words <= _LEFT_OUT_NAMES | _PLAIN:
                    return True
    return False


class _Lines(HTMLParser):
    """Collects text, number of tags, innermost element and linked characters of each line outside the left-out elements.

    Elements are numbered in page order from 1, and ``parents`` has the one around each; 0 is the
    page. Those in ``kept`` are not left out for their names.
    """

    def __init__(self, kept: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.parents = [0]
        self._text: list[str] = []
        self._tags = self._outside = self._never = self._linked = 0
        self._link = self._article = False
        self._open: list[tuple[str, int, bool]] = []
        self._names: Counter[str] = Counter()
        self._running = [0]
        self._kept = kept
        self._named: set[int] = set()
        self._holding: set[int] = set()
        self.whole: set[int] = set()

    def misnamed(self) -> frozenset[int]:
        """Elements left out by name that hold the article or main element, or most running text of a page without one."""
        if self._article:
            return frozenset(self._holding)
        inside = _totals(self._running, self.parents)
        return frozenset(number for number in self._named if 2 * inside[number] > inside[0])

    def _around(self) -> int:
        return self._open[-1][1] if self._open else 0

    def _end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self._text)).strip()
        if text:
            self.lines.append((text, self._tags, self._around(), self._linked))
        self._text, self._tags, self._linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in _BLOCKS or tag in _HOLDERS:
            self._end_line()
        self._tags += 1
        if tag in _VOID:
            return
        self._link |= tag == "a"
        named = _named_out(attrs)
        if tag in _HOLDERS or named:
            made, out = len(self.parents), tag in _LEFT_OUT
            self.parents.append(self._around())
            self._running.append(0)
            if tag in ("article", "main"):
                self.whole.add(made)
                if not named and not self._never:
                    self._article = True
                    self._holding.update(number for _, number, _ in self._open if number in self._named)
            elif named and not out and tag not in ("html", "body") and made not in self._kept:
                self._named.add(made)
                out = True
            self._open.append((tag, made, out))
            self._names[tag] += 1
            self._outside += out
            self._never += tag in _LEFT_OUT

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS or tag in _HOLDERS:
            self._end_line()
        self._tags += 1
        if tag == "a" or tag in _BLOCKS:
            self._link = False
        if self._names[tag]:
            while True:
                name, _, out = self._open.pop()
                self._names[name] -= 1
                self._outside -= out
                self._never -= name in _LEFT_OUT
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self._never:
            return
        size = len(data.strip())
        if not self._link:
            self._running[self._around()] += size
        if not self._outside:
            self._text.append(data)
            self._linked += size * self._link

    def close(self) -> None:
        super().close()
        self._end_line()


def _parsed(html: str, kept: frozenset[int] = frozenset()) -> _Lines:
    parser = _Lines(kept)
    parser.feed(html)
    parser.close()
    return parser


def _totals(own: list[int], parents: list[int]) -> list[int]:
    """The sum of ``own`` over each element and all inside it."""
    out = list(own)
    for number in range(len(out) - 1, 0, -1):
        out[parents[number]] += out[number]
    return out


def main_text(html: str | None) -> str:
    """The blocks of a page's main text, one to a line; empty if there is none."""
    parser = _parsed(html or "")
    if misnamed := parser.misnamed():
        parser = _parsed(html or "", misnamed)
    lines = parser.lines
    if not lines:
        return ""
    ratios = np.array([len(text) / max(tags, 1) for text, tags, _, _ in lines])
    smooth = np.convolve(ratios, _GAUSSIAN, mode="full")[2:-2] / np.convolve(np.ones(len(lines)), _GAUSSIAN, mode="full")[2:-2]
    above = [line for line, value in zip(lines, smooth, strict=True) if value >= smooth.std()]
    # Smoothing also lifts a menu that lies next to a long paragraph.
    dense = [around for text, _, around, linked in above if 2 * linked <= len(text)] or [around for _, _, around, _ in above]
    counts, parents = [0] * len(parser.parents), parser.parents
    for number in dense:
        counts[number] += 1
    region = max(number for number, count in enumerate(_totals(counts, parents)) if count == len(dense))
    path = {0, region}
    number = region
    while number:
        number = parents[number]
        path.add(number)
    region = min(path & parser.whole, default=region)
    path = {number for number in path if number <= region}
    # Each element belongs to the region or to the outermost element beside it; one of links alone is a menu.
    part = list(range(len(parents)))
    for number in range(1, len(parents)):
        if number != region and (parents[number] == region or parents[number] not in path):
            part[number] = part[parents[number]]
    if region in parser.whole:
        return "\n".join(text for text, _, around, _ in lines if part[around] == region)
    kept = {part[around] for text, _, around, linked in lines if part[around] == region or 2 * linked <= len(text)}
    return "\n".join(text for text, _, around, _ in lines if part[around] in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.

    Blocks keep page order and are joined by line feeds; character references are
    decoded, and white space inside a block becomes one space. Null, empty and broken pages
    give what text can be found, or an empty one. Nothing is cut by length.
    """

    def compute(html: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(x) for x in html.to_pylist()], pa.string())]

    return add_text_columns(pages, compute, "text string", column="html", keep=[c for c in pages.columns if c.lower() not in ("html", "text")])
