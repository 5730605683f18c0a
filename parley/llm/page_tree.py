"""Block elements of an HTML page, their texts, and the features that tell main text from the rest."""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

# A comment, a tag, or other markup such as <!doctype html> and <![endif]>. As in browsers, a tag ends at the first >
# outside quoted values, and what the end of the page cuts off belongs to it. No text is read twice.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|=|[^>=]++)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s/=>]++)\s*+(?:=\s*+(?:"([^"]*+)|'([^']*+)|([^\s>]*+)))?""")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var"
    # Formulas are part of the sentence that they stand in.
    " math annotation maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace"
    " msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Never text of an article: code and page titles.
SKIPPED = frozenset("script style template title".split())
# Elements around all parts of a page.
WHOLE_PAGE = frozenset("page html body".split())
BARE_TEXT = "#text"
# Elements of their own that a paragraph or link goes on after.
WITHIN_TEXT = frozenset("button iframe noscript object select svg textarea".split())
# Parts of a drawing; their labels are text of the drawing.
DRAWN = frozenset(
    "circle clippath defs desc ellipse g image line lineargradient marker mask path pattern polygon polyline"
    " radialgradient rect stop symbol text textpath tspan use".split()
)
# An element that is left open ends where its next sibling starts, inside these parents.
ENDED_BY_SIBLING = {
    "li": ("ul", "ol", "menu"),
    "dt": ("dl",),
    "dd": ("dl",),
    "tr": ("table", "thead", "tbody", "tfoot"),
    "td": ("tr", "table"),
    "th": ("tr", "table"),
    "option": ("select", "optgroup", "datalist"),
}
SIBLINGS = {"dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th")}

SIDE_TAGS = frozenset("nav header footer aside form fieldset dialog menu".split())
MAIN_TAGS = frozenset("article main".split())
# Words in class, id and role attributes.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert author banner breadcrumb breadcrumbs byline comment comments"
    " consent cookie cookies copyright disqus footer form gdpr header login menu meta modal nav navbar navigation"
    " newsletter notice pagination pager popup promo promotion recommended related reply replies responses search"
    " share sharing sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
MAIN_WORDS = frozenset("article body content entry main post story text".split())

FEATURES = (
    "side_tag",
    "main_tag",
    "side_words",
    "main_words",
    "side_above",
    "main_above",
    "log_chars",
    "share_of_page",
    "share_of_parent",
    "link_density",
    "element_density",
    "chars_per_block",
    "marks_per_char",
    "depth",
    "place_among_siblings",
    "siblings",
    "is_paragraph",
    "is_heading",
    "is_list",
    "is_bare_text",
)


class PageTree:
    """Parses a page, however broken, into block elements and blocks of text in page order.

    ``tags``, ``parents`` and ``words`` are lists over elements, parents before
    children; ``blocks`` holds (element, text). Element 0 stands for the page.
    Text outside all parts of the page becomes an element of its own.
    """

    def __init__(self, html: str | None) -> None:
        self.tags, self.parents, self.words = ["page"], [-1], [frozenset()]
        self.blocks: list[tuple[int, str]] = []
        self.link_chars: list[int] = [0]
        self._open = [0]
        self._names: Counter[str] = Counter()  # of the open elements
        self._text: list[str] = []
        self._linked = 0  # characters of links in the current block
        self._in_link = False
        self._read(html or "")
        self._end_block()

    def _read(self, html: str) -> None:
        place = 0
        while found := MARKUP.search(html, place):
            self._add(html[place : found.start()])
            place = found.end()
            if not found["tag"]:
                continue
            tag = found["tag"].lower()
            if found["end"]:
                self._end_tag(tag)
            elif tag in SKIPPED:
                end = re.compile(f"</{tag}(?![^\\s/>])[^>]*+", re.IGNORECASE).search(html, place)
                place = end.end() + 1 if end else len(html)
            else:
                self._start_tag(tag, found["attributes"])
        self._add(html[place:])

    def _add(self, data: str) -> None:
        if data:
            text = unescape(data)
            self._text.append(text)
            self._linked += len(text) * self._in_link

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._text.append("\n")
        elif tag in INLINE:
            self._in_link = self._in_link or tag == "a"
        elif tag in DRAWN or tag in WITHIN_TEXT:
            self._end_block(self._in_link)
            if tag in WITHIN_TEXT:
                self._start(tag, attributes)
        elif tag not in VOID or tag == "hr":
            self._end_block()
            if tag not in VOID:
                self._start(tag, attributes)
        if attributes.endswith("/") and (tag in ("svg", "iframe", "object") or self._names["svg"]):
            self._end_tag(tag)

    def _start(self, tag: str, attributes: str) -> None:
        if self.tags[self._open[-1]] == "p" and tag not in WITHIN_TEXT:
            self._close(len(self._open) - 1)
        siblings = SIBLINGS.get(tag, (tag,))
        if tag in ENDED_BY_SIBLING and any(self._names[s] for s in siblings):
            for depth in range(len(self._open) - 1, 0, -1):
                name = self.tags[self._open[depth]]
                if name in siblings:
                    self._close(depth)
                    break
                if name in ENDED_BY_SIBLING[tag]:
                    break
        values = {name.lower(): "".join(value) for name, *value in reversed(ATTRIBUTE.findall(attributes))}
        marks = unescape(" ".join(values.get(name, "") for name in ("class", "id", "role")))
        self._add_element(tag, frozenset(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", marks).lower())))
        self._open.append(len(self.tags) - 1)
        self._names[tag] += 1

    def _add_element(self, tag: str, words: frozenset[str]) -> None:
        self.parents.append(self._open[-1])
        self.tags.append(tag)
        self.link_chars.append(0)
        self.words.append(words)

    def _close(self, depth: int) -> None:
        self._names.subtract(self.tags[e] for e in self._open[depth:])
        del self._open[depth:]

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag not in INLINE and tag not in VOID:
            self._end_block(self._in_link and (tag in DRAWN or tag in WITHIN_TEXT))
            if self._names[tag]:
                self._close(next(d for d in range(len(self._open) - 1, 0, -1) if self.tags[self._open[d]] == tag))

    def _end_block(self, in_link: bool = False) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            element = self._open[-1]
            if self.tags[element] in WHOLE_PAGE:
                self._add_element(BARE_TEXT, frozenset())
                element = len(self.tags) - 1
            self.blocks.append((element, text))
            self.link_chars[element] += self._linked
        self._text, self._linked = [], 0
        self._in_link = in_link

    def features(self) -> list[list[float]]:
        """``FEATURES`` of every element, over all the text below it."""
        n = len(self.tags)
        chars, blocks, marks, elements = [0] * n, [0] * n, [0] * n, [1] * n
        links, children, place, depth = list(self.link_chars), [0] * n, [0] * n, [0] * n
        for element, text in self.blocks:
            chars[element] += len(text)
            blocks[element] += 1
            marks[element] += sum(map(text.count, ".,;:!?"))
        side = [(tag in SIDE_TAGS) + len(words & SIDE_WORDS) for tag, words in zip(self.tags, self.words)]
        main = [(tag in MAIN_TAGS) + len(words & MAIN_WORDS) for tag, words in zip(self.tags, self.words)]
        side_above, main_above = [0] * n, [0] * n
        for e in range(1, n):
            parent = self.parents[e]
            side_above[e], main_above[e] = side_above[parent] + side[parent], main_above[parent] + main[parent]
            place[e], depth[e] = children[parent], depth[parent] + 1
            children[parent] += 1
        for e in range(n - 1, 0, -1):
            for totals in (chars, blocks, marks, elements, links):
                totals[self.parents[e]] += totals[e]
        return [
            [
                float(tag in SIDE_TAGS),
                float(tag in MAIN_TAGS),
                float(len(words & SIDE_WORDS)),
                float(len(words & MAIN_WORDS)),
                float(side_above[e]),
                float(main_above[e]),
                math.log1p(chars[e]),
                chars[e] / max(1, chars[0]),
                chars[e] / max(1, chars[max(0, self.parents[e])]),
                links[e] / max(1, chars[e]),
                100 * elements[e] / max(1, chars[e]),
                chars[e] / max(1, blocks[e]),
                marks[e] / max(1, chars[e]),
                float(depth[e]),
                place[e] / max(1, children[max(0, self.parents[e])]),
                float(children[max(0, self.parents[e])]),
                float(tag == "p"),
                float(bool(re.fullmatch("h[1-6]", tag))),
                float(tag in ("ul", "ol", "li", "dl")),
                float(tag == BARE_TEXT),
            ]
            for e, (tag, words) in enumerate(zip(self.tags, self.words))
        ]
