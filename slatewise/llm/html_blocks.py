"""Leaf blocks of a web page, with features that tell an article from its surroundings."""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("button canvas head iframe noscript object option script select style svg template textarea title".split())
#: Elements that can stand in a head; any other one, or text, ends it.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: An element that another one of the same row ends, when its own end tag is missing.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


#: Attributes whose words describe an element's part in the page.
NAMES = frozenset(("class", "id", "role"))


@lru_cache(10_000)
def name_marks(names: str) -> tuple[str, ...]:
    """The distinct words of class names and ids."""
    return tuple(dict.fromkeys(f".{x}" for x in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())))


class Blocks(HTMLParser):
    """Collects (text, features) of each block in page order.

    Character references are decoded and white space becomes single spaces.  End tags may be missing.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, list[str]]] = []
        self.open: list[tuple[str, list[str]]] = []
        self.around: dict[str, int] = {}
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((text, [*(f"in {x}" for x in self.around), *text_features(text, self.linked)]))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD and self.open and (self.open[-1][0] == "head" or tag == "body" and "head" in self.around):
            self.close_to("head")
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
            self.end_implied(tag)
        if tag in EMPTY:
            return
        marks = [tag, *name_marks(" ".join(v or "" for k, v in attrs if k in NAMES))] if attrs else [tag]
        self.open.append((tag, marks))
        for x in marks:
            self.around[x] = self.around.get(x, 0) + 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if tag in self.around:
            self.close_to(tag)

    def end_implied(self, tag):
        ends = SIBLINGS.get(tag, ())
        for name, _ in reversed(self.open):
            if name == "p" or name in ends:
                self.close_to(name)
                break
            if name not in INLINE:
                break

    def close_to(self, tag):
        while self.open:
            name, marks = self.open.pop()
            for x in marks:
                self.around[x] -= 1
                if not self.around[x]:
                    del self.around[x]
            if name == tag:
                break

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.close_to("head")
        if HIDDEN.isdisjoint(self.around):
            self.parts.append(data)
            self.linked += len(data.strip()) if "a" in self.around else 0


def text_features(text: str, linked: int) -> list[str]:
    """Features of a block's text alone: length, links, sentences and marks of notices."""
    words = text.count(" ") + 1
    out = [f"words {min(words.bit_length(), 7)}", f"links {round(4 * min(linked / len(text), 1))}"]
    if re.search(r"[.!?…。]", text):
        out.append("sentence")
    if "©" in text or "·" in text or "|" in text[:40]:
        out.append("marks")
    return out
