"""Web pages as trees of blocks, with what is known of every node."""

from __future__ import annotations

import math
import re
from html import unescape

import numpy as np

# Elements that start and end a block of text; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never text of the page.
_RAW = frozenset("script style noscript template title textarea iframe svg math".split())
_EMPTY = frozenset("hr br img input meta link area base col embed source track wbr".split())
# An open element that a new one ends, and the elements that it can't be ended through.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
_HOLDERS = frozenset("ul ol dl table html body article section main aside nav div".split())

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"
    r"<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role|aria-label|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Words in classes, ids and roles that tell what an element is for.
TOKENS = {
    "content": "article articles content main body post entry story text blog copy page hentry prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs toolbar tabs pagination pager links toc skip",
    "frame": "header head footer foot masthead copyright colophon legal site logo",
    "side": "sidebar side aside widget related recommended popular more teaser rail secondary complementary",
    "advert": "ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored affiliate",
    "notice": "notice notices alert cookie cookies consent gdpr modal popup overlay message warning toast",
    "form": "form search login signup subscribe newsletter input register contact",
    "comment": "comment comments reply replies respond discussion disqus feedback thread share social",
}
_TOKEN_KIND = {word: kind for kind, (_, words) in enumerate(TOKENS.items()) for word in words.split()}
_TAG_KINDS = [
    frozenset("article main".split()),
    frozenset("p blockquote pre figure figcaption".split()),
    frozenset("h1 h2 h3 h4 h5 h6".split()),
    frozenset("nav menu".split()),
    frozenset("header footer".split()),
    frozenset("aside dialog".split()),
    frozenset("form fieldset button select label legend".split()),
    frozenset("ul ol li dl dt dd".split()),
]
_MARKS = re.compile(r"[.,;:!?]")


def _closes_itself(rest: str) -> bool:
    """Whether a tag ends in a slash that isn't part of a value without quotes."""
    last = re.split(r"[\s\"']", rest)[-1]
    return last.endswith("/") and "=" not in last


class Page:
    """Nodes in page order, each with its parent, and the blocks of text with their nodes."""

    def __init__(self, html: str | None):
        self.tags, self.parents, self.kinds = ["html"], [-1], [frozenset()]
        self.blocks: list[tuple[int, str]] = []
        self.linked = [0]
        self._open, self._text, self._link_from = [0], [], None
        self._read(html or "")

    def _read(self, html: str) -> None:
        at = 0
        while at < len(html):
            tag = _TAG.search(html, at)
            self._text.append(html[at : tag.start() if tag else len(html)])
            if not tag:
                break
            at = tag.end()
            name = (tag["name"] or "").lower()
            if name in ("svg", "math") and _closes_itself(tag["rest"]):
                continue
            if name in _RAW and not tag["end"]:
                end = re.compile(f"</{name}\\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif name in BLOCKS:
                self._flush()
                self._close(name) if tag["end"] else self._start(name, tag["rest"])
            elif name == "a":
                self._flush_link()
                self._link_from = None if tag["end"] else len(self._text)
            elif name in ("br", "img", "input"):
                self._text.append(" ")
        self._flush()

    def _flush_link(self) -> None:
        if self._link_from is not None:
            self.linked[self._open[-1]] += sum(map(len, self._text[self._link_from :]))
            self._link_from = len(self._text)

    def _flush(self) -> None:
        """Ends the block of text that is open; character references are decoded first."""
        self._flush_link()
        text = " ".join(unescape("".join(self._text)).split())
        if text:
            self.blocks.append((self._open[-1], text))
        self._text = []
        if self._link_from is not None:
            self._link_from = 0

    def _start(self, name: str, rest: str) -> None:
        if name in ("html", "body") and name in (self.tags[node] for node in self._open):
            return
        ends = _ENDS.get(name, set()) | {"p"}
        while self.tags[self._open[-1]] in ends:
            self._open.pop()
        words = _TOKEN.findall(" ".join("".join(values) for values in _ATTRIBUTE.findall(rest))) if "=" in rest else ()
        self.tags.append(name)
        self.parents.append(self._open[-1])
        self.kinds.append(frozenset(_TOKEN_KIND[w.lower()] for w in words if w.lower() in _TOKEN_KIND))
        self.linked.append(0)
        if name not in _EMPTY:
            self._open.append(len(self.tags) - 1)

    def _close(self, name: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[depth]] == name:
                del self._open[depth:]
                return
            if self.tags[self._open[depth]] in _HOLDERS and name not in _HOLDERS:
                return

    def features(self) -> np.ndarray:
        """One row per node: its tag and attribute words, those of the nodes around it, and how
        much text its subtree holds, how dense, how much of it linked, and how its siblings are."""
        n = len(self.tags)
        own = np.zeros((n, 4))  # characters, blocks, punctuation marks, characters in links
        for node, text in self.blocks:
            own[node, :3] += len(text), 1, len(_MARKS.findall(text))
        own[:, 3] = self.linked
        below, nodes = own.copy(), np.ones(n)
        for node in range(n - 1, 0, -1):
            below[self.parents[node]] += below[node]
            nodes[self.parents[node]] += nodes[node]
        children = np.bincount(np.array(self.parents[1:], int), minlength=n) if n > 1 else np.zeros(n)
        rows, seen = [], np.zeros(n)
        above = np.zeros((n, len(_TAG_KINDS) + len(TOKENS)))
        depth = np.zeros(n)
        for node, (tag, parent, kinds) in enumerate(zip(self.tags, self.parents, self.kinds)):
            itself = [float(tag in kind) for kind in _TAG_KINDS] + [float(k in kinds) for k in range(len(TOKENS))]
            if parent >= 0:
                above[node] = above[parent]
                depth[node] = depth[parent] + 1
                seen[parent] += 1
            chars, blocks, marks, linked = below[node]
            siblings = children[parent] if parent >= 0 else 1
            around = below[parent][0] if parent >= 0 else chars
            rows.append(
                [
                    *itself,
                    *above[node],
                    math.log1p(chars),
                    chars / nodes[node],
                    chars / max(1, blocks),
                    marks / max(1, chars) * 100,
                    linked / max(1, chars),
                    depth[node],
                    siblings,
                    (seen[parent] if parent >= 0 else 1) / siblings,
                    chars / max(1, around),
                ]
            )
            above[node] = np.maximum(above[node], itself)
        return np.array(rows)
