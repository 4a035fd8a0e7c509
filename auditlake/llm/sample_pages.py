"""Pages written from random layouts, so that it is known which of their nodes hold the article.

They cover what sites wrap around an article in many spellings: menus, frames, side columns,
adverts, notices, forms and reader comments. The text is random; only its shape matters.
"""

from __future__ import annotations

import random

KEEP, DROP = "k", "d"
# Elements that say what they are for without a class or id.
TELLING = frozenset("article main nav footer header aside form dialog".split())


class Layout:
    """Writes one page; every element carries ``data-known`` with its label."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int, sentence: bool = True) -> str:
        out = ["".join(self.random.choices("aeioubcdlmnrst", k=self.random.randint(2, 9))) for _ in range(self.random.randint(low, high))]
        for i in range(9, len(out), self.random.choice([7, 10, 14, 1000])):
            out[i] += self.random.choice([".", ",", " |"])
        return " ".join(out) + ("." if sentence and self.random.random() < 0.7 else "")

    def element(self, label: str, tags: str, names: str, content: str) -> str:
        tag, name = self.random.choice(tags.split()), self.random.choice(names.split() or [""])
        if tag in TELLING and self.random.random() < 0.5:
            name = ""
        attribute = f' {self.random.choice(["class", "id", "class"])}="{name}"' if name else ""
        return f'<{tag}{attribute} data-known="{label}">{content}</{tag}>'

    def links(self, label: str = DROP) -> str:
        entries = (f'<a href="/x">{self.words(1, 3, False)}</a>' for _ in range(self.random.randint(2, 9)))
        if self.random.random() < 0.7:
            return f'<ul data-known="{label}">' + "".join(f'<li data-known="{label}">{e}</li>' for e in entries) + "</ul>"
        return " | ".join(entries)

    def some_links(self) -> str:
        return self.links() if self.random.random() < 0.5 else ""

    def fields(self) -> str:
        if self.random.random() < 0.3:
            return self.words(1, 12)
        return "<input>".join(
            self.element(DROP, "label button label p", "", self.words(1, 4, False)) for _ in range(self.random.randint(1, 4))
        )

    def paragraphs(self, label: str, low: int, high: int, tags: str = "p p p p blockquote") -> str:
        return "".join(
            self.element(label, tags, "", self.words(1, 6 if self.random.random() < 0.2 else 90))
            for _ in range(self.random.randint(low, high))
        )

    def clutter(self) -> str:
        """One part of a page that is not the article."""
        part = self.random.randrange(8)
        short, prose = self.words(2, 20), self.paragraphs(DROP, 1, 3)
        if part == 0:
            return self.element(DROP, "nav nav div ul", "menu main-nav navbar breadcrumbs", self.links())
        if part == 1:
            return self.element(DROP, "footer footer div", "footer site-footer copyright", f"&copy; {short}{self.some_links()}")
        if part == 2:
            return self.element(DROP, "header div", "site-header masthead header", short + self.some_links())
        if part == 3:
            return self.element(DROP, "aside div section", "sidebar widget related-posts", prose + self.some_links())
        if part == 4:
            return self.element(DROP, "div div section aside", "ad ads advert banner-ad sponsored promo", short)
        if part == 5:
            return self.element(DROP, "div div dialog", "cookie-notice alert consent popup notice", short)
        if part == 6:
            return self.element(DROP, "form form div", "search login newsletter-signup subscribe", self.fields())
        comments = "".join(
            self.element(DROP, "div li article", "comment reply", self.paragraphs(DROP, 1, 2))
            for _ in range(self.random.randint(1, 5))
        )
        return self.element(DROP, "section div", "comments discussion respond", comments)

    def article(self) -> str:
        inside = [f'<h1 data-known="{KEEP}">{self.words(1, 12, False)}</h1>', self.paragraphs(KEEP, 0, 9)]
        if self.random.random() < 0.4:
            items = "".join(self.element(KEEP, "li", "", self.words(1, 15)) for _ in range(self.random.randint(2, 5)))
            inside.append(f'<ul data-known="{KEEP}">{items}</ul>' + self.paragraphs(KEEP, 1, 4, "p h2 pre p"))
        if self.random.random() < 0.4:
            inside.insert(self.random.randint(1, len(inside)), self.clutter())
        if self.random.random() < 0.6:
            return self.element(KEEP, "article article main", self.random.choice(["", "post", "entry content"]), "".join(inside))
        return self.element(KEEP, "div section", "content post entry article-body story main", "".join(inside))

    def page(self) -> str:
        parts = [self.clutter() for _ in range(self.random.randint(1, 5))]
        parts.insert(self.random.randint(0, len(parts)), self.article())
        body = "".join(parts)
        for _ in range(self.random.randint(0, 2)):
            body = self.element(KEEP, "div", self.random.choice(["wrapper", "page", "container", "row", "site"]), body)
        return f'<html><head><title>x</title></head><body data-known="{KEEP}">{body}</body></html>'
