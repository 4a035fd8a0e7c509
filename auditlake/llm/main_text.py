"""The main text of web pages: which blocks of a page belong to its article.

Boosted trees score every node of the page. The choice is then made over the whole tree at once:
a node can only be kept within kept nodes, and a subtree goes as soon as what speaks against it
outweighs what speaks for all within it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column

from auditlake.llm.boosting import BoostedTrees
from auditlake.llm.markup import Page
from auditlake.llm.sample_pages import KEEP, Layout
from auditlake.llm.texts import batch_function

TRAINING_PAGES = 400
_KNOWN = re.compile(r'<([a-z0-9]+)[^>]* data-known="(\w)"')


def labelled_nodes(seeds: range) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the nodes of sample pages, one page per seed."""
    rows, labels = [], []
    for seed in seeds:
        html = Layout(seed).page()
        page = Page(html)
        rows.append(page.features())
        labels += [1.0, *(float(label == KEEP) for _, label in _KNOWN.findall(html))]
    return np.concatenate(rows), np.array(labels)


@lru_cache(maxsize=1)
def article_model() -> BoostedTrees:
    """The node model, trained on ``TRAINING_PAGES`` sample pages; the same in every run."""
    return BoostedTrees().fit(*labelled_nodes(range(TRAINING_PAGES)))


def kept_nodes(page: Page, scores: np.ndarray) -> np.ndarray:
    """The nodes to keep: those of the best tree around the root, by the sum of their scores.

    A node weighs as much as the blocks of text that stand directly in it, and a little if there
    are none, so that wrappers follow what they hold.
    """
    weight = np.full(len(scores), 0.1)
    for node, _ in page.blocks:
        weight[node] = max(1.0, weight[node] + 1)
    worth = weight * scores
    for node in range(len(scores) - 1, 0, -1):
        worth[page.parents[node]] += max(0.0, worth[node])
    kept = np.ones(len(scores), bool)
    for node in range(1, len(scores)):
        kept[node] = kept[page.parents[node]] and worth[node] > 0
    return kept


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The article of each page, its blocks joined by line ends; empty if there is none."""
    parsed = [Page(html) for html in pages]
    scores = model.score(np.concatenate([page.features() for page in parsed])) if parsed else np.empty(0)
    texts, at = [], 0
    for page in parsed:
        kept = kept_nodes(page, scores[at : at + len(page.tags)])
        at += len(page.tags)
        texts.append("\n".join(text for node, text in page.blocks if kept[node]))
    return texts


def main_text(html: Column) -> Column:
    """The main text of the pages in a column of HTML; empty for null, empty or textless pages."""
    model = article_model()

    def extract(pages: list[str | None]) -> list[str]:
        return [text for at in range(0, len(pages), 100) for text in main_texts(pages[at : at + 100], model)]

    return batch_function("string", extract)(html)
