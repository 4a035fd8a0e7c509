"""Line-first cleaning: lines that fail a rule go, and so do texts that lose too much by it."""

from __future__ import annotations

import re
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.texts import WHITE_SPACE, text_function, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LOST_PERCENT = 40

_WEIGHTS = np.random.default_rng(1).integers(1, 2**63, (3, 2), np.uint64) * np.uint64(2) + np.uint64(1)
_SENTENCE_MARK = re.compile(r"[.,;:!?…。，、！？；：।॥؟،؛۔።፣།་၊။។]")  # also of Chinese, Indic, Arabic, Ethiopic, Tibetan, Burmese, Khmer
SHORT_LINE = 4  # words; shorter lines may repeat, as in verse, lists and code
_SHOUT = re.compile(r"[!?]{2,}")
_SEPARATORS = "|»›•·>"
_NAVIGATION = re.compile(
    r"(?i)^\W*(home|menu|next|previous|back to top|read more|share|log ?in|sign (in|up)|register|search|"
    r"contact us|about us|skip to (main )?content|subscribe|follow us)\W*$"
)
_BOILERPLATE = re.compile(
    r"(?i)\b(cookie policy|(uses?|accept( all)?) cookies|privacy policy|terms (of use|of service|and conditions)|"
    r"enable javascript|javascript is (disabled|required)|lorem ipsum|click here to)\b"
)
_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lost_chars long, base_failed boolean, kept boolean"
)


def line_fault(line: str) -> str | None:
    """The rule that a line with words fails, or None.

    ``symbols``: over a tenth of it is made of symbols; ``repetition``: over a third of its
    words repeat the word before; ``punctuation``: a long run of words without any mark, or
    marks doubled on most words; ``navigation``: menu entries between separators or a lone menu
    word; ``boilerplate``: a short line with a stock phrase.
    """
    line_words = line.split()
    n_words = len(line_words)
    if n_words <= 4 and _NAVIGATION.match(line) or (
        any(map(line.__contains__, _SEPARATORS)) and sum(map(line_words.count, _SEPARATORS)) * 4 >= n_words
    ):
        return "navigation"
    if sum(map(line.count, SYMBOLS)) * 10 > len(line):
        return "symbols"
    if n_words >= 6 and sum(map(eq, line_words, line_words[1:])) * 3 > n_words:
        return "repetition"
    if n_words >= 30 and not _SENTENCE_MARK.search(line) or (
        ("!" in line or "?" in line) and len(_SHOUT.findall(line)) * 2 > n_words
    ):
        return "punctuation"
    if n_words <= 40 and _BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(text_words: list[bytes]) -> np.ndarray:
    """Marks the words that stand in a window of eight found twice or more in the text.

    Windows are compared by 64-bit hashes of their words' numbers in this text.
    """
    n = len(text_words)
    marked = np.zeros(n, bool)
    if n <= WINDOW:
        return marked
    number = dict(zip(text_words, range(1, n + 1)))
    numbers = np.fromiter(map(number.__getitem__, text_words), np.uint64, n)
    windows = numbers
    for gap, (left, right) in zip((1, 2, 4), _WEIGHTS):  # of 2, then 4, then 8 words
        windows = windows[:-gap] * left + windows[gap:] * right
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(again):
        starts = np.flatnonzero(np.isin(windows, again))
        for k in range(WINDOW):
            marked[starts + k] = True
    return marked


def assess(text: str | None) -> dict:
    """All measures of one text, the verdict on it, and the text without its failing lines.

    Lines equal to an earlier line go with those that fail a rule, and their characters count as
    lost; only short and indented lines may repeat, since verse, lists and code need them. Words in repeated passages have a limit of their own. A null text has no words and stays
    null.
    """
    text_words, whole = words(text), text or ""
    chars = len(whole) - sum(map(whole.count, WHITE_SPACE))
    seen: set[str] = set()
    left, n_dup_lines, lost = [], 0, 0
    for line in whole.split("\n"):
        bare = line.strip(WHITE_SPACE)
        again = bool(bare) and line in seen
        n_dup_lines += again
        seen.add(line)
        surplus = again and not line[0].isspace() and len(bare.split()) >= SHORT_LINE
        if bare and (surplus or line_fault(bare)):
            lost += len(line) - sum(map(line.count, WHITE_SPACE))
        else:
            left.append(line)
    repeated = repeated_words(text_words)
    n_repeat = int(repeated.sum())
    base_failed = len(text_words) < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * len(text_words)
    return {
        "n_words": len(text_words),
        "word_chars": chars,
        "n_symbols": sum(map(whole.count, SYMBOLS)),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat,
        "lost_chars": lost,
        "base_failed": base_failed,
        "kept": not base_failed and 100 * lost <= MAX_LOST_PERCENT * chars,
        "cleaned": None if text is None else "\n".join(left),
    }


_measure = text_function(_FIELDS, assess)
_clean = text_function(f"{_FIELDS}, cleaned string", assess)


def text_quality(text: Column) -> Column:
    """A struct of every measure of ``assess`` and the verdict ``kept``, without the text."""
    return _measure(text)


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents worth keeping, with their failing lines removed; same columns.

    Null and empty texts go, as they have no words. Repeated rows are judged alike. Every other
    column passes through, whatever its name; ``n_chars`` is set anew where there is one.
    """
    judged = docs.select(F.struct("*").alias("doc"), _clean(docs["text"]).alias("found")).where("found.kept")
    return with_text(judged, docs.columns, F.col("found.cleaned"))


def with_text(nested: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The columns of the struct ``doc``, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return nested.select(*(new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in columns))
