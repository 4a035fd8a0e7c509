"""Where a byte-pair tokenizer splits texts, found for millions of characters at once.

The split pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
Read from left to right it is a small automaton: each character's class takes it from one state to
the next, and the state and the class together tell whether a piece starts. A class is thus a
function from states to states, and functions can be composed in any grouping. So the states at all
characters come from a scan that doubles its reach at each step, rather than from a loop over them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tiktoken import Encoding

# Classes of characters; those with letters of their own can take part in 's, 't, 'm, 'd, 're, 've, 'll.
LETTER, NUMBER, OTHER, SPACE, BLANK, APOSTROPHE, STMD, RV, E, L = range(10)
N_CLASSES = 10
# States: what the characters read so far end in.
FREE, LETTERS, NUMBERS, OTHERS, AFTER_BLANK, OPEN, OPEN_RV, OPEN_L, CLOSED = range(9)
N_STATES = 9


def _next_states() -> np.ndarray:
    """The state after each class (row) from each state (column).

    An apostrophe that starts a piece opens a contraction; any other belongs to the marks before it.
    """
    after = np.repeat([[LETTERS], [NUMBERS], [OTHERS], [FREE], [AFTER_BLANK], [OPEN]] + [[LETTERS]] * 4, N_STATES, axis=1)
    after[APOSTROPHE, [OTHERS, AFTER_BLANK, OPEN]] = OTHERS
    after[STMD, OPEN] = after[E, OPEN_RV] = after[L, OPEN_L] = CLOSED
    after[RV, OPEN], after[L, OPEN] = OPEN_RV, OPEN_L
    return after


def _starts_piece() -> np.ndarray:
    """Whether a character of each class (row) starts a piece after each state (column).

    White space after white space starts none here, and a contraction of two letters is joined
    afterwards: both depend on the next character.
    """
    starts = np.ones((N_CLASSES, N_STATES), bool)
    starts[[SPACE, BLANK], FREE] = starts[[SPACE, BLANK], AFTER_BLANK] = False
    starts[[LETTER, NUMBER, OTHER, APOSTROPHE, STMD, RV, E, L], AFTER_BLANK] = False
    for letter in (LETTER, STMD, RV, E, L):
        starts[letter, [LETTERS, OPEN_RV, OPEN_L]] = False
    starts[NUMBER, NUMBERS] = False
    starts[[[OTHER], [APOSTROPHE]], [OTHERS, OPEN]] = False
    starts[STMD, OPEN] = False
    return starts


class StateScan:
    """Finds an automaton's state before every symbol of a long row by composing functions.

    All functions that symbols can compose to are numbered once, with a table of their products.
    Each symbol has a second number, for the start of a text: they forget what came before.
    """

    def __init__(self, next_states: np.ndarray, first_state: int):
        restarted = np.repeat(next_states[:, [first_state]], next_states.shape[1], axis=1)
        found = {}
        for function in map(tuple, np.vstack([next_states, restarted]).tolist()):
            found.setdefault(function, len(found))
        self.of_symbol = np.array([found[tuple(f)] for f in np.vstack([next_states, restarted]).tolist()], np.uint8)
        products, done = {}, 0
        while done < len(found):
            functions = list(found)
            for i, one in enumerate(functions):
                for j, two in enumerate(functions):
                    if (i, j) not in products:
                        products[i, j] = found.setdefault(tuple(two[state] for state in one), len(found))
            done = len(functions)
        size = len(found)
        if size > 256:
            raise ValueError("the automaton has too many functions for a byte each")
        self.products = np.array([products[i, j] for i in range(size) for j in range(size)], np.uint8)
        self.size = np.uint16(size)
        self.constant = np.array([len(set(function)) == 1 for function in found])
        self.value = np.array([function[0] for function in found], np.uint8)
        self.first_state = first_state

    def states(self, symbols: np.ndarray) -> np.ndarray:
        """The state before each symbol; the first symbol must be one that starts a text."""
        reached = self.of_symbol[symbols]
        step = 1
        while step < len(reached) and not self.constant[reached].all():
            further = reached.copy()
            further[step:] = self.products[reached[:-step] * self.size + reached[step:]]
            reached, step = further, 2 * step
        before = np.empty(len(reached), np.uint8)
        before[:1] = self.first_state
        before[1:] = self.value[reached[:-1]]
        return before


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point, by the tokenizer library's own Unicode tables."""
    points = np.delete(np.arange(0x110000, dtype="<u4"), np.arange(0xD800, 0xE000))
    every = points.tobytes().decode("utf-32-le")
    single_bytes = {bytes([i]): i for i in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, number in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        members = bytes(Encoding("members", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}).encode_ordinary(every))
        classes[np.frombuffer(members.decode().encode("utf-32-le"), "<u4")] = number
    for characters, number in ((" ", BLANK), ("'", APOSTROPHE), ("stmd", STMD), ("rv", RV), ("e", E), ("l", L)):
        classes[[ord(character) for character in characters]] = number
    return classes


_STARTS = _starts_piece()
_scan = StateScan(_next_states(), FREE)


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """The places in ``points`` (code points of texts in a row) at which a piece starts.

    ``text_starts`` are the places at which the texts start; empty texts must be left out.
    """
    if not len(points):
        return np.empty(0, np.int64)
    classes = character_classes()[points]
    symbols = classes.copy()
    symbols[text_starts] += N_CLASSES
    states = _scan.states(symbols)
    starts = _STARTS[classes, states]
    # A contraction of two letters: its first letter was taken for a piece of its own.
    closing = np.flatnonzero(((classes == E) & (states == OPEN_RV)) | ((classes == L) & (states == OPEN_L)))
    starts[closing] = starts[closing - 1] = False
    # The last of several white spaces goes with, or stands before, what follows it in the text.
    white = (classes == SPACE) | (classes == BLANK)
    followed = ~white[1:]
    followed[text_starts[1:] - 1] = False
    starts[:-1] |= white[:-1] & followed
    starts[text_starts] = True
    return np.flatnonzero(starts)
