"""Token ids of whole texts, with each distinct word encoded once per Python worker."""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import regex
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "word_bpe_49k.json"
MAX_KNOWN_WORDS = 250_000
LONGEST_KNOWN = 64
TEXTS_TOGETHER = 64
TOKEN = np.dtype("<u4")

# The parts that the tokenizer splits words into before it merges characters.
_PART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class WordTokenizer:
    """Encodes texts with a tokenizer that never merges across white space.

    The ids of a text are then those of its words in a row, so words are looked up. A word seen
    first is encoded by the tokenizer itself; up to ``MAX_KNOWN_WORDS`` of them are remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = os.path.commonprefix(self.special)
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.closes[number] = token.endswith("</w>")
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; none for null or empty."""
        out: list[bytes] = []
        for first in range(0, len(texts), TEXTS_TOGETHER):
            together = texts[first : first + TEXTS_TOGETHER]
            split = [self._words(text or "") for text in together]
            ids = [list(map(self.known.get, text_words)) for text_words in split]
            new = {word for pair in zip(split, ids) if None in pair[1] for word, i in zip(*pair) if i is None}
            learned = self._learn(new) if new else {}
            for text, text_words, found in zip(together, split, ids):
                if text and not text_words:
                    found = [self._ids(text).tobytes()]
                elif None in found:
                    found = [learned[word] if i is None else i for word, i in zip(text_words, found)]
                out.append(b"".join(found))
        return out

    def _words(self, text: str) -> list[bytes]:
        """The words to look up; none where what becomes of a character depends on others.

        That is also so in the name of a special token, which the tokenizer gives the token's own id.
        """
        lower = text.lower()
        if self._names_special(text) or "Σ" in text or not (is_normalized("NFC", text) and is_normalized("NFC", lower)):
            return []
        return lower.encode().split()

    def _names_special(self, text: str) -> bool:
        return self.mark in text and any(name in text for name in self.special)

    def _ids(self, text: str) -> np.ndarray:
        self.tokenizer.encode_special_tokens = not self._names_special(text)  # the search for them is slow
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, TOKEN)

    def _learn(self, new_words: set[bytes]) -> dict[bytes, bytes]:
        """Encodes all new words in one call; each part of a word ends at a closing token."""
        new = list(new_words)
        n_parts = [len(_PART.findall(word.decode())) for word in new]
        ids = self._ids(" ".join(word.decode() for word in new))
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) == sum(n_parts):
            bounds = np.concatenate([[0], ends])[np.cumsum([0, *n_parts])].tolist()
            raw, size = ids.tobytes(), TOKEN.itemsize
            learned = {w: raw[a * size : b * size] for w, a, b in zip(new, bounds, bounds[1:])}
        else:
            learned = {word: self._ids(word.decode()).tobytes() for word in new}
        if len(self.known) < MAX_KNOWN_WORDS:
            self.known |= {word: i for word, i in learned.items() if len(word) <= LONGEST_KNOWN}
        return learned


def vocabulary_path(path: str | None = None) -> str:
    """The given tokenizer file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    return WordTokenizer(path)
