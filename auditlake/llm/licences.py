"""Licence notices in texts, found through the rare words that a text shares with licences.

Every licence word has postings: the licences and positions where it stands. The rarest licence
words of a text propose where a licence would begin; places on which several words agree are
then checked for the phrases that the licence can't do without.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.texts import text_function

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
RARE_WORDS = 8
MIN_SHARE = 0.6

_GNU = (
    "this program is free software you can redistribute it and or modify it under the terms of the gnu {0} public license "
    "as published by the free software foundation either version {1} of the license or at your option any later version"
)

# Opening words of common licence notices, and the phrases that must be in them, apart where there is a "...".
TEMPLATES = {
    "mit": [
        ("released under the mit license", "mit license"),
        (
            "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction",
            "permission is hereby granted free of charge",
        ),
    ],
    "apache-2.0": [("licensed under the apache license version 2 0", "apache license version 2 0")],
    "bsl-1.0": [
        ("distributed under the boost software license version 1 0", "boost software license version 1 0"),
        (
            "permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
            "and accompanying documentation covered by this license",
            "any person or organization obtaining a copy",
        ),
    ],
    "gpl-2.0": [("licensed under the gnu general public license version 2", "general public license version 2"),
                (_GNU.format("general", 2), "gnu general public license ... version 2 of the license")],
    "gpl-3.0": [("licensed under the gnu general public license version 3", "general public license version 3"),
                (_GNU.format("general", 3), "gnu general public license ... version 3 of the license")],
    "lgpl": [("licensed under the gnu lesser general public license", "lesser general public license"),
             (_GNU.format("lesser general", 3), "gnu lesser general public license ... of the license")],
    "agpl": [("licensed under the gnu affero general public license", "affero general public license"),
             (_GNU.format("affero general", 3), "gnu affero general public license ... of the license")],
    "mpl-2.0": [
        (
            "this source code form is subject to the terms of the mozilla public license v 2 0",
            "mozilla public license v 2 0",
        )
    ],
    "bsd": [
        (
            "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met",
            "redistribution and use in source and binary forms",
        )
    ],
    "isc": [
        (
            "permission to use copy modify and or distribute this software for any purpose with or without fee "
            "is hereby granted",
            "for any purpose with or without fee",
        )
    ],
    "unlicense": [
        (
            "this is free and unencumbered software released into the public domain",
            "free and unencumbered software",
        )
    ],
    "cc-by-nc": [("licensed under cc by nc 4 0", "cc by nc"), ("creative commons attribution noncommercial", "attribution noncommercial")],
    "cc-by-sa": [("licensed under cc by sa 4 0", "cc by sa"), ("creative commons attribution sharealike", "attribution sharealike")],
    "cc0": [("dedicated to the public domain under cc0 1 0 universal", "cc0 1 0")],
}

# Identifiers that a file's "SPDX-License-Identifier" line can name, by label.
SPDX = {
    "mit": ["mit"], "apache-2.0": ["apache 2 0"], "bsl-1.0": ["bsl 1 0"], "gpl-2.0": ["gpl 2 0"], "gpl-3.0": ["gpl 3 0"],
    "lgpl": ["lgpl 2 1", "lgpl 3 0"], "agpl": ["agpl 3 0"], "mpl-2.0": ["mpl 2 0"], "bsd": ["bsd 2 clause", "bsd 3 clause"],
    "isc": ["isc"], "unlicense": ["unlicense"], "cc-by-nc": ["cc by nc 4 0"], "cc-by-sa": ["cc by sa 4 0"], "cc0": ["cc0 1 0"],
}
for _label, _names in SPDX.items():
    TEMPLATES[_label] += [(f"spdx license identifier {name}",) * 2 for name in _names]

# Lower case for A-Z; everything below 128 but letters and digits separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def licence_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, lower-cased letters and anything beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


_BASE = {label: tuple(phrase.encode().split()) for phrase, label in BASE_PHRASES.items()}
_NOTICES = [
    (label, tuple(words.encode().split()), [tuple(phrase.encode().split()) for phrase in phrases.split("...")])
    for label, notices in TEMPLATES.items()
    for words, phrases in notices
]
VOCABULARY = frozenset(word for _, words, _ in _NOTICES for word in words).union(*_BASE.values())


def starts(text_words: list[bytes], phrase: tuple[bytes, ...]) -> list[int]:
    """Every place where the words of a phrase stand one after the other."""
    found, at = [], -1
    for _ in range(text_words.count(phrase[0])):
        at = text_words.index(phrase[0], at + 1)
        if tuple(text_words[at : at + len(phrase)]) == phrase:
            found.append(at)
    return found


class LicenceIndex:
    """Postings of licence words by position, with each word's rarity in the corpus."""

    def __init__(self, documents: int, found_in: dict[bytes, int]):
        self.rarity = {word: 1 + math.log((1 + documents) / (1 + found_in.get(word, 0))) for word in VOCABULARY}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for notice, (_, notice_words, _) in enumerate(_NOTICES):
            for position, word in enumerate(notice_words):
                self.postings[word].append((notice, position))

    def scan(self, text: str | None) -> dict:
        """Counts and places of the base phrases, all labels, and how well the best one fits."""
        text_words = licence_words(text)
        present = VOCABULARY.intersection(text_words)
        base = {label: starts(text_words, phrase) for label, phrase in _BASE.items() if present.issuperset(phrase)}
        base = {label: places for label, places in base.items() if places}
        places = [place for found in base.values() for place in found]
        scores = dict.fromkeys(base, 1.0) | self.notices(text_words, present)
        return {
            "n_words": len(text_words),
            "n_base": len(places),
            "first_word": min(places, default=None),
            "last_word": max(places, default=None),
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(scores)),
            "score": max(scores.values(), default=0.0),
        }

    def notices(self, text_words: list[bytes], present: frozenset[bytes]) -> dict[str, float]:
        """Labels of the licence notices in a text with the share of their words found in place."""
        possible = {i for i, (_, _, phrases) in enumerate(_NOTICES) if present.issuperset(chain(*phrases))}
        found: dict[str, float] = {}
        if not possible:
            return found
        # The rarest words of each notice that the text could hold, so that none is crowded out.
        rare = {
            word
            for i in possible
            for word in sorted(present.intersection(_NOTICES[i][1]), key=lambda w: (-self.rarity[w], w))[:RARE_WORDS]
        }
        agreed: dict[tuple[int, int], float] = defaultdict(float)
        for place, word in enumerate(text_words):
            if word in rare:
                for notice, position in self.postings[word]:
                    if notice in possible:
                        agreed[notice, place - position] += self.rarity[word]
        for (notice, start), weight in agreed.items():
            label, notice_words, phrases = _NOTICES[notice]
            sought = sum(sorted((self.rarity[w] for w in notice_words), reverse=True)[:RARE_WORDS])
            there = text_words[max(0, start) : start + len(notice_words)]
            if weight >= sought / 4 and all(starts(there, phrase) for phrase in phrases):
                pairs = zip(notice_words[max(0, -start) :], there)
                share = sum(self.rarity[a] for a, b in pairs if a == b) / sum(map(self.rarity.get, notice_words))
                if share >= MIN_SHARE:
                    found[label] = max(found.get(label, 0.0), min(1.0, share))
        return found


_present = text_function("array<binary>", lambda text: list(VOCABULARY.intersection(licence_words(text))))


def corpus_index(docs: DataFrame) -> LicenceIndex:
    """The index, with rarities from all documents; only one row per licence word is collected."""
    found = docs.select(F.explode(_present(docs["text"])).alias("word")).groupBy("word").count().collect()
    return LicenceIndex(docs.count(), {bytes(row["word"]): row["count"] for row in found})


def licence_scan(text: Column, index: LicenceIndex) -> Column:
    """A struct of what ``LicenceIndex.scan`` finds; a null text has no words and no labels."""
    fields = (
        "n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"
    )
    return text_function(fields, index.scan)(text)
