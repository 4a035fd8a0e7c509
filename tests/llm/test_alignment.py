from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from auditlake.llm import alignment
from auditlake.llm.byte_pairs import byte_pairs, ranks_path

TEXTS = [
    "The quick brown fox, 12,345.67 times!", "The quick brown fox ran", "naïve café 中文字 🎉🎉", "", None,
    "<s> literal </s> <|endoftext|>", "=" * 3000 + "-" * 777, "def f(x):\n    return x\n\n\n", " ", "a", "▁odd mark",
    "unbelievably interdisciplinary " * 400, "\x00 \x07 ﻿", "ﬁ ①", "The quick brown fox ran",
]


def test_groups_of_random_ends_equal_a_plain_merge():
    draw = np.random.default_rng(4)
    for steps in (1, 2, 7, 256):
        for _ in range(60):
            total = int(draw.integers(1, 80))
            a, b = (np.append(np.flatnonzero(draw.random(total - 1) < draw.random()) + 1, total) for _ in range(2))
            both = np.intersect1d(a, b)
            found = alignment.merge_groups(a, b, steps)
            assert [group.tolist() for group in found] == [np.searchsorted(both, ends).tolist() for ends in (a, b)]


def plain_groups(text, bytes_of_a, model):
    """(a ids, b ids) of each group, token by token."""
    if not text:
        return []
    a, b = model[0](" " + text), model[1](text)
    if b"".join(map(model[2].__getitem__, b)) != (" " + text).encode():
        return []
    groups, end_a, end_b, i, j, group = [], 0, 0, 0, 0, ([], [])
    while i < len(a) or j < len(b):
        if end_a <= end_b:
            group[0].append(a[i])
            end_a, i = end_a + len(bytes_of_a[a[i]]), i + 1
        else:
            group[1].append(b[j])
            end_b, j = end_b + len(model[2][b[j]]), j + 1
        if end_a == end_b:
            groups.append(group)
            group = ([], [])
    return groups


@pytest.fixture(scope="module")
def expected():
    import tiktoken

    from test_byte_pairs import PATTERN

    ranks = byte_pairs(ranks_path()).ranks
    library = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    b = alignment.pieces(alignment.pieces_path())
    model = (library.encode_ordinary, lambda text: b.model.encode(text), b.tokens)
    groups = [plain_groups(text, {number: token for token, number in ranks.items()}, model) for text in TEXTS]
    links = [Counter((x, y) for a, b in doc for x in a for y in b) for doc in groups]
    held = Counter(pair for doc in links for pair in doc)
    most = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    rows = []
    for doc, linked in zip(groups, links):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in doc)
        rows.append((
            sum(len(a) for a, _ in doc), sum(len(b) for _, b in doc), len(doc), linked.total(),
            sum(n for pair, n in linked.items() if held[pair] == most[pair[0]]),
            sum(n * held[pair] for pair, n in linked.items()), sha256(text.encode()).hexdigest() if doc else "",
        ))
    return rows


def test_alignment_equals_a_token_by_token_one(spark, expected, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 2000)
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    found = alignment.align(docs)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(row)[1:] for row in sorted(found.collect())] == expected


def test_empty_table(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert [tuple(r) for r in alignment.align(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect()] == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ]
