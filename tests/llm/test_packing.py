import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from auditlake.llm import packing
from auditlake.llm.tokens import WordTokenizer, vocabulary_path

ODD_TEXTS = [
    "İstanbul ΣΑΣ don't I'll,x  y\xa0z ﬁ été 12,3 \x1c\x1d a\x1cb <|endoftext|> ...,,, ok.",
    "它是 中文。",
    "ñ's 'S ʼn ǅ é",
    "  a 　b\x85c",
    "x" * 5000,
    "",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def test_looked_up_words_give_the_tokenizers_ids(tokenizer):
    found = WordTokenizer(vocabulary_path()).encode([*ODD_TEXTS, *ODD_TEXTS, None])
    for text, ids in zip(ODD_TEXTS * 2, found):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert found[-1] == b""


def test_the_name_of_a_special_token_gives_its_id():
    (ids,) = WordTokenizer(vocabulary_path()).encode(["one <|endoftext|> two"])
    assert np.frombuffer(ids, "<u4").tolist()[1] == 49407


def test_fillings_use_every_piece_once_and_fit():
    draw = random.Random(3)
    for _ in range(100):
        capacity = draw.randint(1, 40)
        counts = {draw.randint(1, capacity): draw.randint(1, 9) for _ in range(draw.randint(0, 8))}
        used = Counter()
        found = packing.fillings(counts, capacity)
        for filling, times in found:
            assert sum(length * copies for length, copies in filling.items()) <= capacity and times > 0
            used.update({length: copies * times for length, copies in filling.items()})
        assert used == counts


def test_fillings_are_as_few_as_possible_where_best_fit_is_not():
    # Best fit puts 6 + 4, then 5 + 3 and 3 + 2 + 2 ... ; the best packing wastes nothing.
    counts = {6: 2, 5: 2, 3: 2, 2: 4, 4: 1}
    assert sum(times for _, times in packing.fillings(counts, 10)) == -(-sum(k * v for k, v in counts.items()) // 10)


def test_packed_pieces_fill_sequences_without_gaps(spark, tokenizer):
    words = "one two three four five six seven eight nine ten "
    rows = [(i, words * (i % 37)) for i in range(300)] + [(7, words), (7, words), (900, None), (901, words * 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.token_pieces(docs, capacity=256)
    out = packing.pack(pieces.withColumnRenamed("start", "kept"), 256).toPandas()
    assert len(out) == pieces.count()
    places = out.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, sequence in places:
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 256
    assert out["sequence_id"].nunique() <= -(-out["length"].sum() // 256) + 1
    whole = out[out["doc_id"] == 901].sort_values("piece")
    ids = np.frombuffer(b"".join(whole["ids"]), "<u4").tolist()
    assert ids == [*tokenizer.encode(words * 900, add_special_tokens=False).ids, 0]
    assert packing.pack(pieces.limit(0)).count() == 0
