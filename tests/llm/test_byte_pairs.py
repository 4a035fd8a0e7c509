import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tiktoken import Encoding

from auditlake.llm import byte_pairs
from auditlake.llm.piece_starts import StateScan

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = ["'", "s", "t", "r", "e", "v", "l", "L", "x", " ", "  ", "\n", "\t", "1", "²", "!", "é", "中", "\xa0", "\x1c", "'re", "'ll", "🎉", "́"]
ODD_TEXTS = ["", None, "x" * 50_000 + " y", "中文字" * 9_000, " \n\n ", "<|endoftext|> it's'll 're", "\x00", "a \r\n  b  "]


@pytest.fixture(scope="module")
def library():
    ranks = byte_pairs.byte_pairs(byte_pairs.ranks_path()).ranks
    return Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_are_those_of_the_library_for_any_mix_of_signs(library):
    draw = random.Random(1)
    texts = ["".join(draw.choices(SIGNS, k=draw.randint(0, 12))) for _ in range(30_000)]
    texts += [f" a{chr(point)}1{chr(point)} {chr(point)}" for point in range(0x3000)]
    tokenizer = byte_pairs.byte_pairs(byte_pairs.ranks_path())
    found = []
    for _, _, ids, ends, counts in byte_pairs.encoded_groups(tokenizer, pa.array(texts)):
        assert ends[-1] == tokenizer.lengths[ids].sum()
        found += [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])]
    assert found == [library.encode_ordinary(text) for text in texts]


def test_whole_texts_come_back_and_every_token_knows_its_place(spark, library):
    rows = [(i, text, "clash") for i, text in enumerate(ODD_TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    tokens = docs.select("doc_id", "text", byte_pairs.encode(F.col("text")).alias("found"))
    for row in tokens.select("text", "found.*", byte_pairs.decode(F.col("found")).alias("back")).collect():
        data = (row["text"] or "").encode()
        ids, ends = (np.frombuffer(row[name], "<u4").tolist() for name in ("ids", "ends"))
        assert ids == library.encode_ordinary(row["text"] or "")
        assert row["back"] == data
        for number, first, end in list(zip(ids, [0, *ends], ends))[:50]:
            assert data[first:end] == library.decode_single_token_bytes(number)
    assert tokens.limit(0).select(byte_pairs.decode(F.col("found"))).count() == 0
    nothing = spark.createDataFrame([(None,)], "found struct<ids: binary, ends: binary>")
    assert nothing.select(byte_pairs.decode(F.col("found"))).first()[0] is None


def test_scan_gives_the_states_of_a_loop():
    draw = np.random.default_rng(2)
    table = draw.integers(0, 3, (4, 3))
    symbols = draw.integers(0, 4, 500)
    starts = np.zeros(500, int)
    starts[[0, 7, 8, 300]] = 4
    state, expected = 1, []
    for symbol, start in zip(symbols, starts):
        expected.append(state)
        state = table[symbol, 1 if start else state]
    assert StateScan(table, 1).states(symbols + starts).tolist() == expected


def test_digests_of_the_job(spark, library, tmp_path):
    from auditlake.llm import jobs

    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.token_round_trip(spark, str(tmp_path))
    assert dict(found.dtypes) == {"doc_id": "bigint", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    for row in found.collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == sha256(text.encode()).hexdigest()
