import random

from auditlake.llm import repeats


def text(draw, n):
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n)]


def chunks(text):
    names = ("digest", "first_word", "end_word")
    return [dict(zip(names, row)) for row in zip(*(column.tolist() for column in repeats.chunks(text)))]


def test_chunks_cover_the_text_and_resist_shifts():
    words = text(random.Random(1), 3000)
    whole, shifted = chunks(" ".join(words)), chunks("new words " + "\n".join(words))
    assert [c["first_word"] for c in whole[1:]] == [c["end_word"] for c in whole[:-1]]
    assert whole[-1]["end_word"] == 3000 and 500 < len(whole) < 1100
    assert len({c["digest"] for c in whole} - {c["digest"] for c in shifted}) <= 3
    assert chunks(None) == chunks(" \n") == [] and len(chunks("x" * 100_000)) == 1


def test_passages_of_fifty_words_are_found_and_clean_texts_left_alone(spark):
    draw = random.Random(2)
    rows, holders = [], {}
    for i in range(200):  # forty passages of 55 words, each in two or more texts of their own
        words = text(draw, draw.randint(30, 300))
        if i < 100:
            at = draw.randint(0, len(words))
            words[at:at] = text(random.Random(1000 + i % 40), 55)
            holders[i] = at
        rows.append((i, " ".join(words), "z"))
    line = " ".join(text(draw, 12))  # a short common line is no passage
    rows += [(i, f"{line}\n{' '.join(text(draw, 50))}", "z") for i in range(300, 330)]
    rows += [(400, None, None), (401, "", None), (5, rows[5][1], "z"), (150, rows[150][1], "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    found = repeats.repeated_passages(docs).collect()
    assert {r["doc_id"] for r in found} <= set(holders) and len({r["doc_id"] for r in found}) >= 97
    for r in found:
        assert holders[r["doc_id"]] - 1 <= r["first_word"] and r["n_words"] <= 56
        assert r["first_doc_id"] == r["doc_id"] % 40 and r["removable"] == (r["doc_id"] >= 40)
    assert repeats.repeated_passages(docs.limit(0)).count() == 0


def test_chunks_shared_with_a_different_text_each_are_no_passage(spark):
    words = text(random.Random(3), 120)
    rows = [(0, " ".join(words))]
    for i in range(10, 110, 10):  # each holds twenty of the words, among others of its own
        own = random.Random(i)
        rows.append((i, " ".join([*text(own, 30), *words[i - 10 : i + 10], *text(own, 30)])))
    assert repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
