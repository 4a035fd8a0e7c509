import random

from auditlake.llm import quality

CLEAN = "The harbour was quiet that morning, and the boats lay still. " * 1 + (
    "A man walked along the pier with his dog, counting gulls. Nobody else had come down yet, for it was cold."
)


def covered(words):
    """Words in eight-word windows found twice or more, by comparing all windows."""
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    marked = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(marked)


def test_repeated_words_match_a_comparison_of_all_windows():
    draw = random.Random(1)
    for _ in range(200):
        words = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 40))]
        assert quality.repeated_words(words).sum() == covered(words)


def test_lines_fail_for_the_reason_that_shows():
    assert quality.line_fault("This### is%%% full&&& of$$$ symbols***") == "symbols"
    assert quality.line_fault("STOP!! LOOK!! NOW!!") == "punctuation"
    assert quality.line_fault("Home | News | Sport | About") == "navigation"
    assert quality.line_fault("Read more") == "navigation"
    assert quality.line_fault("We use cookies, see our privacy policy.") == "boilerplate"
    assert quality.line_fault("very very very very long long long long") == "repetition"
    assert quality.line_fault("A plain sentence about a harbour.") is None


def test_measures_of_a_text():
    text = "a#b c\n\n  \nx y\nx y\n"
    found = quality.assess(text)
    assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"]) == (4, 10, 1, 1)
    assert found["base_failed"] and not found["kept"]


def test_null_empty_and_long_texts():
    assert quality.assess(None)["n_words"] == 0 and quality.assess(None)["cleaned"] is None
    assert not quality.assess("")["kept"]
    numbered = " ".join(f"word{i}," for i in range(200_000))
    assert quality.assess(numbered)["kept"]


def test_clean_documents_keeps_columns_rows_and_good_text(spark):
    rows = [
        (1, CLEAN + "\nHome | News | Sport", "en", 5, "x"),
        (1, CLEAN + "\nHome | News | Sport", "en", 5, "x"),
        (2, None, None, None, None),
        (3, "MENU!! " * 40, "en", 1, "y"),
        (4, "", None, 0, "z"),
    ]
    # Extra columns carry the names that the operator uses itself.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, found string")
    kept = quality.clean_documents(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(1, CLEAN, "en", len(CLEAN), "x")] * 2
    assert quality.clean_documents(docs.limit(0)).count() == 0


def test_other_scripts_and_code_are_not_harmed():
    draw = random.Random(1)
    hindi = " ".join("".join(draw.choices("कखगघचछजझ", k=4)) for _ in range(60)) + " ।"
    assert quality.assess(hindi)["kept"]
    code = "def f(x):\n    if x:\n        return 0\n    return 1\n\ndef g(y):\n    if y:\n        return 0\n    return 2\n# what both do, in short\n"
    assert quality.assess(code)["cleaned"] == code and quality.assess(code)["n_dup_lines"] == 1
