import random

import numpy as np

from auditlake.llm import similar_texts as st
from auditlake.llm.components import components


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    """Smallest linked id of every document, by comparing all pairs."""
    sets, label = [(i, shingles(t)) for i, t in rows], {i: i for i, _ in rows}
    changed = True
    links = [
        (i, j) for i, a in sets for j, b in sets if i < j and a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    while changed:
        changed = False
        for i, j in links:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    return label


def test_shingle_sets_have_the_right_size():
    draw = random.Random(8)
    for _ in range(300):
        text = draw.choice([" ", "\n\t"]).join(draw.choice(["a", "B", "b", "é", "xyz"]) for _ in range(draw.randint(0, 30)))
        found = st.shingle_set(f" {text}\n")
        assert len(found) == len(shingles(text)) and (np.sort(found) == found).all()
    assert (st.shingle_set("A b c d") == st.shingle_set("a  B C\nD")).all()
    assert len(st.shingle_set("z" * 200_000)) == 1


def test_groups_equal_a_comparison_of_all_pairs(spark):
    """A common passage, chains of edits, one large group of near copies, exact copies and odd rows."""
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcdefg", k=3))
    passage = [word() for _ in range(60)]
    rows, base = [], [word() for _ in range(90)]
    for i in range(120):  # near copies of one text
        copy = base.copy()
        copy[draw.randrange(90)] = word()
        rows.append(copy)
    chain = [word() for _ in range(80)]
    for i in range(25):  # each link is similar to the next only
        chain = chain[4:] + [word() for _ in range(4)]
        rows.append(chain)
    for i in range(120):  # unrelated texts around the same passage, some of them mostly passage
        rows.append([word() for _ in range(draw.choice([3, 10, 80]))] + passage)
    for i in range(80):  # one base with a run of own words, about as long as a link allows
        own, at = draw.randint(4, 16), draw.randrange(70)
        rows.append(base[:at] + [word() for _ in range(own)] + base[at + draw.randint(0, own) :])
    texts = [" ".join(r) for r in rows] + ["one two", "One  TWO", "", "", None, None, "a b c d e", "\n \t"]
    draw.shuffle(texts)
    numbered = list(enumerate(texts, 10))
    docs = spark.createDataFrame([(i, t, "z") for i, t in numbered], "doc_id long, text string, component_id string")
    got = {r["doc_id"]: r for r in st.similar_texts(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == groups(numbered)
    assert all(got[i]["n_shingles"] == len(shingles(t)) for i, t in numbered)

    kept = st.distinct_documents(docs.union(docs.limit(5)))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups(numbered).values()))


def test_texts_are_moved_in_less_space_than_their_shingle_sets(spark, monkeypatch):
    """Hashes don't compress, so whole sets would take most of the disk that the comparison needs."""
    draw, tables = random.Random(4), []
    base = [draw.choice(["river", "stone", "harbour", "window", "letter", "garden"]) for _ in range(600)]
    rows = [(i, " ".join(base[:i] + ["own"] + base[i:])) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stored = st.stored
    monkeypatch.setattr(st, "stored", lambda table, name: tables.append(stored(table, name)) or tables[-1])
    assert {r["component_id"] for r in st.similar_texts(docs).collect()} == {0}
    moved = [t for t in tables if t.columns[0] == "doc_id" and len(t.columns) == 2 and t.dtypes[1][1] == "binary"]
    size = sum(t.selectExpr(f"coalesce(sum(length({t.columns[1]})), 0)").collect()[0][0] for t in moved)
    assert 0 < size < 4 * sum(len(st.shingle_set(text)) for _, text in rows)


def test_common_shingles_lengthen_the_prefix():
    sets = np.sort(np.random.default_rng(1).integers(0, 2**62, 100, np.uint64))
    common = sets >> np.uint64(16)
    usual, _ = st.prefix(sets, common[:0], common[:0].astype(np.int64))
    need, first = st.prefix(sets, common[:90], np.full(len(common[:90]), 10))
    assert need >= usual and len(first) == 100 - 75 + need
    assert st.prefix(sets[:1], common, np.full(len(common), 10))[0] == 1


def test_a_level_of_common_shingles_that_is_too_large_is_left_out(spark, monkeypatch):
    rows = [(i, "one two three four five six seven eight") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(st.common_shingles(docs)[0]) == 4
    monkeypatch.setattr(st, "MOST_COMMON_KEPT", 3)
    assert [len(found) for found in st.common_shingles(docs)] == [0, 0]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert st.similar_texts(docs).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(70, 60), (60, 60)], "a long, b long")
    assert dict(map(tuple, components(links).collect())) == {**dict.fromkeys(range(41), 0), 60: 60, 70: 60}
