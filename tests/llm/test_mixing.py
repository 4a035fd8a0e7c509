import random

import pytest
from pyspark.sql import functions as F

from auditlake.llm import mixing


def test_targets_share_what_capped_sources_leave():
    # 1.5 * 100 = 150 words at weights 3, 1, 2, 3; the first source stops at 2 * 10.
    targets = mixing.source_targets({"a": 10, "b": 50, "c": 40, None: 0})
    assert targets == {"a": 20.0, "b": 50.0, "c": 80.0, None: 0.0} and sum(targets.values()) == 150
    assert mixing.source_targets({}) == {}


def test_flow_meets_the_targets_at_least_cost():
    """Overlapping sets: what only one source can use leaves the shared words to the other."""
    given = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 0}, {"a": 10.0, "b": 10.0})
    assert given == {("a",): 10, ("a", "b"): 10, ("b",): 0}
    turned = mixing.route({("a", "b"): 10, ("a",): 10}, {"a": 10.0, "b": 10.0})
    assert turned == {("a", "b"): 10, ("a",): 10}


def repeats(given, sets):
    return sum(max(0, given[m] - size) for m, size in sets.items())


def test_flow_is_never_dearer_than_any_whole_number_flow():
    draw = random.Random(4)
    for _ in range(60):
        sets = {m: draw.randint(0, 3) for m in [("a",), ("b",), ("a", "b")]}
        targets = {"a": float(draw.randint(0, 5)), "b": float(draw.randint(0, 5))}
        best = (-1, 0)
        for a in range(2 * sets["a",] + 1):
            for b in range(2 * sets["b",] + 1):
                for to_a in range(2 * sets["a", "b"] + 1):
                    for to_b in range(2 * sets["a", "b"] + 1 - to_a):
                        if a + to_a <= targets["a"] and b + to_b <= targets["b"]:
                            cost = repeats({("a",): a, ("b",): b, ("a", "b"): to_a + to_b}, sets)
                            best = max(best, (a + b + to_a + to_b, -cost))
        given = mixing.route(sets, targets)
        assert (sum(given.values()), -repeats(given, sets)) == best


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    names = ["hot"] * 6 + ["x", "y", None, ""]
    rows = [(i, "w " * int(draw.expovariate(1 / 60)), draw.choice(names), i) for i in range(1500)]
    return spark.createDataFrame([*rows, (2000, None, "x", 0)], "doc_id long, text string, source string, copies long")


def test_sources_come_near_their_targets_and_reruns_agree(spark, docs):
    found = mixing.mix(docs, F.array("source"))
    taken = found.documents.toPandas()
    assert taken["copies"].between(0, 2).all() and len(taken) == docs.count()
    by_source = taken.assign(source=[s[0] for s in taken["sources"]], words=taken["copies"] * taken["size"])
    words = by_source.groupby("source", dropna=False)["words"].sum()
    for row in found.targets.collect():
        got = words[words.index.isna()].iloc[0] if row["source"] is None else words[row["source"]]
        assert abs(got - row["target"]) <= 3
    again = mixing.mix(docs.repartition(7), F.array("source")).documents.toPandas()
    assert dict(zip(taken["doc_id"], taken["copies"])) == dict(zip(again["doc_id"], again["copies"]))


def test_a_document_too_long_for_the_rest_keeps_no_other_out(spark):
    """18,000 words are to be taken a second time; drawn late, the long text is over and short ones fill them."""
    rows = [(i, "w " * 10, "a") for i in range(2000)] + [(5000, "w " * 16000, "a")]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.array("source"))
    taken = found.documents.agg(F.sum(F.col("copies") * F.col("size"))).first()[0]
    assert 0 <= found.targets.first()["target"] - taken < 10


def test_mixed_documents_are_repeated_whole(spark, docs):
    out = mixing.mix_documents(docs)
    assert out.columns == docs.columns
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix(docs, F.array("source")).documents.collect()}
    got = {r["doc_id"]: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert got == {i: n for i, n in copies.items() if n}
    assert mixing.mix_documents(docs.limit(0)).count() == 0
