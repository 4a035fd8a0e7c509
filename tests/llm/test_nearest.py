import numpy as np
from pyspark.sql import functions as F

from auditlake.llm import nearest


def test_recall_order_and_scores(spark):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(6000, 32)).astype(np.float32)
    vectors[3000:3400] = vectors[3000]  # one very common vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = nearest.nearest(df, F.col("vec_id") % 50 == 0).toPandas().sort_values(["query_id", "rank"])
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for query, found in got.groupby("query_id"):
        cosines = unit @ unit[query]
        cosines[query] = -9
        best = np.lexsort((np.arange(len(cosines)), -cosines.round(12)))[:5]
        assert found["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(found["score"], cosines[found["vec_id"]], rtol=0, atol=1e-12)
        hits += len(set(best) & set(found["vec_id"]))
        if 3000 <= query < 3400:  # ties go to the smaller ids
            assert found["vec_id"].tolist() == [i for i in range(3000, 3006) if i != query][:5]
    assert got["query_id"].nunique() == 120 and hits / 600 >= 0.9


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [2.0, 0.0])]
    rows += [(7, [1.0, 1.0]), (50, []), (100, [1.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest(df, F.col("vec_id") % 50 == 0).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in sorted(got)] == [(0, 1, 6), (0, 2, 7)]
    assert nearest.nearest(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
