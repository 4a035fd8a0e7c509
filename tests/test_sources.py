"""File readers: raw event files, directories of tables, lookup pages."""

import os

from auditlake.functions import values


def test_list_files_and_edges_match_the_files(spark, tmp_dir):
    from auditlake.sources.catalog import file_edges, list_files

    root = f"{tmp_dir}/lake"
    base = f"{root}/pod=p/siteLuid=007/y=2026/m=03/d=01/h=02/entityType=users"
    os.makedirs(base)
    spark.createDataFrame([(1, "a")], "id long, name string").coalesce(1).write.parquet(f"{tmp_dir}/pq")
    part = [f for f in os.listdir(f"{tmp_dir}/pq") if f.endswith(".parquet")][0]
    os.rename(f"{tmp_dir}/pq/{part}", f"{base}/part-0.parquet")
    # A deliberately truncated part, made up for the test.
    with open(f"{base}/part-1.parquet", "wb") as f:
        f.write(b"PAR1x")
    got = {r.path: r for r in file_edges(list_files(spark, root), root).collect()}
    good = got["pod=p/siteLuid=007/y=2026/m=03/d=01/h=02/entityType=users/part-0.parquet"]
    bad = got["pod=p/siteLuid=007/y=2026/m=03/d=01/h=02/entityType=users/part-1.parquet"]
    assert bytes(good.head_bytes) == b"PAR1" and bytes(good.tail_bytes) == b"PAR1"
    assert bad.size_bytes == 5 and bytes(bad.tail_bytes) == b"AR1x"


def test_nested_values_under_keys_with_a_quote(spark):
    df = spark.createDataFrame([("""{"it's": {"b": 1, "a": [2]}}""",)], "line string")
    v = values.parse_object("line")["it's"]
    assert df.select(values.text_in_order(v, df["line"], "it's", literal=True)).first()[0] == '{"a":[2],"b":1}'
