from datetime import datetime

from pyspark.sql import functions as F

from auditlake.functions import paths
from auditlake.operators.mapping import source_regex
from auditlake.operators.landing import relayout

import re


def one(spark, path, expr):
    return spark.createDataFrame([(path,)], "path string").select(expr.alias("v")).collect()[0]["v"]


def test_segments_are_anchored(spark):
    p = "pod=k7nb/siteLuid=abc/y=2025/m=11/d=30/h=02/eventType=Login/part-0001.json"
    assert one(spark, p, paths.segment("path", "d")) == "30"
    assert one(spark, p, paths.segment("path", "siteLuid")) == "abc"
    assert one(spark, "pod=x/y=2025/eventType=a", paths.segment("path", "siteLuid")) is None
    assert one(spark, p, paths.type_key("path")) == "eventType"
    assert one(spark, p, paths.layout("path")) == "date_first"
    s = "pod=k7nb/siteLuid=abc/eventType=Login/y=2025/m=11/d=30/h=02/part-0001.json"
    assert one(spark, s, paths.layout("path")) == "schema_first"


def test_path_hour(spark):
    assert one(spark, "y=2025/m=11/d=30/h=02/f", paths.path_hour("path")).replace(tzinfo=None) == datetime(2025, 11, 30, 2)
    assert one(spark, "y=2025/m=3/d=5/f", paths.path_hour("path")).replace(tzinfo=None) == datetime(2025, 3, 5, 0)
    assert one(spark, "y=2025/m=13/d=5/f", paths.path_hour("path")) is None
    assert one(spark, "y=2025/m=xx/d=5/f", paths.path_hour("path")) is None
    assert one(spark, "pod=a/eventType=x/f", paths.path_hour("path")) is None


def test_neutral_path_matches_both_layouts(spark):
    a = "pod=p/siteLuid=s/y=2026/m=03/d=01/h=02/eventType=Login/f.txt"
    b = "pod=p/siteLuid=s/eventType=Login/y=2026/m=03/d=01/h=02/f.txt"
    c = "pod=p\\siteLuid=s\\y=2026\\m=03\\d=01\\h=02\\eventType=Login\\f.txt"
    na, nb, nc = (one(spark, x, paths.neutral_path("path")) for x in (a, b, c))
    assert na == nb == nc
    assert one(spark, "/" + a, paths.neutral_path("path")) != na


def test_folder_patterns():
    def match(folder, name, path, recursive=True):
        return re.search(source_regex(folder, name, recursive), path) is not None

    p = "pod=k5/siteLuid=s/y=2026/m=03/d=01/h=02/eventType=Login/part.txt"
    assert match("pod=*/**/eventType=Login", "*.*", p)
    assert match("eventType=Login", "*.txt", p)
    assert not match("eventType=Logout", "*", p)
    assert not match("eventType=Login", "*.json", p)
    assert match("", "*", p)
    assert match("pod=k5/*", "*", p)
    assert not match("pod=k5/siteLuid=s", "*", p, recursive=False)
    assert match("*/*/*/*/*/*/eventType=Login", "*", p, recursive=False)
    assert not match("**/eventType=Log", "*", p)


def test_relayout_reasons(spark):
    rows = [
        (1, "pod=p/siteLuid=s/y=2026/m=03/d=01/h=02/eventType=Login/f.txt"),
        (2, "/pod=p/y=2026/m=03/d=01/h=02/eventType=Login/f.txt"),
        (3, "pod=p/../y=2026/m=03/d=01/h=02/eventType=Login/f.txt"),
        (4, "pod=p/y=2026/m=3/d=01/h=02/eventType=Login/f.txt"),
        (5, "pod=p/y=2026/m=03/d=01/h=02/f.txt"),
        (6, "pod=p/eventType=Login/y=2026/m=03/d=01/h=02/f.txt"),
        (7, "pod=p\\y=2026\\m=03\\d=01\\h=02\\entityType=users\\part.parquet"),
        (8, "C:/pod=p/y=2026/m=03/d=01/h=02/eventType=Login/f.txt"),
    ]
    df = spark.createDataFrame(rows, "listing_id long, path string")
    got = {r.listing_id: (r.new_path, r.reason) for r in relayout(df).collect()}
    assert got[1] == ("pod=p/siteLuid=s/eventType=Login/y=2026/m=03/d=01/h=02/f.txt", None)
    assert got[2] == (None, "absolute")
    assert got[3] == (None, "traversal")
    assert got[4] == (None, "malformed_date")
    assert got[5] == (None, "no_type")
    assert got[6] == ("pod=p/eventType=Login/y=2026/m=03/d=01/h=02/f.txt", None)
    assert got[7] == ("pod=p/entityType=users/y=2026/m=03/d=01/h=02/part.parquet", None)
    assert got[8] == (None, "absolute")
