"""Multi-run loads: first run, no-op, new data, drift, strict failure."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from auditlake.operators import load


def table(spark, tmp_dir, key="s.t"):
    return load.Table(spark, tmp_dir, key)


def df_of(spark, rows, schema="id long, name string, ts timestamp"):
    return spark.createDataFrame(rows, schema)


def test_replace_rewrites_and_empty_source_keeps(spark, tmp_dir):
    t = table(spark, tmp_dir)
    load.load_replace(df_of(spark, [(1, "a", None), (1, "a", None)]), t)
    load.load_replace(df_of(spark, [(2, "b", None)]), t)
    assert [r.id for r in t.read().collect()] == [2]
    assert load.load_replace(None, t, source_empty=True)["action"] == "skipped"
    assert [r.id for r in t.read().collect()] == [2]
    assert len(t.history()) == 2


def test_append_first_run_then_increment_then_noop(spark, tmp_dir):
    t = table(spark, tmp_dir)
    d1 = datetime(2026, 3, 1)
    d2 = datetime(2026, 3, 2)
    load.load_append(df_of(spark, [(1, "a", d1), (2, "b", None)]), t, "ts")
    assert t.read().count() == 2
    r = load.load_append(df_of(spark, [(1, "a", d1), (3, "c", d2), (4, "tie", d1), (5, "null", None)]), t, "ts")
    assert r["action"] == "appended" and r["rows_written"] == 1
    assert sorted(x.id for x in t.read().collect()) == [1, 2, 3]
    assert load.load_append(df_of(spark, [(3, "c", d2)]), t, "ts")["action"] == "skipped"


def test_append_drift_rebuilds_or_fails(spark, tmp_dir):
    t = table(spark, tmp_dir)
    load.load_append(df_of(spark, [(1, "a", datetime(2026, 3, 1))]), t, "ts")
    wider = spark.createDataFrame([(1, "a", datetime(2026, 3, 1), "x"), (2, "b", datetime(2026, 3, 3), "y")],
                                  "id long, name string, ts timestamp, siteLuid string")
    with pytest.raises(load.DriftError):
        load.load_append(wider, t, "ts", strict=True)
    assert t.read().columns == ["id", "name", "ts"]
    r = load.load_append(wider, t, "ts")
    assert r["action"] == "rebuilt" and t.read().count() == 2 and "siteLuid" in t.read().columns


def test_snapshot_newer_older_and_strict(spark, tmp_dir):
    t = table(spark, tmp_dir, "entity.users")
    base = df_of(spark, [(1, "a", None)])
    assert load.load_snapshot(base, t, "2026-06-08T14:00:00Z", None)["action"] == "loaded"
    assert load.load_snapshot(base, t, "2026-06-07T14:00:00Z", "2026-06-08T14:00:00Z")["action"] == "skipped"
    wider = spark.createDataFrame([(1, "a", "s")], "id long, name string, siteLuid string")
    with pytest.raises(load.DriftError):
        load.load_snapshot(wider, t, "2026-06-09T14:00:00Z", "2026-06-08T14:00:00Z", strict=True)
    assert t.current().marks["snapshot_time"] == "2026-06-08T14:00:00Z"
    r = load.load_snapshot(wider, t, "2026-06-09T14:00:00Z", "2026-06-08T14:00:00Z")
    assert r["action"] == "loaded" and t.current().marks["snapshot_time"] == "2026-06-09T14:00:00Z"
    assert t.read().columns == ["id", "name", "siteLuid"]


def test_int_widths_do_not_drift(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(1,)], "x long")
    assert load.drift(a, b).count() == 0
    c = spark.createDataFrame([("1",)], "x string")
    assert [(r.column, r.change) for r in load.drift(a, c).collect()] == [("x", "type_changed")]


def test_marks_parse(spark):
    rows = [("a", "increment_mark", "2026-03-15T00:00:00Z", datetime(2026, 1, 1)),
            ("a", "increment_mark", "1773532800", datetime(2026, 1, 2)),
            ("b", "increment_mark", "1773792000000", datetime(2026, 1, 1)),
            ("c", "increment_mark", "last tuesday", datetime(2026, 1, 1)),
            ("d", "increment_mark", None, datetime(2026, 1, 1))]
    marks = spark.createDataFrame(rows, "table_key string, mark_kind string, mark_value string, recorded_at timestamp")
    got = {r.table_key: (r.mark_value, r.mark_ts, r.first_run) for r in load.high_water_mark(marks).collect()}
    assert got["a"][0] == "1773532800" and got["a"][1].replace(tzinfo=None) == datetime(2026, 3, 15)
    assert got["b"][1].replace(tzinfo=None) == datetime(2026, 3, 18)
    assert got["c"][2] and got["d"][2]


def test_new_rows_filter_pushes_down(spark, tmp_dir):
    path = f"{tmp_dir}/src"
    df_of(spark, [(1, "a", datetime(2026, 3, 1)), (2, "b", datetime(2026, 3, 20))]).write.parquet(path)
    src = spark.read.parquet(path)
    rows = load.new_rows(src, "ts", "1773532800")
    assert [r.id for r in rows.collect()] == [2]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(ts" in plan
