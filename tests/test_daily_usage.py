import pytest

from auditlake.operators import daily_usage
from auditlake.operators.load import Table


def lines(spark, *files):
    """Made-up logins: (file, day, user) each; repeated ones count each time."""
    rows = [(n, f"siteLuid=s/y=2026/m=01/d=09/h=00/eventType=Login/{file}", n, f'{{"timestamp":"2026-01-{day:02d}T01:00:00Z","userId":{user}}}')
            for n, (file, day, user) in enumerate(files)]
    return spark.createDataFrame(rows, "line_id long, path string, line_no int, line string")


def usage(table):
    return {r["day"].day: (r["events"], r["users"], r["last_run"]) for r in daily_usage.daily_usage(table).collect()}


def test_late_files_add_to_their_day_and_others_stay(spark, tmp_dir, monkeypatch):
    table = Table(spark, tmp_dir, "usage.daily")
    first = [("a", 1, '"u"'), ("a", 1, '"u"'), ("a", 2, '"u"'), ("a", 2, "null")]
    assert daily_usage.refresh(lines(spark, *first), table) == 1
    assert usage(table) == {1: (2, 1, 1), 2: (2, 1, 1)}
    untouched = [d for d in table.current().dirs if d.endswith("01-02")]
    late = [*first, ("b", 1, '"v"'), ("b", 1, '"u"'), ("b", 3, '"v"')]

    def broken(*_args, **_kw):
        raise OSError("made up: no commit")

    with monkeypatch.context() as patch:
        patch.setattr(table, "commit", broken)
        with pytest.raises(OSError):
            daily_usage.refresh(lines(spark, *late), table)
    assert usage(table) == {1: (2, 1, 1), 2: (2, 1, 1)}
    assert daily_usage.refresh(lines(spark, *late), table) == 2
    assert usage(table) == {1: (4, 2, 2), 2: (2, 1, 1), 3: (1, 1, 2)}
    assert untouched[0] in table.current().dirs
    assert daily_usage.refresh(lines(spark, *late), table) == 0


def test_raw_lines_are_not_moved_to_find_those_of_new_files(spark):
    lines = spark.createDataFrame([(1, "a", 1, "{}"), (2, "b", 1, "{}")], "line_id long, path string, line_no int, line string")
    files = lines.where("path = 'b'").select("path")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more files than Spark would send to all tasks by itself
    try:
        rows = daily_usage.rows_of(lines, files)
        assert [row.path for row in rows.collect()] == ["b"]
        plan = rows._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.index("SortMergeJoin") < plan.index("from_json") < plan.index("BroadcastHashJoin")
