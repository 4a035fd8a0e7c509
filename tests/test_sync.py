import pytest

from auditlake.operators.load import Table
from auditlake.operators.retention import remove_old_rows
from auditlake.operators.sync import sync, sync_newer


def rows(spark, *days, event="x"):
    found = [(None if day is None else f"2026-01-{day:02d}", event) for day in days]
    return spark.createDataFrame(found, "t string, event string").selectExpr("cast(t as timestamp) as event_time", "event")


def days_of(table):
    return sorted(-1 if r["event_time"] is None else r["event_time"].day for r in table.read().collect())


def lost_after_write(rows, target, marks):
    """A made-up fault: the rows are written, but the connection breaks before they are committed."""
    target.stage(rows)
    raise ConnectionError("made up")


@pytest.fixture()
def tables(spark, tmp_dir):
    source = Table(spark, f"{tmp_dir}/warehouse", "activity.events")
    source.write_version(rows(spark, 1, 2, 2), "append", {}, True)
    return source, Table(spark, f"{tmp_dir}/destination", "activity.events")


def test_a_failed_insert_repeats_and_loses_nothing(spark, tables):
    source, target = tables
    assert sync(source, target, "update").action == "replace"
    source.write_version(rows(spark, 3), "append", {}, True)
    source.write_version(rows(spark, 3, None), "append", {}, True)
    failed = sync(source, target, "update", lost_after_write)
    assert (failed.action, failed.outcome, failed.rows_sent) == ("insert", "failed", 0) and "made up" in failed.error
    assert days_of(target) == [1, 2, 2]
    again = sync(source, target, "update")
    assert (again.action, again.rows_sent) == ("insert", 3)
    assert days_of(target) == [-1, 1, 2, 2, 3, 3]
    assert sync(source, target, "update").action == "skip"


def test_upsert_sends_the_whole_table_after_a_failed_insert(spark, tables):
    source, target = tables
    sync(source, target)
    source.write_version(rows(spark, 4), "append", {}, True)
    done = sync(source, target, "upsert", lost_after_write)
    assert (done.action, done.outcome, done.rows_sent) == ("replace", "success", 4)
    assert days_of(target) == [1, 2, 2, 4] and sync(source, target).action == "skip"


def test_removed_rows_make_the_next_sync_whole(spark, tables):
    source, target = tables
    sync(source, target)
    source.write_version(rows(spark, 9), "replace", {}, False)
    assert sync(source, target).action == "replace" and days_of(target) == [9]
    source.set_marks({"seen": "1"})
    assert sync(source, target).action == "skip" and days_of(target) == [9]
    with pytest.raises(ValueError):
        sync(source, target, "sideways")


def test_marks_move_with_their_rows(spark, tables):
    source, target = tables
    done, mark = sync_newer(source, target, "2026-01-01T12:00:00Z", "event_time")
    assert (done.action, done.rows_sent, mark) == ("insert", 2, "2026-01-02T00:00:00Z")
    source.write_version(rows(spark, 5, None), "append", {}, True)
    done, kept = sync_newer(source, target, None, "event_time", "update", lost_after_write)
    assert (done.outcome, kept) == ("failed", mark)
    done, mark = sync_newer(source, target, None, "event_time")
    assert (done.action, done.rows_sent, mark) == ("insert", 1, "2026-01-05T00:00:00Z")
    assert sync_newer(source, target, None, "event_time")[0].action == "skip"
    assert days_of(target) == [2, 2, 5]


def test_a_first_sync_and_a_missing_mark_send_everything(spark, tables, tmp_dir):
    source, target = tables
    done, mark = sync_newer(source, target, None, "event_time")
    assert (done.action, done.rows_sent, mark) == ("replace", 3, "2026-01-02T00:00:00Z")
    snapshot = Table(spark, f"{tmp_dir}/warehouse", "entity.users")
    snapshot.write_version(rows(spark, 1), "snapshot", {"snapshot_time": "2026-01-03T00:00:00Z"}, False)
    copy = Table(spark, f"{tmp_dir}/destination", "entity.users")
    assert sync_newer(snapshot, copy, "2026-01-04T00:00:00Z")[0].action == "skip"
    assert sync_newer(snapshot, copy, "2026-01-02T00:00:00Z")[0].action == "replace"
    assert sync_newer(snapshot, copy, "2026-01-02T00:00:00Z")[0].action == "skip"


def test_retention_rewrites_only_files_with_old_rows(spark, tmp_dir):
    table = Table(spark, tmp_dir, "activity.events")
    for days in ((1, 2), (2, 20, None), (21, 30)):
        table.write_version(rows(spark, *days).coalesce(1), "append", {}, True)
    before = set(table.current().dirs)
    gone = remove_old_rows(table, "event_time", 14)
    assert (gone.rows_kept, gone.rows_removed) == (4, 3) and gone.cutoff == 1_768_521_600_000_000
    assert days_of(table) == [-1, 20, 21, 30]
    untouched = [d for d in table.current().dirs if any(d.startswith(old + "/") for old in before)]
    assert len(untouched) == 1 and len(table.current().dirs) == 2
    version = table.current().version
    assert remove_old_rows(table, "event_time", 14).rows_removed == 0 and table.current().version == version


def test_retention_of_tables_without_times_and_failed_rewrites(spark, tmp_dir, monkeypatch):
    table = Table(spark, tmp_dir, "activity.events")
    assert remove_old_rows(table, "event_time", 14).cutoff is None
    table.write_version(rows(spark, None, None), "append", {}, True)
    assert remove_old_rows(table, "event_time", 14).rows_kept == 2
    table.write_version(rows(spark, 1, 30).coalesce(1), "append", {}, True)

    def broken(*_):
        raise OSError("made up: storage is full")

    monkeypatch.setattr(table, "stage", broken)
    with pytest.raises(OSError):
        remove_old_rows(table, "event_time", 14)
    assert days_of(table) == [-1, -1, 1, 30]
