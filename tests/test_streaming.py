"""The streaming append job survives a stop and restart without losing or repeating files."""

import os
import time

from auditlake.operators import presets
from auditlake.operators.load import Table
from auditlake.streaming.events import read_appended, start_batches, stream_events
from auditlake.streaming.permissions import current_permissions, stream_permissions


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_restart_resumes_without_repeats(spark, tmp_dir):
    src = f"{tmp_dir}/lake"
    d1 = f"{src}/pod=a/siteLuid=s/y=2026/m=03/d=01/h=00/eventType=background_job/f1.txt"
    # Made-up event lines for the test, one of them deliberately truncated.
    write(d1, '{"eventTime":"2026-03-01T00:00:00Z","jobLuid":"A","eventState":"Queued"}\n\n{"bad":\n'
              '{"eventTime":"2026-03-01T00:00:00Z","jobLuid":"A","eventState":"Queued"}\n')
    m = presets.background_jobs()
    q = stream_events(spark, src, m, f"{tmp_dir}/t", f"{tmp_dir}/ck", f"{tmp_dir}/q")
    q.awaitTermination()
    assert read_appended(spark, f"{tmp_dir}/t", m).count() == 2
    q = stream_events(spark, src, m, f"{tmp_dir}/t", f"{tmp_dir}/ck", f"{tmp_dir}/q")
    q.awaitTermination()
    assert read_appended(spark, f"{tmp_dir}/t", m).count() == 2
    write(f"{src}/pod=a/siteLuid=s/eventType=bridge_job/y=2026/m=02/d=01/h=00/late.json",
          '{"eventTime":"2026-02-01T00:00:00Z","jobLuid":"B","eventState":"Queued"}')
    q = stream_events(spark, src, m, f"{tmp_dir}/t", f"{tmp_dir}/ck", f"{tmp_dir}/q")
    q.awaitTermination()
    rows = read_appended(spark, f"{tmp_dir}/t", m).collect()
    assert sorted(r.jobLuid for r in rows) == ["A", "A", "B"]
    bad = spark.read.parquet(f"{tmp_dir}/q/batch_id=*").collect()
    assert [(r.line_no, r.reason) for r in bad] == [(2, "malformed")]


def test_a_file_of_several_splits_is_read_by_several_tasks_with_exact_line_numbers(spark, tmp_dir):
    # Made-up event lines, every hundredth deliberately truncated.
    text = "".join('{"bad":\n' if n % 100 == 7 else f'{{"eventTime":"2026-03-01T00:00:00Z","jobLuid":"j{n}"}}\n' for n in range(4000))
    write(f"{tmp_dir}/lake/eventType=background_job/big.txt", text)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(f"{tmp_dir}/lake").rdd.getNumPartitions() > 4
        query = stream_events(spark, f"{tmp_dir}/lake", presets.background_jobs(), f"{tmp_dir}/t", f"{tmp_dir}/ck", f"{tmp_dir}/q")
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    jobs = [row.jobLuid for row in read_appended(spark, f"{tmp_dir}/t", presets.background_jobs()).collect()]
    assert sorted(jobs) == sorted(f"j{n}" for n in range(4000) if n % 100 != 7)
    bad = spark.read.parquet(f"{tmp_dir}/q/batch_id=*").collect()
    assert sorted(row.line_no for row in bad) == list(range(7, 4000, 100))
    assert {row.path for row in bad} == {"eventType=background_job/big.txt"}


def test_many_small_files_share_tasks_and_only_lines_in_scope_come(spark, tmp_dir):
    for n in range(300):
        write(f"{tmp_dir}/lake/d={n}/eventType=background_job/f.txt", f'{{"jobLuid":"j{n}"}}\n')
        write(f"{tmp_dir}/lake/d={n}/eventType=View/f.txt", '{"siteId":"s"}\n')
    seen = []

    def count(lines, batch_id):
        seen.append((lines.rdd.getNumPartitions(), lines.count()))

    start_batches(spark, f"{tmp_dir}/lake", presets.background_jobs(), count, f"{tmp_dir}/ck").awaitTermination()
    (parts, rows), = seen
    assert rows == 300 and parts <= spark.sparkContext.defaultParallelism + 1


def test_malformed_lines_are_written_while_the_batch_is_processed(spark, tmp_dir):
    write(f"{tmp_dir}/lake/eventType=background_job/f.txt", '{"jobLuid":"a"}\n{"bad":\n')  # made up, one line truncated
    seen = []

    def wait_for_quarantine(lines, batch_id):
        until = time.monotonic() + 30
        while not seen and time.monotonic() < until:
            seen.extend(name for name in os.listdir(tmp_dir) if name == "q")
            time.sleep(0.05)

    start_batches(spark, f"{tmp_dir}/lake", presets.background_jobs(), wait_for_quarantine, f"{tmp_dir}/ck", f"{tmp_dir}/q").awaitTermination()
    assert seen == ["q"]
    assert [row.line_no for row in spark.read.parquet(f"{tmp_dir}/q/batch_id=*").collect()] == [1]


def test_a_late_grant_does_not_undo_a_newer_withdrawal(spark, tmp_dir):
    def change(day, granted, who, actor="a"):
        return (f'{{"eventTime":"2026-01-{day:02d}T00:00:00Z","granted":{granted},"siteLuid":"s","objLuid":"o",'
                f'"grantee":"{who}","capability":"Read","actorUserLuid":"{actor}"}}\n')

    table = Table(spark, f"{tmp_dir}/warehouse", "activity.permissions")

    def run(name, *lines):
        write(f"{tmp_dir}/lake/eventType=permission_change/{name}", "".join(lines))
        stream_permissions(spark, f"{tmp_dir}/lake", table, f"{tmp_dir}/ck").awaitTermination()
        return {r.grantee: (r.granted_at.day, r.granted_by) for r in current_permissions(table).collect()}

    assert run("1.txt", change(5, "false", "u"), change(3, '"yes"', "v", "x"), change(3, "true", "v", "y")) == {"v": (3, "y")}
    assert run("2.txt", change(4, "true", "u"), change(3, "false", "v"), change(1, "true", "w")) == {"w": (1, "a")}
    assert run("3.txt", change(6, "true", "u"), change(6, "true", "u")) == {"u": (6, "a"), "w": (1, "a")}
