import os
from collections import Counter, defaultdict

from auditlake.operators import compaction
from auditlake.operators.sinks import read_parts, write_parts
from auditlake.plans import events
from auditlake.sources.tables import read_table


def test_one_type_and_day_is_read_alone_and_bad_lines_are_set_apart(spark, data_dir, tmp_dir, capsys):
    root = os.path.join(data_dir, "sf0.001")
    table = events.write_timeline(spark, root, f"{tmp_dir}/timeline")
    one = table.where("state_part = 'event' and type_part = 'Login' and day_part = '2026-03-10'")
    one.explain("formatted")
    filters = next(line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters"))
    assert all(part in filters for part in ("state_part", "= Login)", "= 2026-03-10)"))
    assert {r["event_type"] for r in one.collect()} == {"Login"}
    bad = {(r["path"], r["line_no"]) for r in table.where("state_part = 'quarantine'").collect()}
    malformed = events.validate_event_lines(spark, root).where("reason = 'malformed'").collect()
    assert bad == {(r["path"], r["line_no"]) for r in malformed} and bad


def test_null_and_empty_partition_values_read_back_as_they_were(spark, tmp_dir):
    df = spark.createDataFrame([("", 1), (None, 2), ("none", 3), ("a/b", 4), ("007", 5)], "kind string, n int")
    write_parts(df, f"{tmp_dir}/t", {"part": df["kind"]})
    assert Counter(read_parts(spark, f"{tmp_dir}/t", df.schema, ["part"]).collect()) == Counter(df.collect())


def test_compaction_keeps_every_line_in_as_few_files_as_needed(spark, data_dir, tmp_dir):
    lines = read_table(spark, os.path.join(data_dir, "odd"), "event_lines").select("path", "line_no", "line")
    needed = compaction.files_needed(lines, file_bytes=4000)
    dealt = compaction.spread_over_files(lines, needed)
    write_parts(dealt, f"{tmp_dir}/t", compaction.groups(), gather=False)
    back = read_parts(spark, f"{tmp_dir}/t", lines.schema, compaction.groups())
    assert Counter(back.collect()) == Counter(lines.collect())
    expected = defaultdict(lambda: [set(), 0])
    for row in lines.collect():
        found = dict(s.split("=", 1) for s in row["path"].split("/") if "=" in s)
        day = "-".join(found.get(k, "") for k in "ymd")
        group = expected[found.get("eventType"), day]
        group[0].add(row["path"])
        group[1] += 1
    report = {(r["event_type"], str(r["day"])): r for r in compaction.compaction_report(back).collect()}
    assert {k: (r["source_files"], r["lines"]) for k, r in report.items()} == {k: (len(f), n) for k, (f, n) in expected.items()}
    assert all(r["files_after"] <= r["source_files"] for r in report.values())
    assert any(r["files_after"] > 1 for r in report.values())
