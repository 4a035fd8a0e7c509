"""Erasure of locked accounts, against a plain walk through each parsed line."""

import json
import os

import pytest

from auditlake.operators import erasure, load

# Accounts and log lines made up for these tests.
NAMES = ["ann.lee@corp.example", "ann lee", "al", 'a "b" é']
LINES = [
    ('{"actor": " Ann.Lee@corp.example ", "n": 1.0, "deep": [{"by": "AL", "ipAddress": "x"}], "ipAddress": {"v": ["al", 1]}, "z": 2}', 3),
    ('{"al": "other", "note": "ann lee was here", "clientIp": "10.0.0.1"}', None),
    ('{"by": "A \\"B\\" \\u00e9", "actorUserId" : 7}', 1),
    ('{"by": "ann lee", "big": 12345678901234567890.5, "a:": "x:", "empty": ""}', 1),
    ('{"by": "somebody", "cut off ANN LEE', 0),
    ('{"by": "somebody", "cut off', None),
    ("", None),
    ("[1]", None),
    ("{}", None),
]


def plain(line, names):
    """(action, values erased, new object) of a line, or None if it stays."""
    count = 0

    def walk(value):
        nonlocal count
        if isinstance(value, dict):
            return {k: walk(v) for k, v in value.items()}
        if isinstance(value, list):
            return [walk(v) for v in value]
        if isinstance(value, str) and value.strip(" ").lower() in names:
            count += 1
            return "erased"
        return value

    try:
        record = json.loads(line)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return ("removed", 0, None) if any(name in line.lower() for name in names) else None
    new = walk(record)
    return ("changed", count, new | {k: None for k in erasure.PERSONAL_KEYS if k in new}) if count else None


def result(rows):
    return {(r["line_id"], r["action"], r["values_erased"], json.dumps(r["line"] and json.loads(r["line"]), sort_keys=True)) for r in rows}


def test_hand_made_lines(spark, tmp_dir):
    rows = [(i, "f", i, line) for i, (line, _) in enumerate(LINES)]
    log = load.Table(spark, tmp_dir, "raw.log")
    one, two = (spark.createDataFrame(part, "line_id long, path string, line_no int, line string").coalesce(1) for part in (rows, [(99, "g", 0, "{}")]))
    log.write_version(one, "replace", {}, False)
    log.write_version(two, "append", {}, True)
    names = spark.createDataFrame([(n,) for n in NAMES], "identifier string")
    found = erasure.erase_accounts(log, names, f"{tmp_dir}/scratch").collect()
    assert {r["line_id"]: r["values_erased"] for r in found} == {i: n for i, (_, n) in enumerate(LINES) if n is not None}
    want = {(i, *p[:2], json.dumps(p[2], sort_keys=True)) for i, (line, _) in enumerate(LINES) if (p := plain(line, NAMES))}
    assert result(found) == want
    assert '"big": 12345678901234567890.5, "a:": "x:"' in next(r["line"] for r in found if r["line_id"] == 3)

    before, after = log.history()[-2:]
    new = {r["line_id"]: r["line"] for r in log.read().collect()}
    changed = {r["line_id"]: r["line"] for r in found}
    assert new == {i: changed.get(i, line) for i, _, _, line in [*rows, (99, "g", 0, "{}")] if changed.get(i, line) is not None}
    assert [d for d in after.dirs if d.startswith(before.dirs[1])]  # the file without such lines was taken over
    assert erasure.erase_accounts(log, names, f"{tmp_dir}/again").count() == 0
    assert log.current().version == after.version


def test_a_failed_rewrite_keeps_the_log(spark, tmp_dir, monkeypatch):
    log = load.Table(spark, tmp_dir, "raw.log")
    log.write_version(spark.createDataFrame([(1, "f", 0, '{"by": "al"}')], "line_id long, path string, line_no int, line string"), "replace", {}, False)
    monkeypatch.setattr(log, "stage", lambda df: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        erasure.erase_accounts(log, spark.createDataFrame([("al",)], "identifier string"), f"{tmp_dir}/scratch")
    assert [r["line"] for r in log.read().collect()] == ['{"by": "al"}']


def test_no_accounts_or_lines(spark, tmp_dir):
    none = spark.createDataFrame([], "identifier string")
    log = load.Table(spark, tmp_dir, "raw.log")
    log.write_version(spark.createDataFrame([(1, "f", 0, '{"by": "al"}')], "line_id long, path string, line_no int, line string"), "replace", {}, False)
    assert erasure.erase_accounts(log, none, f"{tmp_dir}/scratch").count() == 0
