import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

from auditlake.operators import history
from auditlake.plans import snapshots
from auditlake.sources.tables import read_table

PAR1, BAD = b"PAR1", b"gone"


def path(day, site="s1", kind="users", part=0):
    site = f"siteLuid={site}/" if site else ""
    return f"pod=p/{site}y=2026/m=01/d={day:02d}/h=02/entityType={kind}/part-{part}.parquet"


def landed(spark, paths, broken=()):
    found = [(p, 100, bytearray(PAR1), bytearray(BAD if p in broken else PAR1)) for p in paths]
    return spark.createDataFrame(found, "path string, size_bytes long, head_bytes binary, tail_bytes binary")


def versions(spark, records, paths, broken=()):
    df = spark.createDataFrame([(i, p, r) for i, (p, r) in enumerate(records)], "record_id long, part_path string, record string")
    found = history.entity_history(df, landed(spark, paths, broken)).collect()
    return sorted((r["entity_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["record_id"]) for r in found)


def test_a_vanished_entity_starts_anew_and_equal_json_does_not(spark):
    days = [path(d) for d in (1, 2, 3, 4, 5)]
    records = [
        (days[0], '{"id": "a", "n": 1, "x": {"p": 1, "q": [1.0]}}'), (days[1], '{"x":{"q":[1],"p":1.0},"n":1.0,"id":"a","gone":null}'),
        (days[3], '{"id": "a", "n": 1, "x": {"p": 1, "q": [1.0]}}'), (days[4], '{"id": "a", "n": "1", "x": {"p": 1, "q": [1.0]}}'),
        (days[0], '{"gid": 7}'), (days[0], '{"name": "no id"}'),
    ]
    assert versions(spark, records, days) == [("7", 1, 2, 4), ("a", 1, 3, 0), ("a", 4, 5, 2), ("a", 5, None, 3)]


def test_corrupt_snapshots_don_t_count_and_the_last_record_of_one_does(spark):
    days = [path(1), path(2), path(2, part=1), path(3)]
    records = [(days[0], '{"id":"a"}'), (days[1], '{"id":"a","v":2}'), (days[3], '{"id":"a","v":9}'), (days[3], '{"id":"a"}')]
    assert versions(spark, records, days, broken={days[2]}) == [("a", 1, None, 0)]


def plain(value):
    """A JSON value that is equal for numbers of equal value, but not for numbers and booleans."""
    if isinstance(value, dict):
        return tuple(sorted((k, plain(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(map(plain, value))
    return (type(value).__name__.replace("float", "int"), value)


def parts_of(file):
    return dict(s.split("=", 1) for s in file.split("/") if "=" in s)


def hour_of(found):
    try:
        return datetime(*(int(found[k]) for k in "ymd"), int(found.get("h", 0)), tzinfo=timezone.utc)
    except (KeyError, ValueError):
        return None


def test_history_of_the_lake_equals_a_plain_one(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        usable, content = defaultdict(lambda: True), defaultdict(dict)
        for f in read_table(spark, root, "landed_files").collect():
            found = parts_of(f["path"])
            if f["path"].lower().endswith(".parquet") and "entityType" in found and hour_of(found):
                good = f["size_bytes"] >= 8 and f["head_bytes"] == PAR1 and f["tail_bytes"] == PAR1
                usable[found["entityType"], found.get("siteLuid"), hour_of(found)] &= good
        for r in sorted(read_table(spark, root, "snapshot_records").collect(), key=lambda r: r["record_id"]):
            found, record = parts_of(r["part_path"]), json.loads(r["record"])
            number = next((record[k] for k in ("id", "gid") if record.get(k) is not None), None)
            if number is not None:
                value = plain({k: v for k, v in record.items() if v is not None})
                content[found["entityType"], found.get("siteLuid"), hour_of(found)][str(number)] = (r["record_id"], value)
        expected = []
        for kind, site in {key[:2] for key in usable}:
            hours = sorted(h for k, s, h in usable if (k, s) == (kind, site) and usable[k, s, h])
            open_ = {}
            for hour in [*hours, None]:
                now = content[kind, site, hour]
                for entity in [e for e, v in open_.items() if now.get(e, (0, None))[1] != v[2]]:
                    expected.append((kind, site, entity, open_[entity][0], hour, open_.pop(entity)[1]))
                for entity, (record_id, value) in now.items():
                    open_.setdefault(entity, (hour, record_id, value))
        got = [tuple(v.replace(tzinfo=None).isoformat() if isinstance(v, datetime) else v for v in r)
               for r in snapshots.entity_history(spark, root).collect()]
        want = [tuple(v.replace(tzinfo=None).isoformat() if isinstance(v, datetime) else v for v in r) for r in expected]
        assert len(got) > 100 and Counter(got) == Counter(want)


def changes(spark, old, new):
    pages = [(1, "reference/tenant_sites/pulled=2026-01-01T00-00-00Z/page-1.json", old),
             (2, "reference/tenant_sites/pulled=2026-01-02T00-00-00Z/page-1.json", new),
             (3, "reference/tenant_sites/pulled=2025-01-01T00-00-00Z/page-1.json", '{"sites":[{"siteLuid":"older"}]}'),
             (4, "reference/tenant_users/pulled=2026-01-09T00-00-00Z/page-1.json", '{"sites":[{"siteLuid":"other"}]}')]
    df = spark.createDataFrame(pages, "page_id long, path string, body string")
    return sorted(tuple(r) for r in history.site_changes(df).collect())


def test_changed_added_and_removed_attributes(spark):
    old = json.dumps({"sites": [
        {"siteUUID": "a", "name": "A", "n": 1, "tags": {"x": 1, "y": [2]}, "left": "l", "none": None},
        {"siteUUID": "", "siteLuid": "b", "name": "B"}, {"name": "nobody"}, {"siteLuid": "d", "v": "first"}, {"siteLuid": "d", "v": 5}]})
    new = json.dumps({"sites": [
        {"siteLuid": "a", "name": "a", "n": 1.0, "tags": {"y": [2], "x": 1}, "new": False}, {"siteLuid": "c", "name": "C", "none": None},
        {"siteLuid": "d", "v": "5"}]})
    assert changes(spark, old, new) == [
        ("a", "left", "changed", "l", None), ("a", "name", "changed", "A", "a"), ("a", "new", "changed", None, "false"),
        ("b", "name", "removed", "B", None), ("c", "name", "added", None, "C"), ("d", "v", "changed", "5", "5"),
    ]
    assert {row[2] for row in changes(spark, "not json", new)} == {"added"}
    assert changes(spark, old, old) == []
