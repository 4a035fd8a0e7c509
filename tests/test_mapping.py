"""Declared mappings over made-up event lines, and the quarantine report on the lake tables."""

import os

import pytest
from conftest import lines_df

from auditlake.operators.mapping import Input, Mapping, mappings_from_rows, unify_events
from auditlake.operators import presets
from auditlake.operators.schema import infer_schema, validate_event_lines

D = "pod=p/siteLuid=s/y=2026/m=03/d=01/h=00"


def test_two_inputs_matching_one_file_give_rows_twice(spark):
    lines = lines_df(spark, [(f"{D}/eventType=Login/a.txt", '{"timestamp": "2026-03-01T00:00:00Z", "userId": 5}')])
    m = Mapping("m", (("t", "datetime"), ("u", "string"), ("eventType", "string")), (
        Input("Login", "eventType=Login", "*.txt", {"t": "timestamp", "u": "userId", "eventType": "$eventType"}),
        Input("any", "**", "*", {"t": None, "u": "userId", "eventType": "$eventType"}),
    ))
    rows = sorted(unify_events(lines, m).collect(), key=lambda r: r.t is None)
    assert len(rows) == 2
    assert rows[0].u == "5" and rows[0].eventType == "Login" and rows[0].t is not None
    assert rows[1].t is None


def test_blank_and_malformed_lines_are_skipped_and_reported(spark):
    p = f"{D}/eventType=background_job/a.json"
    lines = lines_df(spark, [(p, '{"jobLuid": "A", "eventState": "Queued"}'), (p, "   "), (p, '{"jobLuid": '),
                             (p, '{"jobLuid": "A", "eventState": "Queued"}')])
    out = unify_events(lines, presets.background_jobs()).collect()
    assert len(out) == 2 and all(r.eventType == "background_job" for r in out)
    assert len(out[0]) == 48
    bad = sorted((r.reason, r.line_no) for r in validate_event_lines(lines).collect())
    assert bad == [("file_failed", None), ("malformed", 2)]


def test_audit_sources_differ_per_type(spark):
    lines = lines_df(spark, [
        (f"{D}/eventType=Login/a.txt", '{"timestamp": "2026-03-01T01:00:00+01:00", "type": "Login", "userId": "u1", "siteId": "s"}'),
        (f"{D}/eventType=View/a.txt", '{"eventTime": "2026-03-01T00:00:00Z", "eventType": "View", "actorId": "u2", "siteId": "s", "resourceType": "view", "resourceId": "r"}'),
        (f"{D}/eventType=Download/a.txt", '{"created_at": "2026-03-01T00:00:00Z", "eventType": "Download", "user_id": 7, "site_id": "s", "resourceType": "workbook", "resource_id": "w"}'),
        (f"{D}/eventType=login/a.txt", '{"timestamp": "2026-03-01T00:00:00Z", "type": "Login", "userId": "u9"}'),
    ])
    rows = {r.event_type: r for r in unify_events(lines, presets.audit_events()).collect()}
    assert set(rows) == {"Login", "View", "Download"}
    assert rows["Download"].user_id == "7" and rows["View"].resource_id == "r" and rows["Login"].resource_type is None
    assert rows["Login"].event_time.replace(tzinfo=None).hour == 0


def test_mappings_from_rows_orders_columns_and_fills_missing_inputs():
    rows = [
        {"mapping": "m", "input_type": "A", "folder_pattern": "eventType=A", "file_pattern": "*", "position": 1,
         "out_field": "y", "out_type": "int64", "source_path": "b"},
        {"mapping": "m", "input_type": "A", "folder_pattern": "eventType=A", "file_pattern": "*", "position": 0,
         "out_field": "x", "out_type": "string", "source_path": "a"},
        {"mapping": "m", "input_type": "B", "folder_pattern": "eventType=B", "file_pattern": "*", "position": 0,
         "out_field": "x", "out_type": "string", "source_path": "c"},
    ]
    m = mappings_from_rows(rows)["m"]
    assert m.columns == (("x", "string"), ("y", "int64"))
    assert [i.label for i in m.inputs] == ["A", "B"]
    assert m.inputs[1].fields.get("y") is None


def test_infer_schema_types_and_case_collisions(spark):
    lines = lines_df(spark, [
        (f"{D}/eventType=A/a.txt", '{"when": "2026-03-01T00:00:00Z", "Name": "x", "n": 1, "blank": ""}'),
        (f"{D}/eventType=B/a.txt", '{"when": "2026-03-02T00:00:00+02:00", "name": "y", "mixed": "2026-03-01T00:00:00Z"}'),
        (f"{D}/eventType=B/a.txt", '{"mixed": "soon", "a.b": 1}'),
    ])
    got = {r.field: (r.position, r.type, r.types_seen) for r in infer_schema(lines).collect()}
    assert got["eventType"] == (0, "string", 0)  # no record carries an eventType key
    assert got["when"][1] == "datetime" and got["when"][2] == 2
    assert got["mixed"][1] == "string" and got["n"][1] == "string" and got["blank"][1] == "string"
    assert "a.b" in got and "name_2" in got and got["Name"][0] < got["name_2"][0]
    positions = sorted(v[0] for v in got.values())
    assert positions == list(range(len(got)))


def test_nested_values_keep_their_key_order_as_text(spark):
    lines = lines_df(spark, [(f"{D}/eventType=A/f.txt",
                              '{"o": {"z": 1, "a": [2, {"y": 1, "b": 2}]}, "s": "{not json", "d": {"k": {"z": 0, "a": 1}}}')])
    m = Mapping("m", (("o", "string"), ("s", "string"), ("dk", "string")),
                (Input("A", "eventType=A", "*", {"o": "o", "s": "s", "dk": "d.k"}),))
    row = unify_events(lines, m).collect()[0]
    assert (row.o, row.s, row.dk) == ('{"z":1,"a":[2,{"y":1,"b":2}]}', "{not json", '{"z":0,"a":1}')



def test_fractional_numbers_keep_their_written_form_as_text(spark):
    lines = lines_df(spark, [(f"{D}/eventType=A/a.txt",
                              '{"f": 1.0, "g": 1.50, "z": -0.0, "i": 3, "e": 1e3, "s": "1.0", "d": {"k": 2.0}}')])
    cols = ("f", "g", "z", "i", "e", "s", "dk")
    m = Mapping("m", tuple((c, "string") for c in cols),
                (Input("A", "eventType=A", "*", {c: ("d.k" if c == "dk" else c) for c in cols}),))
    row = unify_events(lines, m).collect()[0]
    assert tuple(row[c] for c in cols) == ("1.0", "1.5", "-0.0", "3", "1000.0", "1.0", "2.0")
    typed = Mapping("t", (("f", "float"), ("i", "int")), (Input("A", "eventType=A", "*", {"f": "f", "i": "f"}),))
    row = unify_events(lines, typed).collect()[0]
    assert (row.f, row.i) == (1.0, 1)


def test_values_with_the_same_text_are_typed_by_their_json_kind(spark):
    # Made-up lines; the last one is malformed, as its nested object repeats a key.
    lines = lines_df(spark, [(f"{D}/eventType=A/a.txt", line) for line in (
        '{"i": 3.7, "d": true, "b": 2.5, "s": NaN, "n": {"k": 7}}', '{"i": "3.7", "d": "true", "b": "2.5", "s": "\\"NaN\\"", "n": "{\\"k\\": 7}"}',
        '{"i": " 12 ", "d": "1e3", "b": "Yes", "s": "x"}', '{"i": true, "n": {"k": 1, "k": 2}}')])
    columns = (("i", "int"), ("d", "float"), ("b", "bool"), ("s", "string"), ("nk", "int"))
    m = Mapping("m", columns, (Input("A", "eventType=A", "*", {"i": "i", "d": "d", "b": "b", "s": "s", "nk": "n.k"}),))
    assert sorted(map(tuple, unify_events(lines, m).collect()), key=str) == sorted([
        (3, 1.0, True, "NaN", 7), (None, None, None, '"NaN"', None), (12, 1000.0, True, "x", None)], key=str)


def test_quarantine_report_matches_per_mapping_validation(spark):
    from pyspark.sql import functions as F

    from auditlake.operators.schema import quarantine_report
    from auditlake.plans.events import scoped_lines

    # Made-up lines; the broken ones are deliberately truncated or not objects.
    job = f"{D}/eventType=background_job/a.json"
    login = f"{D}/eventType=Login/a.txt"
    other = f"{D}/eventType=Unmapped/a.txt"
    lines = lines_df(spark, [
        (job, '{"jobLuid": "A"}'), (job, '{"jobLuid": '), (job, "   "), (job, "[1, 2]"),
        (login, '{"timestamp": "2026-03-01T00:00:00Z"}'), (login, "not json"), (login, ""),
        (other, "{broken"), (login, '"just a string"'),
    ])
    any_txt = Mapping("any_txt", (("u", "string"),), (Input("all", "**", "*.txt", {"u": "userId"}),))
    mappings = {m.name: m for m in (presets.background_jobs(), presets.logins(), presets.audit_events(), any_txt)}
    got = sorted(tuple(r) for r in quarantine_report(lines, mappings).collect())
    want = []
    for name, m in mappings.items():
        bad = validate_event_lines(scoped_lines(lines, m)).where(F.col("reason") == "malformed")
        want += [(name, r.path, r.line_no) for r in bad.collect()]
    text = {(r.path, r.line_no): r.line for r in lines.collect()}
    assert got == sorted((n, p, i, text[(p, i)]) for n, p, i in want)
    # The unmapped file's line is in scope of the catch-all mapping only; login lines of two.
    assert [r for r in got if r[1] == other] == [("any_txt", other, 0, "{broken")]
    assert {r[0] for r in got if r[1] == login} == {"any_txt", "logins", "audit_events"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_report_on_lake_tables(spark, data_dir, folder):
    from pyspark.sql import functions as F

    from auditlake.plans import events

    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    got = sorted((r.mapping, r.path, r.line_no) for r in events.quarantine_report(spark, root).collect())
    lines = events.event_lines(spark, root)
    mappings = {m.name: m for m in (presets.background_jobs(), presets.view_requests(),
                                    presets.audit_events(), presets.logins())}
    mappings.update(events.declared_mappings(spark, root))
    want = []
    for name, m in mappings.items():
        bad = validate_event_lines(events.scoped_lines(lines, m)).where(F.col("reason") == "malformed")
        want += [(name, r.path, r.line_no) for r in bad.collect()]
    assert got == sorted(want)


def test_a_path_is_matched_and_a_line_parsed_once(spark):
    """A filter before the parse would match every line's path a second time."""
    rows = unify_events(lines_df(spark, [("eventType=Login/a.txt", "{}")]), presets.logins())
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(path") == 1 and plan.count("MapType(StringType,StringType") == 1
