"""Job-lifecycle fields against a direct Python computation on made-up job events."""

import random
from datetime import datetime, timedelta

from auditlake.operators import jobs, presets
from auditlake.operators.mapping import unify_events

T0 = datetime(2026, 3, 1, 0, 0, 0)
SCHEMA = ("jobLuid string, eventTime timestamp, eventState string, jobType string, objType string, "
          "objName string, objLuid string, args string, notes string, objOwnerName string, objOwnerLuid string, "
          "objRepositoryUrl string, projectName string, projectLuid string, projectOwnerLuid string, siteLuid string, taskId long")


def ev(job, minutes, state, jtype="RefreshExtracts", otype=None, oname=None, args=None, notes=None, oluid=None,
       site=None, task=None):
    t = None if minutes is None else T0 + timedelta(minutes=minutes)
    return (job, t, state, jtype, otype, oname, oluid, args, notes, None, None, None, None, None, None, site, task)


ROWS = [
    ev("AbC", 0, "Queued", args="[Workbook, 12, Sales, x]"),
    ev("abc", 5, "Started"),
    ev("ABC", 9, "Failed", notes="boom"),
    ev("abc", 9, "failed", notes="zzz"),
    ev("j2", 0, "Queued", jtype="RunFlow", oname="F1"),
    ev("j2", 3, "Started", jtype="RunFlow"),
    ev(None, 1, "Queued", jtype="X"),
    ev(None, None, "Success", jtype="X"),
    ev("j3", None, "Queued", jtype="Y"),
    ev("j4", 20, "Cancelled", jtype="Y", otype="workbook"),
]


def test_lifecycle_matches_direct_computation(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.job: r.asDict() for r in jobs.job_lifecycle(jobs.job_facts(df)).collect()}
    assert set(got) == {"abc", "j2", None, "j3", "j4"}
    a = got["abc"]
    assert a["events"] == 4
    assert a["created_at"].replace(tzinfo=None) == T0
    assert a["started_at"].replace(tzinfo=None) == T0 + timedelta(minutes=5)
    assert a["completed_at"].replace(tzinfo=None) == T0 + timedelta(minutes=9)
    assert a["last_state"] == "failed"  # code-point max of the tied last states
    assert a["error_message"] == "zzz"
    assert a["item_type"] == "Workbook" and a["item_name"] == " Sales"
    assert (a["queued_s"], a["execution_s"], a["total_s"]) == (300, 240, 540)
    as_of = T0 + timedelta(minutes=20)
    j2 = got["j2"]
    assert j2["item_type"] == "Flow" and j2["completed_at"] is None
    assert j2["execution_s"] == int((as_of - (T0 + timedelta(minutes=3))).total_seconds())
    assert got["j3"]["created_at"] is None and got["j3"]["last_state"] is None and got["j3"]["total_s"] is None
    assert got["j3"]["queued_s"] == 0 and got["j3"]["execution_s"] == 0
    assert got[None]["events"] == 2 and got[None]["last_state"] == "Queued"
    assert got["j4"]["item_type"] == "Workbook"


def test_bounds_and_classes(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    flags = [(r.job, r.eventState, r.is_first, r.is_last) for r in jobs.flag_job_bounds(df).collect()]
    assert ("abc", "Failed", False, True) in flags and ("abc", "failed", False, True) in flags
    assert ("abc", "Queued", True, False) in flags
    assert ("j3", "Queued", False, False) in flags
    classes = {r.eventState: r.state_class for r in jobs.classify_job_events(df).collect()}
    assert classes["Failed"] == "Failed" and classes["Cancelled"] == "Unknown" and classes["Started"] == "Started"


def test_imputation_tokens(spark):
    rows = [ev("a", 0, "Queued", jtype="CreateExtracts", args="[Datasource, 1, Name, x]"),
            ev("b", 0, "Queued", jtype="ExtractServiceFullRefreshExtractTask", args="[x,Only"),
            ev("c", 0, "Queued", jtype="CreateExtracts", args="[A]"),
            ev("d", 0, "Queued", jtype="Other", args="[A, B, C]")]
    got = {r.jobLuid: (r.imputed_type, r.imputed_name) for r in jobs.impute_job_objects(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["a"] == ("Datasource", " Name")
    assert got["b"] == (None, "Only")
    assert got["c"] == ("A]", "")  # only "[" is removed; "]" stays on the last token
    assert got["d"] == (None, None)


def test_peaks_and_job_time_equal_a_count_at_every_start(spark):
    draw = random.Random(8)
    rows, runs = [], []
    for n in range(400):
        start = draw.choice([draw.randint(0, 4 * 1440), 1440, 2880, 100])  # minutes; some at midnight or tied
        length = draw.choice([0, 1, 30, 600, 3000])
        site = draw.choice(["a", "a", "b", None])
        rows += [ev(f"j{n}", start, "Started", site=site), ev(f"j{n}", start + length, "Success", site=site)]
        if length:
            runs.append((site, start, start + length))
    rows += [ev("open", 10, "Started", site="b"), ev("late", 9000, "Queued"), ev(None, 5, "Started", site="b")]
    runs.append(("b", 10, 9000))
    expected = {}
    for site in ("a", "b", None):
        for day in range(7):
            low, high = day * 1440, (day + 1) * 1440
            parts = [(max(a, low), min(b, high)) for s, a, b in runs if s == site and a < high and b > low]
            if parts:
                peak, first = max((sum(a <= at < b for a, b in parts), -at) for at, _ in parts)
                expected[site, day] = (peak, T0 + timedelta(minutes=-first), 60.0 * sum(b - a for a, b in parts))
    got = jobs.job_concurrency(jobs.job_facts(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {(r["site_luid"], (r["day"] - T0.date()).days): (r["peak_jobs"], r["peak_at"], r["job_seconds"]) for r in got} == expected


def test_streaks_of_failures(spark):
    def run(job, end, state, task, notes=None):
        return ev(job, end, state, task=task, notes=notes)

    rows = [
        run("a1", 1, "Success", 1), run("a2", 2, "Failed", 1, "old"), run("a3", 3, "Cancelled", 1), run("a4", 3, "Failed", 1, "new"),
        run("A4", 3, "Failed", 1, "new"), run("b1", 1, "Failed", 2, "never"), run("c1", 5, "Failed", 3), run("c2", 5, "Success", 3),
        run("d2", 5, "failed", 4, None), run("d1", 5, "SUCCESS", 4), run("e1", 1, "Failed", None), run(None, 1, "Failed", 5), run("f", 1, "Started", 6),
    ]
    got = {r["task_id"]: tuple(r)[1:] for r in jobs.failing_tasks(jobs.job_facts(spark.createDataFrame(rows, SCHEMA))).collect()}
    at = lambda minutes: T0 + timedelta(minutes=minutes)
    assert got == {1: (2, at(2), at(1), "new"), 2: (1, at(1), None, "never"), 4: (1, at(5), at(5), None)}


def test_facts_come_from_their_own_columns_alone(spark):
    lines = spark.createDataFrame([
        ("eventType=background_job/a.txt", '{"eventTime":"2026-03-01T00:00:00Z","jobLuid":"A","eventState":"Failed","notes":"n","taskId":7,"podName":"p"}'),
        ("eventType=bridge_job/b.txt", '{"eventTime":"2026-03-02T00:00:00Z","jobLuid":"B","eventState":"Success","jobType":"RefreshExtracts"}'),
    ], "path string, line string")
    whole = unify_events(lines, presets.background_jobs())
    needed = unify_events(lines, presets.background_jobs().only(jobs.FACT_COLUMNS))
    assert sorted(needed.columns) == sorted(jobs.FACT_COLUMNS)
    assert sorted(jobs.job_facts(needed).collect()) == sorted(jobs.job_facts(whole).collect())
