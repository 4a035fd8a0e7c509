"""The scheduled run halts after a failed phase and continues after a degraded one."""

from auditlake.plans.run import run_all


def job(status, rows=1):
    def run(spark, root, out):
        if status == "boom":
            raise RuntimeError("made-up failure for the test")
        return status, rows, None
    return run


def test_failure_halts_later_phases_but_siblings_run(spark, tmp_dir):
    phases = [
        ("extract", [("a", job("success")), ("b", job("degraded"))]),
        ("transform", [("c", job("boom")), ("d", job("success"))]),
        ("load", [("e", job("success"))]),
    ]
    got = [(r.phase, r.job, r.status) for r in run_all(spark, "unused", tmp_dir, phases).collect()]
    assert got == [("extract", "a", "success"), ("extract", "b", "degraded"), ("transform", "c", "failed"),
                   ("transform", "d", "success"), ("load", "e", "not_run")]


def test_degraded_continues(spark, tmp_dir):
    phases = [("extract", [("a", job("degraded"))]), ("load", [("b", job("success"))])]
    got = [r.status for r in run_all(spark, "unused", tmp_dir, phases).collect()]
    assert got == ["degraded", "success"]
