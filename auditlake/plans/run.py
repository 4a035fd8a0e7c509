"""The scheduled run: extract, transform and load phases in order.

Jobs of one phase all run; a failed job halts the run before the next phase, while a degraded
job (it finished but reported a problem, such as a delivery gap) lets the run continue. The
result is one row per job with its phase, status, row count and detail.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators import selection
from auditlake.plans import events, landing, loads, lookups, snapshots
from auditlake.session import run_folder
from auditlake.sources.tables import read_table

Job = Callable[[SparkSession, str, str], tuple[str, int, str | None]]


def _extract_events(spark, root, out):
    plan = landing.extract_event_files(spark, root)
    counts = {r["status"]: r["n"] for r in plan.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    return "success", sum(counts.values()), f"pending={counts.get('pending', 0)} skipped={counts.get('skipped', 0)}"


def _extract_snapshots(spark, root, out):
    gaps = landing.delivery_gaps(spark, root)
    n_gaps = gaps.count()
    plan = landing.extract_snapshot_files(spark, root)
    n = plan.count()
    return ("degraded" if n_gaps else "success"), n, f"delivery gaps={n_gaps}"


def _transform_mappings(spark, root, out):
    report = events.transform_all_mappings(spark, root)
    return "success", int(report.agg(F.sum("rows")).collect()[0][0] or 0), None


def _transform_snapshots(spark, root, out):
    written = snapshots.write_entity_tables(spark, root, f"{out}/entities")
    return "success", len(written), ",".join(sorted(written))


def _transform_lookups(spark, root, out):
    n = lookups.transform_site_lookup(spark, root, f"{out}/lookups").count()
    n += lookups.transform_user_memberships(spark, root, f"{out}/lookups").count()
    return "success", n, None


def _load(spark, root, out):
    result = loads.run_bundle(spark, root, f"{out}/warehouse")
    rows = result.collect()
    failed = [r["table_key"] for r in rows if r["action"] == "failed"]
    if failed:
        raise RuntimeError(f"load failed for {failed}")
    return "success", sum(r["rows_written"] for r in rows), None


PHASES: list[tuple[str, list[tuple[str, Job]]]] = [
    ("extract", [("events", _extract_events), ("snapshots", _extract_snapshots)]),
    ("transform", [("mappings", _transform_mappings), ("snapshots", _transform_snapshots),
                   ("lookups", _transform_lookups)]),
    ("load", [("bundle", _load)]),
]


def run_all(spark: SparkSession, root: str, out: str | None = None,
            phases: list[tuple[str, list[tuple[str, Job]]]] = PHASES) -> DataFrame:
    out = out or run_folder(spark, "run")
    results = []
    halted = False
    for phase, jobs in phases:
        if halted:
            results += [(phase, name, "not_run", 0, "halted by an earlier failure") for name, _ in jobs]
            continue
        for name, job in jobs:
            try:
                status, n, detail = job(spark, root, out)
            except Exception as exc:
                status, n, detail = "failed", 0, f"{type(exc).__name__}: {exc}"
            results.append((phase, name, status, int(n), detail))
        if any(r[0] == phase and r[2] == "failed" for r in results):
            halted = True
    return spark.createDataFrame(results, "phase string, job string, status string, rows bigint, detail string")


def end_to_end_run(spark: SparkSession, root: str) -> DataFrame:
    return run_all(spark, root)
