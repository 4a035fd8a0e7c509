"""Transform jobs and reports over the lake's raw event lines.

Each function takes ``(spark, root)``, where ``root`` holds the lake's tables, and returns a
DataFrame. Transform jobs write their table (and a quarantine of malformed lines) under a new
folder of the shared root and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators import activity, compaction, jobs, presets, schema, timeline
from auditlake.operators.mapping import Mapping, matches_source, read_mappings, unify_events
from auditlake.operators.sinks import read_parts, write_parquet, write_parts
from auditlake.session import run_folder
from auditlake.sources.tables import read_spread, read_table


def event_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_spread(spark, root, "event_lines")


def scoped_lines(lines: DataFrame, mapping: Mapping) -> DataFrame:
    cond = None
    for i in mapping.inputs:
        c = matches_source("path", i.folder_pattern, i.file_pattern, i.recursive)
        cond = c if cond is None else cond | c
    return lines.where(cond)


def run_transform(spark: SparkSession, lines: DataFrame, mapping: Mapping, out: str | None = None,
                  on_error: str = "skip") -> DataFrame:
    """Write one mapping's table as Parquet, replacing the previous output.

    ``on_error="skip"`` drops malformed lines and writes them (path, line number, reason) to a
    quarantine table beside the output; ``"fail"`` stops before writing if any line is
    malformed.
    """
    out = out or run_folder(spark, "transform")
    bad = schema.validate_event_lines(scoped_lines(lines, mapping)).where(F.col("reason") == "malformed")
    if on_error == "fail":
        first = bad.limit(1).collect()
        if first:
            raise ValueError(f"malformed line {first[0]['line_no']} in {first[0]['path']}")
    else:
        write_parquet(bad, f"{out}/_quarantine/{mapping.name}")
    table_path = write_parquet(unify_events(lines, mapping), f"{out}/{mapping.name}")
    return spark.read.parquet(table_path)


def background_jobs_table(spark: SparkSession, root: str) -> DataFrame:
    """The unified job-event table, unwritten (the input of every job report)."""
    return unify_events(event_lines(spark, root), presets.background_jobs())


def view_requests_table(spark: SparkSession, root: str) -> DataFrame:
    return unify_events(event_lines(spark, root), presets.view_requests())


def audit_events_table(spark: SparkSession, root: str) -> DataFrame:
    return unify_events(event_lines(spark, root), presets.audit_events())


def logins_table(spark: SparkSession, root: str) -> DataFrame:
    return unify_events(event_lines(spark, root), presets.logins())


def transform_background_jobs(spark: SparkSession, root: str) -> DataFrame:
    return run_transform(spark, event_lines(spark, root), presets.background_jobs())


def transform_view_requests(spark: SparkSession, root: str) -> DataFrame:
    return run_transform(spark, event_lines(spark, root), presets.view_requests())


def transform_audit_events(spark: SparkSession, root: str) -> DataFrame:
    return run_transform(spark, event_lines(spark, root), presets.audit_events())


def transform_logins(spark: SparkSession, root: str) -> DataFrame:
    return run_transform(spark, event_lines(spark, root), presets.logins())


def declared_mappings(spark: SparkSession, root: str) -> dict[str, Mapping]:
    return read_mappings(read_table(spark, root, "field_mappings"))


def transform_mapped_events(spark: SparkSession, root: str, mapping: str = "ownership_and_permissions") -> DataFrame:
    """Generic declared-mapping transform for one mapping named in the mappings table."""
    return run_transform(spark, event_lines(spark, root), declared_mappings(spark, root)[mapping])


def transform_all_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Run every declared mapping; one table per mapping. Returns mapping, path and rows."""
    out = run_folder(spark, "transform_all")
    lines = event_lines(spark, root)
    report = []
    for name, mapping in declared_mappings(spark, root).items():
        table = run_transform(spark, lines, mapping, out)
        report.append((name, f"{out}/{name}", len(mapping.columns)))
    rows = spark.createDataFrame(report, "mapping string, path string, columns int")
    counts = None
    for name, path, _ in report:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mapping"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return rows.join(counts, "mapping")


def infer_event_schema(spark: SparkSession, root: str) -> DataFrame:
    return schema.infer_schema(event_lines(spark, root))


def transform_auto_events(spark: SparkSession, root: str) -> DataFrame:
    """Auto-mapped activity table: every top-level key of every line becomes a column, typed
    datetime or string by the inferred schema, with the path's type and hour."""
    lines = event_lines(spark, root)
    rows = schema.schema_rows(schema.infer_schema(lines, with_keys=True))
    out = run_folder(spark, "transform_auto")
    path = write_parquet(schema.auto_map(lines, rows), f"{out}/activity_auto")
    return spark.read.parquet(path)


def validate_event_lines(spark: SparkSession, root: str) -> DataFrame:
    return schema.validate_event_lines(event_lines(spark, root))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines quarantined per mapping (the built-in ones and every declared one)."""
    mappings = {m.name: m for m in (presets.background_jobs(), presets.view_requests(),
                                    presets.audit_events(), presets.logins())}
    mappings.update(declared_mappings(spark, root))
    return schema.quarantine_report(event_lines(spark, root), mappings)


def type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    rules = schema.mapping_rules(read_table(spark, root, "field_mappings"))
    return schema.type_conflicts(event_lines(spark, root), rules)


def write_timeline(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the typed activity table and its quarantine in one pass over the raw lines.

    Returns it with its partition columns: ``state_part`` (``event`` or ``quarantine``), ``type_part`` and
    ``day_part``. Reports filter on them to read only the files that they need.
    """
    rows = timeline.timeline_rows(event_lines(spark, root))
    parts = timeline.partitions()
    write_parts(rows, path, parts)
    return read_parts(spark, path, rows.schema, parts, keep=True)


def activity_timeline(spark: SparkSession, root: str) -> DataFrame:
    """One typed table over all event types, whatever their key names."""
    table = write_timeline(spark, root, f"{run_folder(spark, 'timeline')}/activity")
    return table.where("state_part = 'event'").select(*timeline.TIMELINE_COLUMNS)


def compact_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite all raw lines into few files per event type and day, and report on the files."""
    out = run_folder(spark, "compacted")
    lines = event_lines(spark, root)
    needed = spark.read.parquet(write_parquet(compaction.files_needed(lines), f"{out}/_files_needed"))
    dealt = compaction.spread_over_files(lines, needed)
    write_parts(dealt, f"{out}/event_lines", compaction.groups(), gather=False)
    return compaction.compaction_report(read_parts(spark, f"{out}/event_lines", dealt.schema, compaction.groups()))


def daily_site_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_site_activity(event_lines(spark, root))


def daily_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_active_users_approx(event_lines(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return activity.late_arrivals(event_lines(spark, root))


def view_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return activity.view_latency_quantiles(view_requests_table(spark, root))


def top_workbooks_by_views(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_workbooks_by_views(view_requests_table(spark, root))


def login_activity_by_site(spark: SparkSession, root: str) -> DataFrame:
    return activity.login_activity_by_site(logins_table(spark, root))


def user_last_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_last_activity(audit_events_table(spark, root))


def resource_access_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.resource_access_summary(audit_events_table(spark, root))


# Job-lifecycle reports over the unified job-event table.

def classify_job_events(spark: SparkSession, root: str) -> DataFrame:
    return jobs.classify_job_events(background_jobs_table(spark, root))


def impute_job_objects(spark: SparkSession, root: str) -> DataFrame:
    return jobs.impute_job_objects(background_jobs_table(spark, root))


def flag_job_bounds(spark: SparkSession, root: str) -> DataFrame:
    return jobs.flag_job_bounds(background_jobs_table(spark, root))


def job_items(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_items(background_jobs_table(spark, root))


def job_milestones(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_milestones(background_jobs_table(spark, root))


def job_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_outcomes(background_jobs_table(spark, root))


def job_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per job, from only those columns of its events that are needed for it."""
    return jobs.job_facts(unify_events(event_lines(spark, root), presets.background_jobs().only(jobs.FACT_COLUMNS)))


def written_job_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per job, written once: what open jobs are measured to is only known from all of them."""
    facts = job_facts(spark, root)
    return spark.read.parquet(write_parquet(facts, run_folder(spark, "job_facts")))


def job_durations(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_durations(written_job_facts(spark, root))


def job_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Per site and day: the most jobs running at once, when, and the job time spent."""
    return jobs.job_concurrency(written_job_facts(spark, root))


def failing_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled tasks that are failing now, with the length of the streak and the last error."""
    return jobs.failing_tasks(job_facts(spark, root))


def job_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """End to end: write the unified job-event table, then the job-grain table from it."""
    out = run_folder(spark, "job_lifecycle")
    events = run_transform(spark, event_lines(spark, root), presets.background_jobs(), out)
    facts = spark.read.parquet(write_parquet(jobs.job_facts(events), f"{out}/_job_facts"))
    path = write_parquet(jobs.job_lifecycle(facts), f"{out}/job_lifecycle")
    return spark.read.parquet(path)


def job_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    facts = job_facts(spark, root).where(F.col("created_at").isNotNull())
    o = jobs.outcome(F.col("last_state"))
    from auditlake.functions.times import utc_day
    return (
        facts.groupBy("job_type", utc_day("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count(F.when(o == "succeeded", 1)).alias("succeeded"),
            F.count(F.when(o == "failed", 1)).alias("failed"),
            F.count(F.when(o == "cancelled", 1)).alias("cancelled"),
            F.count(F.when(o == "open", 1)).alias("open"),
        )
        .withColumn("failure_rate", F.col("failed") / F.col("jobs"))
    )


def job_queue_time_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    d = jobs.with_durations(written_job_facts(spark, root))
    q = lambda c: F.percentile_approx(c, [0.5, 0.95], accuracy)
    return d.groupBy("job_type").agg(
        F.count(F.lit(1)).alias("jobs"), q("queued_s").alias("_q"), q("execution_s").alias("_e"),
    ).select(
        "job_type", "jobs",
        F.col("_q")[0].alias("q50_queued_s"), F.col("_q")[1].alias("q95_queued_s"),
        F.col("_e")[0].alias("q50_exec_s"), F.col("_e")[1].alias("q95_exec_s"),
    )


def top_job_errors(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    facts = job_facts(spark, root).where(F.col("error_message").isNotNull())
    counts = facts.groupBy("job_type", "error_message").agg(F.count(F.lit(1)).alias("jobs"))
    ranked = activity.top_n(counts, "job_type", [F.desc("jobs"), F.asc("error_message")], n)
    return ranked.select("job_type", "error_message", "jobs", F.col("rank").cast("int"))
