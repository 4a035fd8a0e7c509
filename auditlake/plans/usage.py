"""Clean-up reports that join the activity timeline, job facts, snapshots and lookup lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators import presets, usage
from auditlake.operators.mapping import unify_events
from auditlake.operators.sinks import write_parquet
from auditlake.plans import events, lookups, snapshots
from auditlake.session import run_folder

SINCE, UNTIL = "2026-03-15T00:00:00Z", "2026-03-29T00:00:00Z"


def idle_seats(spark: SparkSession, root: str, since: str = SINCE, until: str = UNTIL) -> DataFrame:
    """Licensed site members without activity at their site in the last two weeks."""
    activity = events.activity_timeline(spark, root)
    return usage.idle_seats(lookups.memberships(spark, root), lookups.sites(spark, root), activity, since, until)


def _entity(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return snapshots.entity_records(spark, root).where(F.col("entity_type") == kind)


def stale_workbooks(spark: SparkSession, root: str, since: str = SINCE, until: str = UNTIL) -> DataFrame:
    """Workbooks that nobody viewed in the last two weeks."""
    views = events.view_requests_table(spark, root)
    return usage.stale_workbooks(_entity(spark, root, "workbooks"), views, since, until)


def audit_table_joins(spark: SparkSession, root: str) -> DataFrame:
    """What the joins between activity, members and sites would lose or multiply."""
    activity = events.activity_timeline(spark, root)
    members, sites = lookups.memberships(spark, root), lookups.sites(spark, root)
    checks = [
        usage.join_check("activity_users", activity, members, [("user_id", "userLuid")]),
        usage.join_check("activity_members", activity, members, [("user_id", "userLuid"), ("site_luid", "siteLuid")]),
        usage.join_check("activity_sites", activity, sites, [("site_luid", "site_luid")]),
        usage.join_check("members_sites", members, sites, [("siteLuid", "site_luid")]),
    ]
    return reduce(DataFrame.unionByName, checks)


def data_age_at_view(spark: SparkSession, root: str) -> DataFrame:
    """How old each workbook's data was when it was viewed."""
    views = unify_events(events.event_lines(spark, root), presets.view_requests().only(["eventTime", "workbookLuid"]))
    return usage.data_age_at_view(events.written_job_facts(spark, root), views)


def project_storage(spark: SparkSession, root: str) -> DataFrame:
    """Storage of each project with all projects nested in it."""

    def keep(table: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(table.schema).parquet(write_parquet(table, run_folder(spark, name)))

    return usage.project_storage(_entity(spark, root, "projects"), _entity(spark, root, "workbooks"), keep)
