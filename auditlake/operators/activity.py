"""Activity reports over raw event lines and the unified audit, login and request tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import paths, values
from auditlake.functions.barrier import settle
from auditlake.functions.times import utc_day
from auditlake.operators.mapping import well_formed

# Keys that carry an event's time, in order of preference (first present wins).
TIME_KEYS = ("eventTime", "timestamp", "created_at")
# Keys that carry the acting user, in order of preference (first non-null wins).
USER_KEYS = ("actorUserLuid", "userId", "actorId", "user_id")


def first_present_time(raw: Column) -> Column:
    """Time from the first of ``TIME_KEYS`` present in the record; null if it does not parse."""
    expr = None
    for key in TIME_KEYS:
        parsed = values.to_timestamp(raw[key])
        cond = F.map_contains_key(raw, key)
        expr = F.when(cond, parsed) if expr is None else expr.when(cond, parsed)
    return expr


def first_user(raw: Column) -> Column:
    return F.coalesce(*[values.to_text(raw[k]) for k in USER_KEYS])


def site_events(lines: DataFrame) -> DataFrame:
    """Well-formed lines of site-scope files with site, type, time and user."""
    scoped = lines.where(F.col("path").rlike(r"(?:^|/)siteLuid="))
    return settle(well_formed(scoped).select(
        paths.segment("path", "siteLuid").alias("site_luid"),
        paths.segment("path", "eventType").alias("event_type"),
        first_present_time(F.col("_raw")).alias("event_time"),
        first_user(F.col("_raw")).alias("user"),
    )).where(F.col("event_time").isNotNull())


def daily_site_activity(lines: DataFrame) -> DataFrame:
    """Events and exact distinct users per site, event type and UTC day."""
    return (
        site_events(lines)
        .groupBy("site_luid", "event_type", utc_day("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user").alias("users"))
    )


def daily_active_users_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and HyperLogLog++ distinct users per site and UTC day (relative std. error ``rsd``).

    Sketches merge map-side, so a hot site costs one small sketch per task, not a shuffle of
    its users.
    """
    return (
        site_events(lines)
        .groupBy("site_luid", utc_day("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user", rsd).alias("approx_users"))
    )


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per event type and site, lines whose time is before the hour of the file they landed in."""
    ev = settle(well_formed(lines).select(
        paths.segment("path", "eventType").alias("event_type"),
        paths.segment("path", "siteLuid").alias("site_luid"),
        paths.path_hour("path").alias("file_hour"),
        first_present_time(F.col("_raw")).alias("t"),
    )).where(F.col("t").isNotNull())
    late = F.col("t") < F.col("file_hour")
    lag_hours = F.floor((F.unix_micros("file_hour") - F.unix_micros("t")) / F.lit(3_600_000_000)).cast("bigint")
    return ev.groupBy("event_type", "site_luid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late"),
        F.max(F.when(late, lag_hours)).alias("max_lag_hours"),
    )


def view_latency_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and mean, approximate median and 95th percentile of duration per workbook.

    ``percentile_approx`` returns actual values with rank error at most 1/accuracy.
    """
    r = requests.where(F.col("workbookLuid").isNotNull() & F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.95], accuracy)
    return (
        r.groupBy("workbookLuid")
        .agg(F.count(F.lit(1)).alias("requests"), F.avg("duration").alias("mean_ms"), q.alias("_q"))
        .select("workbookLuid", "requests", "mean_ms",
                F.col("_q")[0].cast("bigint").alias("p50_ms"), F.col("_q")[1].cast("bigint").alias("p95_ms"))
    )


def top_n(df: DataFrame, partition: str, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per partition under a total order, numbered from 1."""
    w = Window.partitionBy(partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_workbooks_by_views(requests: DataFrame, n: int = 10) -> DataFrame:
    per_wb = (
        requests.where(F.col("siteLuid").isNotNull() & F.col("workbookLuid").isNotNull())
        .groupBy("siteLuid", "workbookLuid")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("actorUserLuid").alias("viewers"),
             F.max("workbookName").alias("workbook_name"))
    )
    ranked = top_n(per_wb, "siteLuid", [F.desc("requests"), F.asc("workbookLuid")], n)
    return ranked.select("siteLuid", F.col("rank").cast("int"), "workbookLuid", "workbook_name", "requests", "viewers")


def login_activity_by_site(logins: DataFrame) -> DataFrame:
    return (
        logins.where(F.col("login_time").isNotNull())
        .groupBy("site_id", utc_day("login_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("logins"), F.count_distinct("user_id").alias("users"))
    )


def _count_type(name: str) -> Column:
    return F.count(F.when(F.lower("event_type") == name, 1))


def user_last_activity(audit: DataFrame) -> DataFrame:
    """Per user: last event time, the largest event type at that time, and counts by type."""
    last = F.max(F.struct(F.col("event_time").alias("t"), F.col("event_type").alias("e")))
    return (
        audit.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id")
        .agg(last.alias("_last"), _count_type("login").alias("logins"), _count_type("view").alias("views"),
             _count_type("download").alias("downloads"), _count_type("logout").alias("logouts"))
        .select("user_id", F.col("_last.t").alias("last_event_time"), F.col("_last.e").alias("last_event_type"),
                "logins", "views", "downloads", "logouts")
    )


def resource_access_summary(audit: DataFrame) -> DataFrame:
    return (
        audit.where(F.col("resource_id").isNotNull())
        .groupBy("site_id", F.lower("resource_type").alias("resource_type"), "resource_id")
        .agg(_count_type("view").alias("views"), _count_type("download").alias("downloads"),
             F.count_distinct("user_id").alias("users"))
    )
