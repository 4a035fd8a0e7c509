"""Background-job lifecycle analytics over the unified job-event table.

Every field is a per-job aggregate or a per-event flag. ``job`` is the lower-cased
``jobLuid``; events with a null ``jobLuid`` form one job whose key is null. State tests run on
the lower-cased ``eventState``.

Job-grain fields are computed in one ``groupBy`` (partial aggregation before the shuffle, so a
hot job, including the null job, never lands whole in one task). Ties on the last event time
are resolved with a max over ``struct(eventTime, value)``, which keeps the largest value among
the rows at the latest time. Event-grain flags join the job-grain bounds back on a non-null
stand-in key, so the join is a plain equi-join that adaptive execution can split when skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Job types whose args carry the object type (token 1) and name (token 3).
EXTRACT_JOB_TYPES = ("CreateExtracts", "EncryptExtracts", "EnqueueDataAlerts", "MaterializeViews", "RefreshExtracts")
# Job type whose args carry the object name as token 2.
FULL_REFRESH_JOB_TYPE = "ExtractServiceFullRefreshExtractTask"
# Job types that bring an item's data up to date.
REFRESH_JOB_TYPES = ("RefreshExtracts", "CreateExtracts", "ExtractServiceFullRefreshExtractTask")
# Item types recognised case-insensitively, with their canonical spelling.
ITEM_TYPES = {"datasource": "Datasource", "flow": "Flow", "publishedconnection": "PublishedConnection", "workbook": "Workbook"}

_NULL_JOB = "\u0000"


def job_key(df: DataFrame | None = None) -> Column:
    return F.lower(F.col("jobLuid"))


def _state() -> Column:
    return F.lower(F.col("eventState"))


def state_class(state: Column | None = None) -> Column:
    """First match on the lower-cased state: Failed, Success, Queued, Promoted, Started, else
    Unknown (a null state is Unknown)."""
    s = _state() if state is None else F.lower(state)
    return (
        F.when(s.contains("failed"), F.lit("Failed"))
        .when(s.contains("success"), F.lit("Success"))
        .when(s.contains("queued"), F.lit("Queued"))
        .when(s.contains("promoted"), F.lit("Promoted"))
        .when(s.contains("started"), F.lit("Started"))
        .otherwise(F.lit("Unknown"))
    )


def classify_job_events(events: DataFrame) -> DataFrame:
    return events.select(
        "jobLuid", "eventTime", "eventState",
        job_key().alias("job"),
        F.col("objLuid").isNull().alias("obj_luid_is_null"),
        F.col("objName").isNull().alias("obj_name_is_null"),
        state_class().alias("state_class"),
    )


def _token(n: int) -> Column:
    return F.split_part(F.replace(F.col("args"), F.lit("["), F.lit("")), F.lit(","), F.lit(n))


def imputed_type() -> Column:
    return F.when(
        F.col("objType").isNull() & F.col("args").isNotNull() & F.col("jobType").isin(*EXTRACT_JOB_TYPES),
        _token(1),
    )


def imputed_name() -> Column:
    ok = F.col("objName").isNull() & F.col("args").isNotNull()
    return (
        F.when(ok & F.col("jobType").isin(*EXTRACT_JOB_TYPES), _token(3))
        .when(ok & (F.col("jobType") == FULL_REFRESH_JOB_TYPE), _token(2))
    )


def impute_job_objects(events: DataFrame) -> DataFrame:
    return events.select(
        "jobLuid", "jobType", "args", "objType", "objName",
        imputed_type().alias("imputed_type"), imputed_name().alias("imputed_name"),
    )


def item_type() -> Column:
    t = F.lower(F.coalesce(F.col("objType"), imputed_type()))
    expr = None
    for low, canon in ITEM_TYPES.items():
        expr = F.when(t == low, F.lit(canon)) if expr is None else expr.when(t == low, F.lit(canon))
    return expr.when(F.lower(F.col("jobType")).contains("flow"), F.lit("Flow"))


def _max_at_last(value: Column) -> Column:
    """Max of ``value`` among the rows at the latest non-null eventTime."""
    t = F.col("eventTime")
    return F.max(F.when(t.isNotNull(), F.struct(t.alias("t"), value.alias("v"))))["v"]


# The columns of the job-event table that ``job_facts`` reads.
FACT_COLUMNS = (
    "eventTime", "eventState", "jobLuid", "jobType", "notes", "objLuid", "objName", "objRepositoryUrl", "objType",
    "args", "objOwnerLuid", "objOwnerName", "projectLuid", "projectName", "projectOwnerLuid", "siteLuid", "taskId",
)


def job_facts(events: DataFrame) -> DataFrame:
    """One row per job with every lifecycle field except the durations."""
    t = F.col("eventTime")
    s = _state()
    failed_notes = F.when(state_class() == "Failed", F.struct(F.lit(1).alias("f"), F.col("notes").alias("n"))) \
        .otherwise(F.struct(F.lit(0).alias("f"), F.lit(None).cast("string").alias("n")))
    facts = events.groupBy(job_key().alias("job")).agg(
        F.count(F.lit(1)).alias("events"),
        F.max(F.col("jobType")).alias("job_type"),
        F.max(F.lower("objLuid")).alias("item_luid"),
        F.max(F.coalesce(F.col("objName"), imputed_name())).alias("item_name"),
        F.max(item_type()).alias("item_type"),
        F.max("objOwnerName").alias("owner_name"),
        F.max("objOwnerLuid").alias("owner_luid"),
        F.max("objRepositoryUrl").alias("content_url"),
        F.max("projectName").alias("project_name"),
        F.max("projectLuid").alias("project_luid"),
        F.max("projectOwnerLuid").alias("project_owner_luid"),
        F.max("siteLuid").alias("site_luid"),
        F.max("taskId").alias("task_id"),
        F.max(F.col("jobType").isin(*REFRESH_JOB_TYPES)).alias("refreshes"),
        F.max(t).alias("last_event_at"),
        F.min(t).alias("created_at"),
        F.max(F.when(s.contains("queued"), t)).alias("_queued"),
        F.min(F.when(s.contains("started"), t)).alias("started_at"),
        F.max(F.when(s.contains("succe") | s.contains("fail") | s.contains("cancel"), t)).alias("completed_at"),
        _max_at_last(F.col("eventState")).alias("last_state"),
        _max_at_last(failed_notes)["n"].alias("error_message"),
    )
    return facts.withColumn("queued_at", F.coalesce("_queued", "created_at")).drop("_queued")


def as_of(facts: DataFrame) -> DataFrame:
    """One-row table: the latest event time over all jobs."""
    return facts.agg(F.max("last_event_at").alias("as_of"))


def _seconds(a: Column, b: Column) -> Column:
    return F.unix_seconds(b) - F.unix_seconds(a)


def with_durations(facts: DataFrame) -> DataFrame:
    """Add queued, execution and total seconds; open ends are measured to ``as_of``.

    ``as_of`` is a single-row aggregate, so it is broadcast to every task. ``facts`` is read twice: a
    caller that has them from raw events writes them first.
    """
    end = F.col("as_of")
    return (
        facts.crossJoin(F.broadcast(as_of(facts)))
        .withColumn("queued_s", F.coalesce(_seconds(F.col("queued_at"), F.coalesce("started_at", end)), F.lit(0)))
        .withColumn("execution_s", F.coalesce(_seconds(F.col("started_at"), F.coalesce("completed_at", end)), F.lit(0)))
        .withColumn("total_s", _seconds(F.col("created_at"), F.coalesce("completed_at", end)))
        .withColumn("total_d", F.col("total_s") / F.lit(86400.0))
        .drop("as_of")
    )


def job_items(events: DataFrame) -> DataFrame:
    return job_facts(events).select(
        "job", "item_luid", "item_name", "item_type", "owner_name", "owner_luid", "content_url",
        "project_name", "project_luid", "project_owner_luid",
    )


def job_milestones(events: DataFrame) -> DataFrame:
    return job_facts(events).select("job", "created_at", "queued_at", "started_at", "completed_at")


def job_outcomes(events: DataFrame) -> DataFrame:
    return job_facts(events).select("job", "last_state", "error_message")


def job_durations(facts: DataFrame) -> DataFrame:
    return with_durations(facts).select("job", "queued_s", "execution_s", "total_s", "total_d")


LIFECYCLE_COLUMNS = (
    "job", "events", "item_luid", "item_name", "item_type", "project_name", "created_at", "queued_at",
    "started_at", "completed_at", "last_state", "error_message", "queued_s", "execution_s", "total_s",
    "total_d",
)


def job_lifecycle(facts: DataFrame) -> DataFrame:
    return with_durations(facts).select(*LIFECYCLE_COLUMNS)


def flag_job_bounds(events: DataFrame) -> DataFrame:
    """Mark events at their job's first or last eventTime (ties all marked)."""
    key = F.coalesce(job_key(), F.lit(_NULL_JOB))
    bounds = events.groupBy(key.alias("_k")).agg(F.min("eventTime").alias("_lo"), F.max("eventTime").alias("_hi"))
    t = F.col("eventTime")
    return (
        events.withColumn("_k", key)
        .join(bounds, "_k")
        .select(
            job_key().alias("job"), "eventTime", "eventState",
            F.coalesce(t == F.col("_lo"), F.lit(False)).alias("is_first"),
            F.coalesce(t == F.col("_hi"), F.lit(False)).alias("is_last"),
        )
    )


def outcome(last_state: Column) -> Column:
    s = F.lower(last_state)
    return (
        F.when(s.contains("fail"), F.lit("failed"))
        .when(s.contains("cancel"), F.lit("cancelled"))
        .when(s.contains("succe"), F.lit("succeeded"))
        .otherwise(F.lit("open"))
    )


def job_concurrency(facts: DataFrame) -> DataFrame:
    """Per site and UTC day: the most jobs that ran at one instant, when first, and the job time spent.

    Each job's run is cut at midnight, so days can be swept by themselves: a start adds one running job
    and an end takes one away, ends first. How many run when an hour begins comes from the sums of earlier
    hours, so a running sum covers one hour of one site, however busy the site is.
    """
    micros = F.unix_micros
    day_length = F.lit(86_400_000_000)
    runs = facts.crossJoin(F.broadcast(as_of(facts))).where(F.col("job").isNotNull()).select(
        "site_luid", micros("started_at").alias("start"), micros(F.coalesce("completed_at", "as_of")).alias("end")
    ).where("start < end")
    first, last = F.floor(F.col("start") / day_length), F.floor((F.col("end") - 1) / day_length)
    parts = runs.select("site_luid", "start", "end", F.explode(F.sequence(first, last)).alias("day_no")).select(
        "site_luid", "day_no",
        F.greatest("start", F.col("day_no") * day_length).alias("start"),
        F.least("end", (F.col("day_no") + 1) * day_length).alias("end"),
    )
    ends = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    day = ["site_luid", "day_no"]
    hour = F.floor((F.col("at") - F.col("day_no") * day_length) / F.lit(3_600_000_000))
    steps = parts.select(*day, F.inline(ends)).groupBy(*day, hour.alias("hour"), "at").agg(F.sum("step").alias("step"))
    before = Window.partitionBy(*day).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = steps.groupBy(*day, "hour").agg(F.sum("step").alias("net")).select(
        F.col("site_luid").alias("_site"), F.col("day_no").alias("_day"), F.col("hour").alias("_hour"),
        F.coalesce(F.sum("net").over(before), F.lit(0)).alias("open"),
    )
    same = F.col("site_luid").eqNullSafe(F.col("_site")) & (F.col("day_no") == F.col("_day")) & (F.col("hour") == F.col("_hour"))
    within = Window.partitionBy(*day, "hour").orderBy("at")
    running = steps.join(opening, same).select(*day, "at", (F.col("open") + F.sum("step").over(within)).alias("jobs"))
    peaks = running.groupBy(*day).agg(F.max(F.struct("jobs", (-F.col("at")).alias("early"))).alias("peak"))
    spent = parts.groupBy(F.col("site_luid").alias("_site"), F.col("day_no").alias("_day")).agg(F.sum(F.col("end") - F.col("start")).alias("spent"))
    return peaks.join(spent, F.col("site_luid").eqNullSafe(F.col("_site")) & (F.col("day_no") == F.col("_day"))).select(
        "site_luid", F.date_from_unix_date(F.col("day_no").cast("int")).alias("day"),
        F.col("peak.jobs").alias("peak_jobs"), F.timestamp_micros(-F.col("peak.early")).alias("peak_at"),
        (F.col("spent") / F.lit(1e6)).alias("job_seconds"),
    )


def failing_tasks(facts: DataFrame) -> DataFrame:
    """Tasks whose last run failed: how often in a row, since when, and the last error.

    Runs are ordered by completion, then job; those that neither failed nor succeeded don't count. The
    last success is found first and joined back, so no task's runs are sorted in one place.
    """
    state = F.lower("last_state")
    runs = facts.where("job is not null and completed_at is not null and task_id is not null").select(
        "task_id", "error_message", F.struct("completed_at", "job").alias("run"),
        F.when(state.contains("failed"), F.lit(True)).when(state.contains("succe"), F.lit(False)).alias("failed"),
    )
    success = runs.where(~F.col("failed")).groupBy("task_id").agg(F.max("run").alias("success"))
    streak = runs.where("failed").join(success, "task_id", "left").where("success is null or run > success")
    return streak.groupBy("task_id").agg(
        F.count("*").alias("failures"),
        F.min("run")["completed_at"].alias("failing_since"),
        F.max("success")["completed_at"].alias("last_success"),
        F.max(F.struct("run", "error_message"))["error_message"].alias("error_message"),
    )
