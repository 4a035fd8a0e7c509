"""Extract-side jobs and audits over the file listing and the landed catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators import catalog, landing, lookups, selection
from auditlake.operators.mapping import select_sources as scope_sources
from auditlake.operators.sinks import write_parquet
from auditlake.session import run_folder
from auditlake.sources.tables import read_table

# Default event lookback before the run time, and snapshot lookback in cadence intervals.
EVENT_LOOKBACK_DAYS = 2
SNAPSHOT_LOOKBACK_INTERVALS = 4


def landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_listing")


def file_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.file_catalog(landed(spark, root))


def select_sources(spark: SparkSession, root: str, folder_pattern: str = "pod=*/**/eventType=Login",
                   file_pattern: str = "*.*", recursive: bool = True) -> DataFrame:
    return scope_sources(landed(spark, root), folder_pattern, file_pattern, recursive).select("path")


def list_types(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_types(landed(spark, root))


def mapping_coverage(spark: SparkSession, root: str) -> DataFrame:
    return catalog.mapping_coverage(landed(spark, root), read_table(spark, root, "field_mappings"))


def site_inventory(spark: SparkSession, root: str) -> DataFrame:
    return catalog.site_inventory(landed(spark, root))


def audit_layout(spark: SparkSession, root: str) -> DataFrame:
    return catalog.audit_layout(landed(spark, root))


def scope_listing(spark: SparkSession, root: str, start: str = "2026-03-20T00:00:00Z",
                  end: str = "2026-03-27T00:00:00Z",
                  types: tuple[str, ...] = ("background_job", "bridge_job", "users")) -> DataFrame:
    return landing.scope_listing(listing(spark, root), start, end, types, "all", include_tenant=False)


def backfill_windows(spark: SparkSession, root: str, start: str = "2026-03-01T00:00:00Z",
                     end: str = "2026-03-31T12:00:00Z", max_hours: int = 168) -> DataFrame:
    return landing.backfill_windows(listing(spark, root), start, end, max_hours)


def newest_sites(spark: SparkSession, root: str) -> DataFrame:
    """Sites of the newest tenant_sites pull, flattened."""
    pages = selection.latest_pull(read_table(spark, root, "lookup_pages")).where(F.col("entity") == "tenant_sites")
    return lookups.flatten_sites(lookups.page_items(pages, "sites"))


def resolve_sites(spark: SparkSession, root: str,
                  requested: tuple[str, ...] = ("all", "site03", "nosuchsite", "site13")) -> DataFrame:
    return landing.resolve_sites(newest_sites(spark, root), list(requested))


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.pending_files(listing(spark, root), landed(spark, root), overwrite=False)


def relayout_paths(spark: SparkSession, root: str) -> DataFrame:
    return landing.relayout(listing(spark, root))


def audit_integrity(spark: SparkSession, root: str) -> DataFrame:
    return landing.audit_integrity(landed(spark, root), listing(spark, root))


def plan_event_extract(spark: SparkSession, root: str, start: str, end: str, types: tuple[str, ...],
                       sites: DataFrame) -> DataFrame:
    """In-scope listed event files with ``skipped`` (landed under either layout) or
    ``pending`` status."""
    p = F.col("path")
    from auditlake.functions import paths as P
    from auditlake.functions.times import lit_ts
    hour = P.path_hour(p)
    scoped = listing(spark, root).where(
        p.isNotNull() & P.segment(p, "eventType").isin(*types) & hour.isNotNull()
        & (hour >= lit_ts(start)) & (hour < lit_ts(end)))
    scoped = landing.scope_to_sites(scoped, sites)
    listed = scoped.groupBy("path").agg(F.max("file_size").alias("listed_size"))
    return landing.presence(listed, landed(spark, root)).select("path", "listed_size", "status")


def _land_pending(spark: SparkSession, root: str, plan: DataFrame, destination: str | None) -> DataFrame:
    """Copy the pending files of an extract plan from the source lake; returns the plan, written.

    Each file's status and size go to a report beside the tree, with the run's outcome (``degraded`` if
    any copy failed).
    """
    tree = destination or run_folder(spark, "landing-tree")
    plan = _written(plan, "extract-plan")
    copied = landing.land_files(plan.where("status = 'pending'"), read_table(spark, root, "source_files"), tree)
    results = _written(copied, "extract-copies")
    outcome = "success" if results.where("status = 'failed'").isEmpty() else "degraded"
    write_parquet(results.withColumn("run_outcome", F.lit(outcome)), f"{tree}/_report", mode="append")
    return plan


def event_extract_plan(spark: SparkSession, root: str, as_of: str, types: tuple[str, ...]) -> DataFrame:
    """Files of the default lookback before ``as_of``, for every active site of the newest site list."""
    from datetime import datetime, timedelta, timezone
    end = datetime.fromisoformat(as_of.replace("Z", "+00:00")).astimezone(timezone.utc)
    start = end - timedelta(days=EVENT_LOOKBACK_DAYS)
    fmt = "%Y-%m-%dT%H:%M:%SZ"
    sites = newest_sites(spark, root).where(landing.active_site(F.col("status"), F.col("suspendedDateTime")))
    return plan_event_extract(spark, root, start.strftime(fmt), end.strftime(fmt), types, sites.select("site_luid"))


EXTRACTED_TYPES = ("background_job", "vizql_http_request", "Login")


def extract_event_files(spark: SparkSession, root: str, as_of: str = "2026-03-29T00:00:00Z",
                        types: tuple[str, ...] = EXTRACTED_TYPES, destination: str | None = None) -> DataFrame:
    """Extract recent events: copy the planned files that have not landed, and return every planned file
    with its status before the run."""
    return _land_pending(spark, root, event_extract_plan(spark, root, as_of, types), destination)


def run_event_extract(spark: SparkSession, root: str, src_root: str, dst_root: str, as_of: str = "2026-03-29T00:00:00Z",
                      types: tuple[str, ...] = EXTRACTED_TYPES) -> tuple[DataFrame, DataFrame]:
    """The same from a lake of files: copy every pending file between roots; returns results and outcome."""
    plan = event_extract_plan(spark, root, as_of, types)
    results = landing.replicate(plan.where(F.col("status") == "pending"), src_root, dst_root)
    return results, landing.run_outcome(results)


def _written(table: DataFrame, name: str) -> DataFrame:
    folder = run_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def replicate_pending_files(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Copy every listed file that has not landed from the source lake; status and size per file.

    ``destination`` is the tree that is to receive the files, by default a new folder. Files that
    it already holds count as landed, so a second run copies only what failed before.
    ``run_outcome`` is ``degraded`` if any file failed, else ``success``.
    """
    pending = landing.presence(landing.listed_paths(listing(spark, root)), landed(spark, root)).where("status = 'pending'")
    if destination:  # settled before anything is written, so that a repeated task reports its files too
        pending = _written(landing.missing_from(destination, pending), "landing-pending")
    copied = landing.land_files(pending, read_table(spark, root, "source_files"),
                                destination or run_folder(spark, "landing-tree"))
    results = _written(copied, "landing-report")
    clean = results.where("status = 'failed'").isEmpty()
    return results.withColumn("run_outcome", F.lit("success" if clean else "degraded"))


def extract_snapshot_files(spark: SparkSession, root: str, as_of: str = "2026-03-29T00:00:00Z",
                           types: tuple[str, ...] = ("users", "groups", "workbooks", "datasources", "projects", "flows"),
                           cadence: str = "daily", gap_action: str = "warn", destination: str | None = None) -> DataFrame:
    """Extract entity snapshots: report delivery gaps, then copy what has not landed of the newest hour
    per entity and site among listed candidates in the lookback window. Returns each file of that hour
    with its status before the run; the gaps are written to ``_gaps`` beside the landed tree."""
    from datetime import datetime, timedelta, timezone
    from auditlake.functions import paths as P
    from auditlake.functions.times import lit_ts
    step = {"hourly": timedelta(hours=1), "daily": timedelta(days=1)}[cadence]
    end = datetime.fromisoformat(as_of.replace("Z", "+00:00")).astimezone(timezone.utc)
    start = end - SNAPSHOT_LOOKBACK_INTERVALS * step
    fmt = "%Y-%m-%dT%H:%M:%SZ"
    destination = destination or run_folder(spark, "landing-tree")
    gaps = selection.delivery_gaps(landed(spark, root), types, as_of, cadence)
    if gap_action != "ignore":
        write_parquet(selection.enforce_gap_action(gaps, gap_action), f"{destination}/_gaps")
    p = F.col("path")
    hour = P.path_hour(p)
    cands = listing(spark, root).where(
        p.isNotNull() & P.segment(p, "entityType").isin(*types) & hour.isNotNull()
        & (hour >= lit_ts(start.strftime(fmt))) & (hour < lit_ts(end.strftime(fmt)))
    ).select("path").distinct().select(
        "path", P.segment(p, "entityType").alias("entity_type"), P.segment(p, "siteLuid").alias("site_luid"),
        hour.alias("snapshot_hour"))
    newest = cands.groupBy("entity_type", F.coalesce("site_luid", F.lit("\u0000")).alias("_s")).agg(
        F.max("snapshot_hour").alias("_max"))
    kept = cands.join(newest, (cands["entity_type"] == newest["entity_type"])
                      & (F.coalesce(cands["site_luid"], F.lit("\u0000")) == newest["_s"])
                      & (cands["snapshot_hour"] == newest["_max"])).select(cands["*"])
    tagged = landing.presence(kept, landed(spark, root))
    return _land_pending(spark, root, tagged.select("path", "entity_type", "site_luid", "snapshot_hour", "status"), destination)


def delivery_gaps(spark: SparkSession, root: str, as_of: str = "2026-03-29T00:00:00Z",
                  types: tuple[str, ...] = ("users", "groups", "workbooks", "datasources", "projects", "flows"),
                  cadence: str = "daily") -> DataFrame:
    return selection.delivery_gaps(landed(spark, root), types, as_of, cadence)


def latest_per_partition(spark: SparkSession, root: str) -> DataFrame:
    return selection.latest_per_partition(landed(spark, root))


def latest_per_site(spark: SparkSession, root: str) -> DataFrame:
    return selection.latest_per_site(landed(spark, root))


def rank_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return selection.rank_snapshots(landed(spark, root))


def snapshot_manifest(spark: SparkSession, root: str) -> DataFrame:
    return selection.snapshot_manifest(selection.latest_per_site(landed(spark, root)))
