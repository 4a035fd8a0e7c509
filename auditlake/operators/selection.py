"""Snapshot selection over the file catalog: newest hour per type (and site), candidate ranks,
newest lookup pull, manifests and delivery-gap reports.

Newest-hour selection is a ``groupBy`` per group followed by a join back on the group key, so
every part of the newest hour is kept (ties are never broken) and no group is sorted in one
task. The per-group table has one row per type (and site); adaptive execution broadcasts it
when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions import paths
from auditlake.functions.times import hour_text, lit_ts
from auditlake.operators.ranking import sequence_within

_NULL = "\u0000"


def snapshot_candidates(files: DataFrame, key: str = "entityType") -> DataFrame:
    """Landed ``.parquet`` files with their entity type (null if untyped), site and hour."""
    p = F.col("path")
    return files.where(F.lower(p).endswith(".parquet")).select(
        "path",
        paths.segment(p, key).alias("entity_type"),
        paths.segment(p, "siteLuid").alias("site_luid"),
        paths.path_hour(p).alias("hour"),
    )


def _newest(cands: DataFrame, group: list[str]) -> DataFrame:
    keyed = cands.select("*", *[F.coalesce(F.col(g), F.lit(_NULL)).alias(f"_g{n}") for n, g in enumerate(group)])
    gcols = [f"_g{n}" for n in range(len(group))]
    best = keyed.groupBy(*gcols).agg(F.max("hour").alias("_max"))
    joined = keyed.join(best, gcols)
    keep = F.col("hour").eqNullSafe(F.col("_max"))
    return joined.where(keep).drop(*gcols, "_max")


def latest_per_partition(files: DataFrame, key: str = "entityType", mode: str = "latest") -> DataFrame:
    """Every file of the newest hour per type across sites. Untyped files are kept; a type
    with only undated files keeps them all. Modes ``all`` and ``all_snapshots`` (and any
    unknown mode) keep everything."""
    cands = snapshot_candidates(files, key)
    if mode != "latest":
        return cands.select("path", "entity_type", "hour")
    typed = _newest(cands.where(F.col("entity_type").isNotNull()), ["entity_type"])
    untyped = cands.where(F.col("entity_type").isNull())
    return typed.unionByName(untyped).select("path", "entity_type", "hour")


def latest_per_site(files: DataFrame, key: str = "entityType", keep_untyped: bool = False) -> DataFrame:
    """Every part of the newest hour per type and site (siteless files form one group).

    The transform variant drops untyped files; ``keep_untyped=True`` (the extract variant)
    keeps them. Undated files count only when their group has no dated file.
    """
    cands = snapshot_candidates(files, key)
    typed = _newest(cands.where(F.col("entity_type").isNotNull()), ["entity_type", "site_luid"])
    if keep_untyped:
        typed = typed.unionByName(cands.where(F.col("entity_type").isNull()))
    return typed.select("path", "entity_type", "site_luid", "hour")


def rank_snapshots(files: DataFrame, key: str = "entityType") -> DataFrame:
    """All candidates per type ranked 1, 2, ... by hour (newest first, undated last), then path."""
    cands = snapshot_candidates(files, key).select("entity_type", "path", "hour")
    return sequence_within(cands, "entity_type", "hour", [F.asc("path")])


def snapshot_manifest(selected: DataFrame) -> DataFrame:
    """Per entity type: newest selected hour as text, output file name and sorted source paths.

    The path list is the manifest itself: the parts of one entity's newest hour over sites.
    """
    return selected.where(F.col("entity_type").isNotNull()).groupBy("entity_type").agg(
        F.max("hour").alias("_t"),
        F.sort_array(F.collect_list("path")).alias("source_paths"),
    ).select(
        "entity_type",
        hour_text("_t").alias("snapshot_time"),
        F.concat("entity_type", F.lit(".parquet")).alias("filename"),
        "source_paths",
        F.size("source_paths").cast("bigint").alias("n_sources"),
    )


def delivery_gaps(files: DataFrame, requested: Iterable[str], as_of: str, cadence: str = "daily",
                  grace: int = 2, key: str = "entityType") -> DataFrame:
    """Requested types seen at no site (``missing``), and site-type pairs whose newest hour is
    strictly before ``as_of`` minus ``grace`` intervals (``stale``). A group holding an
    undated file is never stale."""
    requested = list(requested)
    spark = files.sparkSession
    interval = {"hourly": 3600, "daily": 86400}[cadence]
    cutoff = F.timestamp_seconds(F.unix_seconds(lit_ts(as_of)) - F.lit(grace * interval))
    p = F.col("path")
    typed = files.select(
        paths.segment(p, key).alias("entity_type"),
        paths.segment(p, "siteLuid").alias("site_luid"),
        paths.path_hour(p).alias("hour"),
    ).where(F.col("entity_type").isin(*requested))
    groups = typed.groupBy("entity_type", "site_luid").agg(
        F.max("hour").alias("newest_hour"), F.count(F.when(F.col("hour").isNull(), 1)).alias("_undated"))
    stale = groups.where((F.col("_undated") == 0) & (F.col("newest_hour") < cutoff)).select(
        F.lit("stale").alias("gap"), "entity_type", "site_luid", "newest_hour")
    req = spark.createDataFrame([(t,) for t in dict.fromkeys(requested)], "entity_type string")
    missing = req.join(typed.select("entity_type").distinct(), "entity_type", "left_anti").select(
        F.lit("missing").alias("gap"), "entity_type", F.lit(None).cast("string").alias("site_luid"),
        F.lit(None).cast("timestamp").alias("newest_hour"))
    return missing.unionByName(stale)


def enforce_gap_action(gaps: DataFrame, action: str = "warn") -> DataFrame:
    """``error`` raises when there is any gap; ``warn`` and ``ignore`` pass the report through."""
    if action == "error":
        found = gaps.limit(1).collect()
        if found:
            raise RuntimeError(f"delivery gap: {found[0].asDict()}")
    return gaps


def latest_pull(pages: DataFrame) -> DataFrame:
    """All pages of the lexically greatest ``pulled=`` directory per lookup entity, with
    ``entity`` and the pull time ``pulled`` (colons restored) added to the page columns."""
    p = F.col("path")
    tagged = pages.select(
        "*",
        F.regexp_extract(p, r"(?:^|/)reference/([^/]+)/", 1).alias("entity"),
        paths.segment(p, "pulled").alias("_pull"),
    ).where((F.col("entity") != "") & F.col("_pull").isNotNull())
    newest = tagged.groupBy("entity").agg(F.max("_pull").alias("_pull"))
    return tagged.join(newest, ["entity", "_pull"]).withColumn(
        "pulled", F.regexp_replace("_pull", r"T(\d{2})-(\d{2})-(\d{2})", "T$1:$2:$3")).drop("_pull")
