"""Snapshot transform: newest readable parts of every site unioned into one table per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators import history, selection, snapshots
from auditlake.operators.sinks import write_parquet
from auditlake.session import run_folder
from auditlake.sources.tables import read_table


def selected_parts(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.select_entity_parts(read_table(spark, root, "landed_files"))


def entity_records(spark: SparkSession, root: str, parts: DataFrame | None = None) -> DataFrame:
    parts = parts if parts is not None else selected_parts(spark, root)
    return snapshots.entity_records(parts, read_table(spark, root, "snapshot_records"))


def entity_table(records: DataFrame) -> DataFrame:
    """One entity's records as a typed table with a ``siteLuid`` column (see operators)."""
    cols = snapshots.infer_record_columns(records)
    return snapshots.typed_records(records, cols)


def entity_types(parts: DataFrame) -> list[str]:
    """Entity types among the selected parts (one row per type; a small vocabulary)."""
    return sorted(r["entity_type"] for r in parts.select("entity_type").distinct().collect())


def stage_entity_records(spark: SparkSession, root: str, out: str, parts: DataFrame | None = None) -> str:
    """Write the selected records once, partitioned by entity type, so each entity table
    reads only its own partition."""
    parts = parts if parts is not None else selected_parts(spark, root)
    return write_parquet(entity_records(spark, root, parts), f"{out}/_records", partition_by=["entity_type"])


def write_entity_tables(spark: SparkSession, root: str, out: str, parts: DataFrame | None = None) -> dict[str, str]:
    """Write one Parquet table per entity type plus the snapshot manifest; returns paths."""
    parts = parts if parts is not None else selected_parts(spark, root)
    snapshots.check_readable(parts)
    staged = stage_entity_records(spark, root, out, parts)
    records = spark.read.parquet(staged)
    columns = snapshots.infer_entity_columns(records)
    written = {}
    for entity, cols in sorted(columns.items()):
        one = records.where(F.col("entity_type") == entity)
        written[entity] = write_parquet(snapshots.typed_records(one, cols), f"{out}/{entity}")
    write_parquet(selection.snapshot_manifest(parts.where("readable")), f"{out}/_manifest")
    return written


def transform_entity_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot transform job (latest per site, split by entity type).

    Fails naming the entity when every newest part of an entity and site is corrupt. Writes one
    table per entity type and the manifest; returns one row per record of a kept part.
    """
    out = run_folder(spark, "snapshots")
    parts = selected_parts(spark, root)
    write_entity_tables(spark, root, out, parts)
    return spark.read.parquet(f"{out}/_records").select("entity_type", "site_luid", "record_id", "record")


def normalize_types(spark: SparkSession, root: str, entity: str = "users") -> DataFrame:
    """The users entity table, read with native JSON types, cast to the load types."""
    recs = entity_records(spark, root).where(F.col("entity_type") == entity)
    return snapshots.normalize_types(entity_table(recs))


def _hour_parts(spark: SparkSession, root: str, entity: str, days_older: int) -> DataFrame:
    """Per site, the parts of the newest hour that is at least ``days_older`` days older than
    that site's newest hour (0: the newest hour itself)."""
    landed = read_table(spark, root, "landed_files")
    cands = selection.snapshot_candidates(landed).where(F.col("entity_type") == entity)
    key = F.coalesce(F.col("site_luid"), F.lit("\u0000"))
    newest = cands.groupBy(key.alias("_s")).agg(F.max("hour").alias("_newest"))
    c = cands.withColumn("_s", key).join(newest, "_s")
    limit = F.timestamp_seconds(F.unix_seconds("_newest") - F.lit(days_older * 86400))
    eligible = c.where(F.col("hour") <= limit)
    chosen = eligible.groupBy("_s").agg(F.max("hour").alias("_pick"))
    picked = eligible.join(chosen, "_s").where(F.col("hour") == F.col("_pick")).select("path", "entity_type", "site_luid", "hour")
    from auditlake.operators.landing import is_readable_part
    flags = landed.select("path", is_readable_part(F.col("size_bytes"), F.col("head_bytes"), F.col("tail_bytes")).alias("readable"))
    return picked.join(flags, "path")


def drift_check(spark: SparkSession, root: str, entity: str = "workbooks") -> DataFrame:
    """Schema drift of the entity table built from the newest hour against the one built from
    the newest hour at least two days older."""
    stored = entity_table(entity_records(spark, root, _hour_parts(spark, root, entity, 2)))
    incoming = entity_table(entity_records(spark, root, _hour_parts(spark, root, entity, 0)))
    return snapshots.drift(stored, incoming)


def entity_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every entity over all landed snapshots, written as one table."""
    found = history.entity_history(read_table(spark, root, "snapshot_records"), read_table(spark, root, "landed_files"))
    return spark.read.parquet(write_parquet(found, f"{run_folder(spark, 'history')}/entity_history"))
