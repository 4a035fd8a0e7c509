"""The file catalog: one row per landed file with the segments parsed from its path, and the
inventory reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import paths


def file_catalog(files: DataFrame, path_col: str = "path", size_col: str = "size_bytes") -> DataFrame:
    """Add pod, site_luid, type_key, type, hour and layout to a DataFrame of files.

    Works on either layout; a missing segment is null, a missing ``h=`` is hour 0, and an
    undated or invalid date gives a null hour.
    """
    p = F.col(path_col)
    return files.select(
        p.alias("path"),
        F.col(size_col).cast("bigint").alias("size_bytes"),
        paths.segment(p, "pod").alias("pod"),
        paths.segment(p, "siteLuid").alias("site_luid"),
        paths.type_key(p).alias("type_key"),
        paths.type_value(p).alias("type"),
        paths.path_hour(p).alias("hour"),
        paths.layout(p).alias("layout"),
    )


def list_types(files: DataFrame) -> DataFrame:
    """Distinct (type_key, type) with file counts, ordered by key then type."""
    p = F.col("path")
    return (
        files.select(paths.type_key(p).alias("type_key"), paths.type_value(p).alias("type"))
        .where(F.col("type_key").isNotNull())
        .groupBy("type_key", "type").agg(F.count(F.lit(1)).alias("files"))
        .orderBy("type_key", "type")
    )


def mapping_coverage(files: DataFrame, mapping_rows: DataFrame) -> DataFrame:
    """Each discovered event type with whether any mapping reads it, and which ones.

    The mapping side is configuration (one row per mapping and input type).
    """
    discovered = files.select(paths.segment("path", "eventType").alias("event_type")).where(
        F.col("event_type").isNotNull()).distinct()
    named = mapping_rows.select(F.col("input_type").alias("event_type"), "mapping").distinct()
    names = named.groupBy("event_type").agg(F.sort_array(F.collect_set("mapping")).alias("mappings"))
    return discovered.join(names, "event_type", "left").select(
        "event_type",
        F.col("mappings").isNotNull().alias("covered"),
        F.coalesce(F.col("mappings"), F.array().cast("array<string>")).alias("mappings"),
    )


def site_inventory(files: DataFrame, top_n: int = 5) -> DataFrame:
    """Per site: files, distinct types and the ``top_n`` types with most files (ties by name)."""
    cat = files.select(paths.segment("path", "siteLuid").alias("site_luid"), paths.type_value("path").alias("type"))
    per_type = cat.groupBy("site_luid", "type").agg(F.count(F.lit(1)).alias("n"))
    totals = per_type.groupBy("site_luid").agg(
        F.sum("n").cast("bigint").alias("files"), F.count("type").alias("types"))
    w = Window.partitionBy("site_luid").orderBy(F.desc("n"), F.asc("type"))
    top = (
        per_type.where(F.col("type").isNotNull())
        .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_n)
        .groupBy("site_luid")
        .agg(F.sort_array(F.collect_list(F.struct("_r", "type"))).alias("_top"))
        .select("site_luid", F.transform("_top", lambda s: s["type"]).alias("top_types"))
    )
    return totals.join(top, totals["site_luid"].eqNullSafe(top["site_luid"]), "left").select(
        totals["site_luid"], "files", "types",
        F.coalesce(F.col("top_types"), F.array().cast("array<string>")).alias("top_types"))


def audit_layout(files: DataFrame, expected: str | None = None) -> DataFrame:
    """Count paths per layout class and give one verdict for the tree.

    Dotfiles and paths without both a type and a date segment are ignored. The verdict is the
    single class present, ``mixed`` for several, ``none`` for no classified path. With
    ``expected`` set, a verdict that differs raises.
    """
    cls = files.select(
        F.when(~paths.file_name("path").startswith("."), paths.layout("path")).alias("layout")
    ).where(F.col("layout").isNotNull())
    counts = cls.groupBy("layout").agg(F.count(F.lit(1)).alias("files"))
    verdict = counts.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit("none"))
        .when(F.count(F.lit(1)) == 1, F.first("layout"))
        .otherwise(F.lit("mixed")).alias("verdict"))
    out = counts.select("layout", "files", F.lit(None).cast("string").alias("verdict")).unionByName(
        verdict.select(F.lit("verdict").alias("layout"), F.lit(None).cast("bigint").alias("files"), "verdict"))
    if expected is not None:
        got = verdict.collect()[0]["verdict"]
        if got != expected:
            raise ValueError(f"landing tree layout is {got}, expected {expected}")
    return out
