"""Sliding retention of loaded tables: rows older than a window go, files without any are not touched."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F

from auditlake.operators.load import Table


@dataclass
class Removal:
    """The limit below which rows went, in microseconds since 1970, and how many stayed and went."""

    cutoff: int | None
    rows_kept: int
    rows_removed: int


def remove_old_rows(table: Table, time_column: str, days: int) -> Removal:
    """Remove rows whose time is more than ``days`` days before the table's newest; null times stay.

    One row per file is collected: how many of its rows are old. A file that is old throughout is left out
    of the new version, one that is old in part is written again without these rows, and all others are
    taken over as they are. The old version stays whole until the new one is committed.
    """
    rows = table.read()
    if rows is None or not table.current().dirs:
        return Removal(None, 0, 0)
    newest = rows.agg(F.max(time_column).alias("newest"))
    limit = newest.select((F.col("newest") - F.make_dt_interval(F.lit(days))).alias("cutoff"))
    old = F.count(F.when(F.col(time_column) < F.col("cutoff"), 1))
    name = F.regexp_extract("_metadata.file_path", r"/(data/[^/]+/[^/]+)$", 1)
    files = (
        rows.select(time_column, name.alias("file")).crossJoin(F.broadcast(limit))  # one row
        .groupBy("file").agg(F.count("*").alias("rows"), old.alias("old"), F.max(F.unix_micros("cutoff")).alias("cutoff")).collect()
    )
    cutoff = files[0]["cutoff"] if files else None
    total, removed = sum(f["rows"] for f in files), sum(f["old"] for f in files)
    if removed:
        mixed = [f["file"] for f in files if 0 < f["old"] < f["rows"]]
        kept = [f["file"] for f in files if not f["old"]]
        if mixed:
            stale = F.col(time_column) < F.timestamp_micros(F.lit(cutoff))
            kept.append(table.stage(table.read_dirs(mixed).where(F.coalesce(~stale, F.lit(True)))))
        table.commit(kept, table.current().schema, "retention", {}, keep_previous=False)
    return Removal(cutoff, total - removed, removed)
