"""A daily usage table that is kept current as event files land.

The table holds one row per site, day and user, so counts of events add up and distinct users stay
exact however files are spread over runs. A run reads the lines of new files only, and writes anew only
the days that these files have events of. The list of files that have been counted is part of the same
commit as the table: a run that fails leaves both as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import utc_day
from auditlake.operators.load import Table
from auditlake.operators.merge import merge_parts
from auditlake.operators.sinks import write_parquet
from auditlake.operators.timeline import timeline_rows


def new_files(lines: DataFrame, table: Table) -> DataFrame:
    """The paths of files that no earlier run has counted."""
    files, held = lines.select("path").distinct(), table.current()
    if held is None:
        return files
    counted = table.spark.read.parquet(*(f"{table.root}/{folder}" for folder in held.marks["counted_files"]))
    return files.join(counted, "path", "left_anti")


def rows_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The timeline rows of some files, without moving the raw lines, which are long.

    Lines are chosen by a hash of their path, eight bytes a file that every task gets. Paths themselves are
    only compared once a line has become a few short columns.
    """
    key = F.xxhash64("path")
    chosen = lines.join(F.broadcast(files.select(key.alias("file"))), key == F.col("file"), "left_semi")
    return timeline_rows(chosen).select("path", "site_luid", "event_time", "user_id", "malformed").join(files, "path", "left_semi")


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("site_luid", "day", "user_id").agg(F.sum("events").alias("events"), F.max("last_run").alias("last_run"))


def refresh(lines: DataFrame, table: Table) -> int:
    """Count the new files among ``lines`` into the table; returns the number of the run, 0 if none are new."""
    held = table.current()
    run = int(held.marks["run"]) + 1 if held else 1
    folder = f"data/files-{table.new_name()}"
    files = table.spark.read.parquet(write_parquet(new_files(lines, table), f"{table.root}/{folder}"))
    if files.isEmpty():
        return 0
    counted = (rows_of(lines, files) if held else timeline_rows(lines)).where("not malformed and site_luid is not null and event_time is not null").select(
        "site_luid", utc_day("event_time").alias("day"), "user_id", F.lit(1).cast("long").alias("events"), F.lit(run).alias("last_run")
    )
    marks = {"run": run, "counted_files": [*(held.marks["counted_files"] if held else []), folder]}
    merge_parts(table, _added_up(counted), F.col("day"), _added_up, marks)
    return run


def daily_usage(table: Table) -> DataFrame:
    """Events, distinct users and the latest run with news, per site and day."""
    return table.read().groupBy("site_luid", "day").agg(
        F.sum("events").alias("events"), F.count("user_id").alias("users"), F.max("last_run").alias("last_run")
    )
