"""Compaction of many small event files into few files per event type and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import paths

FILE_BYTES = 256 << 20  # of raw text in a compacted file, about
LINES_TOGETHER = 10_000  # neighbouring lines of a file that stay in one compacted file


def groups() -> dict[str, Column]:
    """The event type and day of a line's path, by which compacted files are partitioned."""
    return {"type_part": paths.segment("path", "eventType"), "day_part": paths.path_day("path")}


def _keyed(lines: DataFrame) -> DataFrame:
    return lines.select("path", "line_no", "line", *(value.alias(name) for name, value in groups().items()))


def files_needed(lines: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """How many files each event type and day needs for its text; never more than it has. One row each."""
    sizes = _keyed(lines).groupBy("type_part", "day_part", "path").agg(F.sum(F.octet_length("line") + F.lit(1)).alias("bytes"))
    return sizes.groupBy("type_part", "day_part").agg(
        F.least(F.count("*"), F.ceil(F.sum("bytes") / F.lit(file_bytes)).cast("long")).alias("files")
    )


def spread_over_files(lines: DataFrame, needed: DataFrame) -> DataFrame:
    """The same rows, dealt so that each event type and day is written to as many files as it needs.

    A group that holds much of the lake is spread over many tasks, and many small groups share one.
    ``needed`` comes from ``files_needed``; read from storage, its size tells Spark whether to broadcast it.
    """
    files = needed.select(F.col("type_part").alias("_type"), F.col("day_part").alias("_day"), "files")
    same = F.col("type_part").eqNullSafe(F.col("_type")) & F.col("day_part").eqNullSafe(F.col("_day"))
    chunk = F.xxhash64("path", F.floor(F.col("line_no") / F.lit(LINES_TOGETHER)))
    dealt = _keyed(lines).join(files, same).withColumn("_file", F.pmod(chunk, F.greatest("files", F.lit(1))))
    return (
        dealt.repartition("type_part", "day_part", "_file")
        .sortWithinPartitions("type_part", "day_part", "_file", "path", "line_no")
        .select("path", "line_no", "line")
    )


def compaction_report(compacted: DataFrame) -> DataFrame:
    """Per event type and day of a compacted table: source files, lines, and files that hold them now."""
    kind, day = groups().values()
    rows = compacted.select(
        kind.alias("event_type"), day.alias("day"), "path", F.col("_metadata.file_path").alias("file")
    ).groupBy("event_type", "day", "path", "file").agg(F.count("*").alias("lines"))
    return rows.groupBy("event_type", "day").agg(
        F.countDistinct("path").alias("source_files"), F.sum("lines").alias("lines"), F.countDistinct("file").alias("files_after")
    )
