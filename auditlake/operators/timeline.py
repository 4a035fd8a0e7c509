"""One typed activity table over all event types, and the reports that read it.

Event types name their keys differently; the timeline takes the time and the user from whichever
of the known keys a line has. It is partitioned by event type and day, so that a report reads
only the files of the types and days that it is about.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import paths, values
from auditlake.functions.barrier import settled_column
from auditlake.functions.times import hour_text, utc_text

TIME_KEYS = ("eventTime", "timestamp", "created_at")
USER_KEYS = ("actorUserLuid", "userId", "actorId", "user_id")
TIMELINE_COLUMNS = ("line_id", "event_time", "event_type", "user_id", "site_luid", "snapshot_time", "path")

# Only the keys that the timeline reads are taken out of a line; all others are skipped over.
_READ = ", ".join(f"`{key}` variant" for key in (*TIME_KEYS, *USER_KEYS))


def _first_present_time(raw: Column) -> Column:
    """The time under the first of ``TIME_KEYS`` that the line has, even if its value is null."""
    present = F.coalesce(*(F.when(raw[key].isNotNull(), raw[key]) for key in TIME_KEYS))
    return values.to_timestamp(present)


def _first_user(raw: Column) -> Column:
    return F.coalesce(*(F.when(~F.is_variant_null(raw[key]), values.to_text(raw[key])) for key in USER_KEYS))


def timeline_rows(lines: DataFrame) -> DataFrame:
    """Every non-blank line as a row of the timeline, with its ``line_no`` and whether it is ``malformed``.

    Malformed lines keep their place and have no time and user. Each line is parsed once.
    """
    wrapped = F.concat(F.lit("["), F.col("line"), F.lit("]"))
    parsed = F.from_json(wrapped, f"array<struct<{_READ}>>", {"allowSingleQuotes": "false"})
    raw = F.col("_raw")
    return (
        lines.where(~values.is_blank("line"))
        .select("line_id", "path", "line_no", settled_column(F.when(F.size(parsed) == 1, parsed[0]), "_raw"))
        .select(
            "line_id",
            _first_present_time(raw).alias("event_time"),
            F.coalesce(paths.segment("path", "eventType"), F.lit("")).alias("event_type"),
            _first_user(raw).alias("user_id"),
            paths.segment("path", "siteLuid").alias("site_luid"),
            F.coalesce(hour_text(paths.path_hour("path")), F.lit("")).alias("snapshot_time"),
            "path", "line_no", raw.isNull().alias("malformed"),
        )
    )


def partitions() -> dict[str, Column]:
    """What the timeline is partitioned by: quarantined lines apart, then event type and UTC day."""
    return {
        "state_part": F.when(F.col("malformed"), "quarantine").otherwise("event"),
        "type_part": F.col("event_type"),
        "day_part": utc_text("event_time", "yyyy-MM-dd"),
    }
