"""Structured Streaming: who may do what on which content right now, from permission changes.

The table keeps the last change of every site, object, grantee and capability, also when it took the
permission away: a late grant that is older can then not bring it back. Each batch is merged into the parts
of the table that it touches and committed with the batch's number, so a batch that is replayed after a
restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.operators.load import Table
from auditlake.operators.mapping import Input, Mapping, unify_events
from auditlake.operators.merge import merge_parts
from auditlake.streaming.events import start_batches

PARTS = 64
KEY = ["site_luid", "object_luid", "grantee", "capability"]
_SOURCES = {
    "site_luid": "siteLuid", "object_luid": "objLuid", "grantee": "grantee", "capability": "capability",
    "changed_at": "eventTime", "granted": "granted", "changed_by": "actorUserLuid",
}
_TYPES = {"changed_at": "timestamp", "granted": "boolean"}
CHANGES = Mapping(
    "permission_changes", tuple((name, _TYPES.get(name, "string")) for name in _SOURCES),
    (Input("permission_change", "**/eventType=permission_change", "*", _SOURCES),),
)


def last_changes(changes: DataFrame) -> DataFrame:
    """The change that holds for each key: the latest, and of tied ones one that takes the permission away."""
    order = F.struct("changed_at", (~F.col("granted")).alias("withdrawn"), "changed_by")
    return changes.groupBy(*KEY).agg(F.max(order).alias("last")).select(
        *KEY, "last.changed_at", (~F.col("last.withdrawn")).alias("granted"), "last.changed_by"
    )


def stream_permissions(spark: SparkSession, source_root: str, table: Table, checkpoint: str, quarantine_path: str | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the job on a lake root; with ``available_now`` it processes every new file and stops.

    Changes without a time, a decision or one of the key columns are dropped.
    """

    def merge(lines: DataFrame, batch_id: int) -> None:
        held = table.current()
        if held is not None and int(held.marks["batch"]) >= batch_id:
            return
        changes = unify_events(lines, CHANGES).dropna(subset=[name for name in _SOURCES if name != "changed_by"])
        merge_parts(table, last_changes(changes), F.pmod(F.xxhash64(*KEY), F.lit(PARTS)), last_changes, {"batch": batch_id})

    return start_batches(spark, source_root, CHANGES, merge, checkpoint, quarantine_path, available_now)


def current_permissions(table: Table) -> DataFrame:
    """Every permission that holds now, since when, and who granted it."""
    return table.read().where("granted").select(
        *KEY, F.col("changed_at").alias("granted_at"), F.col("changed_by").alias("granted_by")
    )
