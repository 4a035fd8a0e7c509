"""Ship a loaded table's commits to destinations, each with a cursor of its own.

A destination holds a copy of the table with commit records of its own. Each of them names the source
version that the copy has reached, so rows and cursor arrive together: after a failure at any point the
next sync goes on from what really arrived, and nothing is lost or sent twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from auditlake.operators.load import Table, _snapshot_newer, _text, new_rows, table_max

MODES = ("upsert", "update", "overwrite")
CURSOR = "source_version"
THROUGH = "published_through"

Insert = Callable[[DataFrame, Table, dict], None]


@dataclass
class Sync:
    """What one sync did: the last action tried, whether it worked, and how many rows arrived."""

    action: str
    outcome: str
    rows_sent: int
    error: str | None = None


def append_rows(rows: DataFrame, target: Table, marks: dict) -> None:
    """Adds rows to a destination; they and its marks become visible in one commit."""
    target.write_version(rows, "append", marks, keep_previous=True)


def replace_rows(rows: DataFrame, target: Table, marks: dict) -> None:
    """Puts rows in place of everything a destination holds, in one commit."""
    target.write_version(rows, "replace", marks, keep_previous=False)


def sync(source: Table, target: Table, mode: str = "upsert", insert: Insert = append_rows, marks: dict | None = None) -> Sync:
    """Bring a destination up to the newest version of a loaded table.

    The first sync, and every one in mode ``overwrite``, sends the whole table. Otherwise only what the
    commits since the last success added is inserted, or the whole table again if they also removed or
    retyped rows. When an insert fails, ``upsert`` sends the whole table at once, while ``update`` leaves the
    destination as it was and tries again at the next sync. Nothing is sent if there is nothing new.
    ``insert`` is the way rows are added at the destination, and ``marks`` are kept with its next commit.
    """
    if mode not in MODES:
        raise ValueError(f"unknown sync mode {mode}")
    newest, held = source.current(), target.current()
    if newest is None:
        return Sync("skip", "success", 0)
    reached = held.marks.get(CURSOR) if held else None
    if reached == newest.version:
        return Sync("skip", "success", 0)
    marks = {**(marks or {}), CURSOR: newest.version}
    added = source.added_since(reached) if reached is not None and mode != "overwrite" else None
    error = None
    if added is not None:
        if not added:  # commits of marks alone
            target.set_marks(marks)
            return Sync("skip", "success", 0)
        rows = source.read_dirs(added)
        try:
            insert(rows, target, marks)
            return Sync("insert", "success", rows.count())
        except Exception as failure:
            error = f"{type(failure).__name__}: {failure}"
            if mode == "update":
                return Sync("insert", "failed", 0, error)
    rows = source.read(newest)
    replace_rows(rows, target, marks)
    return Sync("replace", "success", rows.count(), error)


def sync_newer(source: Table, target: Table, mark: str | None, time_column: str | None = None, mode: str = "upsert",
               insert: Insert = append_rows) -> tuple[Sync, str | None]:
    """Ship what a loaded table holds past a destination's mark; returns the sync and the mark it left.

    Rows whose ``time_column`` is after the mark are inserted. Without such a column the table is a snapshot,
    and is sent whole when its snapshot time is newer. Without a mark, or in mode ``overwrite``, the whole table
    is sent. ``mark`` is where the destination stood before it kept marks of its own; these count once it does.
    A failed insert is handled as in ``sync``, and a mark only ever moves in the commit that brings its rows.
    """
    if mode not in MODES:
        raise ValueError(f"unknown sync mode {mode}")
    held = target.current()
    mark = held.marks.get(THROUGH, mark) if held else mark
    newest = source.current()
    if newest is None:
        return Sync("skip", "success", 0), mark
    whole, error = mode == "overwrite" or mark is None, None
    if time_column is None:
        reached = newest.marks.get("snapshot_time")
        if not whole and (reached is None or not _snapshot_newer(source.spark, reached, mark)):
            return Sync("skip", "success", 0), mark
    else:
        rows = source.read() if whole else new_rows(source.read(), time_column, mark)
        reached = _text(table_max(rows, time_column)) or mark
        if not whole:
            count = rows.count()
            if not count:
                return Sync("skip", "success", 0), mark
            try:
                insert(rows, target, {THROUGH: reached, CURSOR: newest.version})
                return Sync("insert", "success", count), reached
            except Exception as failure:
                error = f"{type(failure).__name__}: {failure}"
                if mode == "update":
                    return Sync("insert", "failed", 0, error), mark
            reached = _text(table_max(source.read(), time_column))
    rows = source.read()
    replace_rows(rows, target, {THROUGH: reached, CURSOR: newest.version})
    return Sync("replace", "success", rows.count(), error), reached
