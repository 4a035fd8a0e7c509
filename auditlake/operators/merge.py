"""Merge new rows into a committed table that is kept in parts, writing only the parts they fall in."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from auditlake.operators.load import Table
from auditlake.operators.sinks import NO_VALUE, write_parquet, write_parts

PART = "part"


def merge_parts(table: Table, rows: DataFrame, part: Column, combine: Callable[[DataFrame], DataFrame], marks: dict) -> None:
    """Add ``rows`` to the table and commit, together with ``marks``.

    ``part`` names the part of a row, such as its day; there is one folder per part. Parts without new rows
    are taken over as they are. In the others ``combine`` turns the old rows and the new ones, which have the
    same columns, into the part's new content. Only the names of changed parts are collected.
    """
    held = table.current()
    added = table.spark.read.schema(rows.schema).parquet(write_parquet(rows, f"{table.root}/data/{table.new_name()}"))
    name = part.cast("string").alias(PART)
    changed = {row[PART] or NO_VALUE for row in added.select(name).distinct().collect()}
    old = {folder: folder.rpartition(f"{PART}=")[2] in changed for folder in (held.dirs if held else [])}
    again = [folder for folder, is_changed in old.items() if is_changed]
    whole = combine(table.read_dirs(again).unionByName(added) if again else added)
    folder = f"data/{table.new_name()}"
    if changed:
        write_parts(whole, f"{table.root}/{folder}", {PART: part})
    kept = [other for other, is_changed in old.items() if not is_changed]
    new = [f"{folder}/{PART}={value}" for value in sorted(changed)]
    table.commit([*kept, *new], whole.schema.json(), "merge", marks, keep_previous=False)
