"""Erasure of accounts' personal data from the raw activity log; the events themselves stay."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import values
from auditlake.operators.load import Table
from auditlake.operators.sinks import write_parquet

ERASED = '"erased"'
PERSONAL_KEYS = ("actorUserId", "initiatingUserId", "ipAddress", "clientIp")
START_CHARS = 8  # characters by which identifiers within malformed lines are looked up
MOST_BROADCAST = 200_000  # identifiers

# A JSON text as it stands in a line. A key is told from a value by its colon.
_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"(?:[ \t\r\n]*+:)?'
_TEXT_TOKEN = re.compile(_TEXT)
_TOKEN = re.compile(_TEXT + r"|[\[\]{},]")


def identifiers(accounts: DataFrame, status: str = "locked") -> DataFrame:
    """What names the accounts of one status in the log: one ``identifier`` a row, trimmed and in lower case."""
    chosen = accounts.where(F.lower(F.trim("userStatus")) == status)
    name = F.explode(F.array("userLuid", "email", "userName", "displayName"))
    return chosen.select(name.alias("name")).select(F.lower(F.trim("name")).alias("identifier")).where("identifier != ''").distinct()


def erase_texts(line: str, places: list[int] | None) -> str | None:
    """A JSON object without the texts at the given places, counted over its keys and text values.

    Top-level values of ``PERSONAL_KEYS`` become null. All else stays as it is written. Without places
    there is no new line.
    """
    if places is None:
        return None
    chosen, place = set(places), -1

    def replace(token: re.Match) -> str:
        nonlocal place
        place += 1
        return ERASED if place in chosen else token.group()

    line = _TEXT_TOKEN.sub(replace, line)
    pieces, copied, depth, value = [], 0, 0, None
    for token in _TOKEN.finditer(line):
        text = token.group()
        if depth == 1 and text in ",}" and value is not None:
            pieces += [line[copied:value], "null"]
            copied, value = token.start(), None
        if text in "[{":
            depth += 1
        elif text in "]}":
            depth -= 1
        elif depth == 1 and text.endswith(":") and json.loads(text[: text.rindex('"') + 1], strict=False) in PERSONAL_KEYS:
            value = token.end()
    return "".join([*pieces, line[copied:]])


def _normal(token: Column) -> Column:
    """The value of a JSON text, trimmed and in lower case."""
    decoded = F.get_json_object(F.concat(F.lit("["), token, F.lit("]")), "$[0]")
    plain = F.substring(token, F.lit(2), F.length(token) - 2)
    return F.lower(F.trim(F.when(token.contains("\\"), decoded).otherwise(plain)))


def find_identifiers(lines: DataFrame, names: DataFrame) -> DataFrame:
    """(file, row, well_formed, places) of each line that holds an identifier.

    ``lines`` has the columns ``file``, ``row`` and ``line``. In a JSON object a whole text value must
    equal an identifier; ``places`` counts texts as ``erase_texts`` does. A malformed line need only contain
    one: what follows each of its characters is looked up by its start, then compared in full.
    """
    start_chars = F.least(F.length("identifier"), F.lit(START_CHARS))
    known = names.agg(
        F.count("*").alias("n"), F.collect_set(start_chars).alias("starts"), F.max(F.length("identifier")).alias("longest")
    ).collect()[0]
    starts, longest = known["starts"] or [START_CHARS], known["longest"] or START_CHARS

    lower = F.lower("line")
    windows = F.transform(F.sequence(F.lit(1), F.greatest(F.length(lower), F.lit(1))), lambda at: F.substring(lower, at, F.lit(longest)))
    texts = F.when(F.col("well_formed"), F.regexp_extract_all("line", F.lit(_TEXT), F.lit(0))).otherwise(windows)
    spread = lines.withColumn("well_formed", values.is_object_line("line")).select(
        "file", "row", "well_formed", F.posexplode(texts).alias("place", "text")
    )
    keys = F.when(F.col("well_formed"), F.array(_normal(F.col("text")))).otherwise(
        F.array(*(F.substring("text", 1, n) for n in sorted(starts)))
    )
    wanted = spread.where(~(F.col("well_formed") & F.col("text").endswith(":"))).withColumn("key", F.explode(keys))
    looked_up = names.select("identifier", F.explode(F.array(F.lit(True), F.lit(False))).alias("whole")).withColumn(
        "key", F.when(F.col("whole"), F.col("identifier")).otherwise(F.substring("identifier", F.lit(1), start_chars))
    )
    if known["n"] <= MOST_BROADCAST:
        looked_up = F.broadcast(looked_up)
    same = (F.col("well_formed") == F.col("whole")) & (wanted["key"] == looked_up["key"])
    met = wanted.join(looked_up, same & (F.col("whole") | F.col("text").startswith(F.col("identifier"))))
    return met.groupBy("file", "row", "well_formed").agg(F.collect_set("place").alias("places"))


def erase_accounts(log: Table, names: DataFrame, scratch: str) -> DataFrame:
    """Erase identifiers from a log of raw lines; returns (line_id, action, values_erased, line) of what changed.

    In a JSON object each text value that is an identifier becomes ``erased`` and the values of
    ``PERSONAL_KEYS`` become null. A malformed line that contains an identifier is removed.

    Only files with such lines are written again; the new version takes over all others. It counts once it
    is committed, so that a failure leaves the log as it was. The replaced files, which still hold the
    personal data, are those that only earlier commits name: the storage's own retention has to remove them.
    ``scratch`` is a new folder for what was found; no identifier is written to it.
    """
    spark, rows = log.spark, log.read()
    file = F.regexp_extract("_metadata.file_path", r"/(data/[^/]+/[^/]+)$", 1).alias("file")
    row = F.col("_metadata.row_index").alias("row")
    found = spark.read.parquet(write_parquet(find_identifiers(rows.select(file, row, "line"), names), f"{scratch}/found"))
    touched = {r["file"] for r in found.select("file").distinct().collect()}

    erase = F.udf(erase_texts, "string", useArrow=True)
    old = (log.read_dirs(sorted(touched)) if touched else rows.limit(0)).select("*", file, row)
    changes = old.join(found, ["file", "row"]).withColumn("line", erase("line", F.when(F.col("well_formed"), F.col("places"))))
    changes = spark.read.parquet(write_parquet(changes, f"{scratch}/changes"))
    if touched:
        kept = old.join(found, ["file", "row"], "left_anti").select(rows.columns)
        staged = log.stage(kept.union(changes.where("well_formed").select(rows.columns)))
        files = {r["file"] for r in rows.select(file).distinct().collect()}
        log.commit([*sorted(files - touched), staged], log.current().schema, "erasure", {}, keep_previous=False)
    return changes.select(
        "line_id",
        F.when(F.col("well_formed"), "changed").otherwise("removed").alias("action"),
        F.when(F.col("well_formed"), F.size("places")).otherwise(0).cast("long").alias("values_erased"),
        "line",
    )
