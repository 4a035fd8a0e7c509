"""Incremental loads into Parquet tables with commit records, and destination sync.

A table lives under ``<warehouse>/<schema>/<table>/``. Every load writes its rows to a new
directory ``data/<version>-<id>/`` and then adds a commit record ``_commits/<version>.json``
naming the directories that make up the table, its schema and its marks. Readers take the
newest commit, so data and marks move together and an interrupted load leaves the previous
version intact. Only commit records (a few hundred bytes) pass through the Spark driver; rows
are written and read by executors. One writer per table is assumed.

Modes: ``replace``/``strict_replace`` rewrite the table; ``append``/``strict_append`` add rows
past the table's high-water mark; ``snapshot``/``strict_snapshot`` replace only when the
snapshot time is strictly newer than the stored mark. The strict modes fail on schema drift
before writing; the others rebuild from the whole source.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.functions.values import iso_timestamp
from auditlake.operators.sinks import write_parquet
from auditlake.operators.snapshots import drift, normalize_types
from auditlake.sources.directory import read_directory

MODES = ("replace", "strict_replace", "append", "strict_append", "snapshot", "strict_snapshot")


class DriftError(RuntimeError):
    pass


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under a temporary name, then rename it into place; fails if the
    target exists (a concurrent writer took the version)."""
    fs, target, jvm = _jvm_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(target) or not fs.rename(tmp, target):
        fs.delete(tmp, False)
        raise RuntimeError(f"commit {path} already exists")


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _jvm_fs(spark, path)
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


@dataclass
class Commit:
    version: int
    dirs: list[str]
    schema: str
    marks: dict
    mode: str

    def to_json(self) -> str:
        return json.dumps({"version": self.version, "dirs": self.dirs, "schema": self.schema,
                           "marks": self.marks, "mode": self.mode,
                           "committed_at": datetime.now(timezone.utc).isoformat()})


def _as_commit(text: str) -> Commit:
    d = json.loads(text)
    return Commit(d["version"], d["dirs"], d["schema"], d.get("marks", {}), d.get("mode", ""))


class Table:
    """A Parquet table with commit records (see module notes)."""

    def __init__(self, spark: SparkSession, warehouse: str, key: str):
        self.spark = spark
        self.key = key
        schema, _, name = key.partition(".")
        self.root = f"{warehouse.rstrip('/')}/{schema}/{name}"

    def commits(self) -> list[int]:
        names = _list_names(self.spark, f"{self.root}/_commits")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def current(self) -> Commit | None:
        versions = self.commits()
        if not versions:
            return None
        return _as_commit(_read_text(self.spark, f"{self.root}/_commits/{versions[-1]}.json"))

    def history(self) -> list[Commit]:
        return [_as_commit(_read_text(self.spark, f"{self.root}/_commits/{v}.json")) for v in self.commits()]

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, commit: Commit | None = None) -> DataFrame | None:
        c = commit or self.current()
        if c is None:
            return None
        schema = T.StructType.fromJson(json.loads(c.schema))
        if not c.dirs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{d}" for d in c.dirs])

    @staticmethod
    def new_name() -> str:
        """A name for a data directory that no other load has."""
        return uuid.uuid4().hex

    def stage(self, df: DataFrame) -> str:
        """Write rows to a new data directory that no commit names yet."""
        new_dir = f"data/{self.new_name()}"
        write_parquet(df, f"{self.root}/{new_dir}")
        return new_dir

    def commit(self, new_dirs: list[str], schema: str, mode: str, marks: dict, keep_previous: bool) -> Commit:
        prev = self.current()
        version = (prev.version + 1) if prev else 1
        dirs = (prev.dirs if (prev and keep_previous) else []) + new_dirs
        merged = {**(prev.marks if prev else {}), **marks}
        commit = Commit(version, dirs, schema, merged, mode)
        _write_text_atomic(self.spark, f"{self.root}/_commits/{version}.json", commit.to_json())
        return commit

    def write_version(self, df: DataFrame, mode: str, marks: dict, keep_previous: bool) -> Commit:
        return self.commit([self.stage(df)], df.schema.json(), mode, marks, keep_previous)

    def commit_at(self, version: int) -> Commit | None:
        """The commit of one version, or None if there is none."""
        path = f"{self.root}/_commits/{version}.json"
        fs, p, _ = _jvm_fs(self.spark, path)
        return _as_commit(_read_text(self.spark, path)) if fs.exists(p) else None

    def added_since(self, version: int) -> list[str] | None:
        """The data that commits after ``version`` added; None if they also took any away."""
        then, now = self.commit_at(version), self.current()
        if then is None or now is None or then.schema != now.schema or not set(then.dirs) <= set(now.dirs):
            return None
        return [d for d in now.dirs if d not in set(then.dirs)]

    def read_dirs(self, dirs: list[str]) -> DataFrame:
        """The rows of some of the current version's data directories."""
        now = self.current()
        return self.read(Commit(now.version, dirs, now.schema, now.marks, now.mode))

    def set_marks(self, marks: dict) -> Commit:
        """A commit that changes only marks (e.g. a destination's published mark)."""
        prev = self.current()
        version = (prev.version + 1) if prev else 1
        commit = Commit(version, prev.dirs if prev else [], prev.schema if prev else T.StructType().json(),
                        {**(prev.marks if prev else {}), **marks}, "marks")
        _write_text_atomic(self.spark, f"{self.root}/_commits/{version}.json", commit.to_json())
        return commit


def parse_mark(mark: Column) -> Column:
    """A stored mark as a UTC timestamp: ISO 8601 text, or integer text as epoch seconds
    (milliseconds when above 1e12). Anything else, or null, gives null (a first run)."""
    m = F.trim(mark)
    as_int = m.try_cast("bigint")
    epoch = F.when(m.rlike(r"^[+-]?\d+$"),
                   F.when(F.abs(as_int) > F.lit(10 ** 12), F.timestamp_millis(as_int)).otherwise(F.timestamp_seconds(as_int)))
    return F.coalesce(epoch, iso_timestamp(m))


def latest_marks(load_marks: DataFrame, kind: str | None = None) -> DataFrame:
    """Current mark per (table_key, mark_kind): the record with the latest ``recorded_at``."""
    m = load_marks if kind is None else load_marks.where(F.col("mark_kind") == kind)
    last = F.max(F.struct(F.col("recorded_at").alias("t"), F.col("mark_value").alias("v")))
    return m.groupBy("table_key", "mark_kind").agg(last["v"].alias("mark_value"))


def high_water_mark(load_marks: DataFrame) -> DataFrame:
    """Current increment mark per table, parsed; a null mark means first run (load all)."""
    return latest_marks(load_marks, "increment_mark").select(
        "table_key", "mark_value", parse_mark(F.col("mark_value")).alias("mark_ts"),
    ).withColumn("first_run", F.col("mark_ts").isNull())


def table_max(df: DataFrame | None, column: str):
    """``MAX(column)`` of a target; None for a missing table, column or all-null column.

    Loads record the maximum they wrote in the commit, so this scan is the fallback; with
    Parquet aggregate pushdown it reads only file footers.
    """
    if df is None or column not in df.columns:
        return None
    return df.agg(F.max(column).alias("m")).collect()[0]["m"]


def _mark_literal(df: DataFrame, column: str, last_max) -> Column | None:
    t = df.schema[column].dataType
    if isinstance(last_max, str) and isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        parsed = df.sparkSession.range(1).select(parse_mark(F.lit(last_max)).alias("m")).collect()[0]["m"]
        return None if parsed is None else F.lit(parsed).cast(t)
    if isinstance(last_max, (int, float)) and isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        secs = last_max / 1000.0 if abs(last_max) > 1e12 else float(last_max)
        return F.lit(datetime.fromtimestamp(secs, timezone.utc)).cast(t)
    return F.lit(last_max).cast(t)


def new_rows(df: DataFrame, column: str, last_max) -> DataFrame:
    """Rows with ``column > last_max`` (strict; nulls and ties excluded).

    No mark, or an unparsable timestamp mark, means all rows; a missing column means none.
    The filter is a comparison with a literal, so it pushes down into Parquet scans.
    """
    if column not in df.columns:
        return df.limit(0)
    if last_max is None:
        return df
    lit = _mark_literal(df, column, last_max)
    if lit is None:
        return df
    return df.where(F.col(column) > lit)


def with_source_max(rows: DataFrame, source: DataFrame, column: str) -> DataFrame:
    """Attach the whole source's maximum of ``column`` to every row (a one-row broadcast)."""
    m = source.agg(F.max(column).alias("source_max"))
    return rows.crossJoin(F.broadcast(m))


def _check_drift(table: Table, incoming: DataFrame, strict: bool) -> bool:
    """True when the incoming schema drifts from the stored one; strict modes raise."""
    stored = table.read()
    if stored is None:
        return False
    changes = drift(stored, incoming).collect()
    if changes and strict:
        raise DriftError(f"{table.key}: schema drift {[r.asDict() for r in changes]}")
    return bool(changes)


def load_replace(df: DataFrame, table: Table, strict: bool = False, source_empty: bool = False) -> dict:
    """Rewrite the table with the whole source; an empty source directory leaves it alone."""
    if source_empty:
        return {"table_key": table.key, "action": "skipped", "rows_written": 0}
    data = normalize_types(df)
    _check_drift(table, data, strict)
    c = table.write_version(data, "replace", {}, keep_previous=False)
    return {"table_key": table.key, "action": "loaded", "rows_written": table.read(c).count(), "version": c.version}


def load_append(df: DataFrame, table: Table, increment_field: str, strict: bool = False,
                mark=None, use_table_max: bool = True) -> dict:
    """Insert-only load. The first run loads everything; later runs load rows past the mark
    (``mark`` if given, else the table's own maximum of ``increment_field``). A table without such
    a maximum is replaced by the whole source. Drift is checked only when there are new rows: it
    rebuilds the table from the whole source, or fails in strict mode."""
    data = normalize_types(df)
    stored = table.read()
    last = mark
    if last is None and use_table_max and stored is not None:
        committed = table.current().marks.get("increment_max")
        last = committed if committed is not None else table_max(stored, increment_field)
    first_run = mark is None and last is None
    new_dir = table.stage(data if first_run else new_rows(data, increment_field, last))
    staged = table.spark.read.schema(data.schema).parquet(f"{table.root}/{new_dir}")
    n = staged.count()
    if first_run:
        c = table.commit([new_dir], data.schema.json(), "append",
                         {"increment_max": _text(table_max(staged, increment_field))}, keep_previous=False)
        return {"table_key": table.key, "action": "loaded", "rows_written": n, "version": c.version}
    if n == 0:
        return {"table_key": table.key, "action": "skipped", "rows_written": 0}
    if _check_drift(table, data, strict):
        c = table.write_version(data, "rebuild", {"increment_max": _text(table_max(data, increment_field))}, False)
        return {"table_key": table.key, "action": "rebuilt", "rows_written": table.read(c).count(), "version": c.version}
    c = table.commit([new_dir], staged.schema.json(), "append",
                     {"increment_max": _text(table_max(staged, increment_field))}, keep_previous=True)
    return {"table_key": table.key, "action": "appended", "rows_written": n, "version": c.version,
            "data_dir": new_dir}


def load_directory(spark: SparkSession, folder: str, table: Table, increment_field: str, strict: bool = False) -> dict:
    """Append what a drop directory holds past the table's maximum; without files the table stays as it is.

    Every run reads the whole directory. CSV columns take the types that the table has for them.
    """
    stored = table.read()
    source = read_directory(spark, folder, stored.schema if stored is not None else None)
    if source is None:
        return {"table_key": table.key, "action": "skipped", "rows_written": 0}
    return load_append(source, table, increment_field, strict=strict)


def load_snapshot(df: DataFrame | None, table: Table, snapshot_time: str | None, stored_mark: str | None,
                  strict: bool = False) -> dict:
    """Replace only when ``snapshot_time`` is strictly newer than ``stored_mark``. No mark or
    no time always loads; a missing source is skipped. The mark advances only after a
    successful write (it is part of the same commit)."""
    if df is None:
        return {"table_key": table.key, "action": "skipped", "rows_written": 0, "new_mark": stored_mark}
    if not _snapshot_newer(table.spark, snapshot_time, stored_mark):
        return {"table_key": table.key, "action": "skipped", "rows_written": 0, "new_mark": stored_mark}
    data = normalize_types(df)
    _check_drift(table, data, strict)
    c = table.write_version(data, "snapshot", {"snapshot_time": snapshot_time}, keep_previous=False)
    return {"table_key": table.key, "action": "loaded", "rows_written": table.read(c).count(),
            "new_mark": snapshot_time, "version": c.version}


def _snapshot_newer(spark: SparkSession, snapshot_time: str | None, mark: str | None) -> bool:
    if snapshot_time is None or mark is None:
        return True
    r = spark.range(1).select(parse_mark(F.lit(snapshot_time)).alias("s"), parse_mark(F.lit(mark)).alias("m")).collect()[0]
    return r["m"] is None or r["s"] is None or r["s"] > r["m"]


def _text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, datetime):
        return iso_text(v)  # a collected timestamp without a zone is in the driver's local time
    return str(v)


def iso_text(ts: datetime) -> str:
    """ISO UTC text: seconds, plus microseconds only when present, with ``Z``."""
    ts = ts.astimezone(timezone.utc)
    base = ts.strftime("%Y-%m-%dT%H:%M:%S")
    return base + (f".{ts.microsecond:06d}" if ts.microsecond else "") + "Z"
